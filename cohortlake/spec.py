"""Study parameters.

A frozen :class:`StudySpec` holds every code, threshold, age bound and the
reference year that the Gold layer and the models use. Another study on the
same Silver tables only needs another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LOINC_SYSTEM = "http://loinc.org"

# The five resource types the study models; every other type is kept as raw JSON.
MODELLED_TYPES = ("Patient", "Encounter", "Condition", "Observation", "MedicationRequest")


@dataclass(frozen=True)
class StudySpec:
    """Codes, aggregates, thresholds and predictors of one cohort study."""

    # LOINC codes whose per-person maximum is a label source.
    bmi_pct_code: str = "59576-9"  # BMI percentile for age and sex
    hba1c_code: str = "4548-4"  # HbA1c, %
    # Per-person mean features: output column -> LOINC codes pooled into it.
    mean_features: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("weight_kg", ("29463-7",)),
        ("height_cm", ("8302-2",)),
        ("bmi_ratio", ("39156-5",)),
        ("bp_diastolic", ("8462-4",)),
        ("bp_systolic", ("8480-6",)),
        ("fasting_glucose", ("1558-6",)),
    )
    # The direct path also pools this second body-weight code into weight_kg.
    direct_extra_weight_code: str = "3141-9"
    reference_year: int = 2026
    min_age: int = 8
    max_age: int = 18
    obese_threshold: float = 95.0  # max BMI percentile >= this
    diabetes_threshold: float = 6.5  # max HbA1c >= this
    prediabetes_threshold: float = 5.7  # max HbA1c >= this
    predictors: tuple[str, ...] = (
        "gender_male",
        "age_years",
        "weight_kg",
        "height_cm",
        "fasting_glucose",
        "n_measurements",
    )
    holdout_fraction: float = 0.2
    holdout_seed: int = 42
    high_risk: float = 0.5
    # Codes checked after each build for presence and plausible means.
    key_codes: tuple[str, ...] = ("4548-4", "1558-6", "59576-9", "29463-7", "8302-2")
    # Codes whose value distributions are profiled.
    study_codes: tuple[str, ...] = (
        "59576-9", "4548-4", "29463-7", "3141-9", "8302-2",
        "39156-5", "8462-4", "8480-6", "1558-6",
    )
    max_iter: int = 2000
    reg_param: float = 0.0
    tol: float = 1e-10
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def feature_columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.mean_features)

    @property
    def label_columns(self) -> tuple[str, ...]:
        return ("label_obese", "label_diabetes", "label_prediabetes")

    @property
    def label_sources(self) -> tuple[str, ...]:
        return ("max_bmi_pct", "max_hba1c")


DEFAULT_SPEC = StudySpec()
