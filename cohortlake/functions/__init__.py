"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cohortlake.functions.fhir import (
    fhir_date,
    fhir_instant,
    finite_or_null,
    first_coding,
    patient_id_from_reference,
    round_half_away,
    strip_line,
    leading_int,
)

__all__ = [
    "fhir_date",
    "fhir_instant",
    "finite_or_null",
    "first_coding",
    "patient_id_from_reference",
    "round_half_away",
    "strip_line",
    "leading_int",
]
