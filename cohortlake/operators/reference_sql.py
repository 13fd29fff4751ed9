"""Reference SQL (DuckDB dialect) stating what several study queries return.

Each constant is a complete query over the Bronze tables registered as views
under their own names (``fhir_patient``, ``fhir_observation``, ...). The tests
run these in DuckDB and compare the results with the Spark operators, so each
is written from the query's definition, independently of the DataFrame code.
"""

# Study constants: label-source codes, mean-feature codes, age bounds, reference year.
PERSON_SQL = """
SELECT id AS person_id,
       CASE WHEN regexp_full_match(substr(birthDate, 1, 4), '[0-9]{4}')
            THEN CAST(substr(birthDate, 1, 4) AS BIGINT) END AS year_of_birth,
       CASE WHEN regexp_full_match(substr(birthDate, 6, 2), '[0-9]{2}')
            THEN CAST(substr(birthDate, 6, 2) AS BIGINT) END AS month_of_birth,
       birthDate AS birth_datetime,
       CAST(CASE WHEN gender = 'male' THEN 8507 WHEN gender = 'female' THEN 8532 ELSE 0 END AS BIGINT)
         AS gender_concept_id,
       gender AS gender_source_value,
       CAST(0 AS BIGINT) AS race_concept_id,
       CAST(0 AS BIGINT) AS ethnicity_concept_id
FROM fhir_patient
"""

MEASUREMENT_ROWS_SQL = """
SELECT subject.patientId AS person_id,
       code.coding[1].code AS measurement_source_value,
       code.coding[1].display AS measurement_source_name,
       "value".quantity."value" AS value_as_number,
       "value".quantity.unit AS unit_source_value
FROM fhir_observation
WHERE subject.patientId IS NOT NULL AND isfinite("value".quantity."value")
"""

MEASUREMENT_PIVOT_SQL = f"""
SELECT person_id,
       max(CASE WHEN measurement_source_value = '59576-9' THEN value_as_number END) AS max_bmi_pct,
       max(CASE WHEN measurement_source_value = '4548-4' THEN value_as_number END) AS max_hba1c,
       avg(CASE WHEN measurement_source_value = '29463-7' THEN value_as_number END) AS weight_kg,
       avg(CASE WHEN measurement_source_value = '8302-2' THEN value_as_number END) AS height_cm,
       avg(CASE WHEN measurement_source_value = '39156-5' THEN value_as_number END) AS bmi_ratio,
       avg(CASE WHEN measurement_source_value = '8462-4' THEN value_as_number END) AS bp_diastolic,
       avg(CASE WHEN measurement_source_value = '8480-6' THEN value_as_number END) AS bp_systolic,
       avg(CASE WHEN measurement_source_value = '1558-6' THEN value_as_number END) AS fasting_glucose,
       count(*) AS n_measurements
FROM ({MEASUREMENT_ROWS_SQL}) m
GROUP BY person_id
"""

STUDY_COHORT_SQL = f"""
SELECT p.person_id, p.gender_source_value AS gender, 2026 - p.year_of_birth AS age_years,
       v.max_bmi_pct, v.max_hba1c, v.n_measurements
FROM ({PERSON_SQL}) p JOIN ({MEASUREMENT_PIVOT_SQL}) v ON p.person_id = v.person_id
WHERE 2026 - p.year_of_birth BETWEEN 8 AND 18
  AND (v.max_bmi_pct IS NOT NULL OR v.max_hba1c IS NOT NULL)
"""

STUDY_FEATURES_SQL = f"""
SELECT p.person_id,
       CAST(CASE WHEN p.gender_source_value = 'male' THEN 1 ELSE 0 END AS BIGINT) AS gender_male,
       2026 - p.year_of_birth AS age_years,
       v.weight_kg, v.height_cm, v.bmi_ratio, v.bp_diastolic, v.bp_systolic, v.fasting_glucose,
       v.n_measurements,
       CAST(CASE WHEN v.max_bmi_pct >= 95 THEN 1 ELSE 0 END AS BIGINT) AS label_obese,
       CAST(CASE WHEN v.max_hba1c >= 6.5 THEN 1 ELSE 0 END AS BIGINT) AS label_diabetes,
       CAST(CASE WHEN v.max_hba1c >= 5.7 THEN 1 ELSE 0 END AS BIGINT) AS label_prediabetes
FROM ({PERSON_SQL}) p JOIN ({MEASUREMENT_PIVOT_SQL}) v ON p.person_id = v.person_id
WHERE 2026 - p.year_of_birth BETWEEN 8 AND 18
  AND (v.max_bmi_pct IS NOT NULL OR v.max_hba1c IS NOT NULL)
"""

COMBINED_STATE_SQL = f"""
SELECT person_id, CAST(label_obese + 2 * label_diabetes AS VARCHAR) AS state
FROM ({STUDY_FEATURES_SQL}) f
"""

CLASS_BALANCE_SQL = f"""
SELECT count(*) AS cohort_n, CAST(sum(label_obese) AS BIGINT) AS obese,
       CAST(sum(label_diabetes) AS BIGINT) AS diabetes, CAST(sum(label_prediabetes) AS BIGINT) AS prediabetes
FROM ({STUDY_FEATURES_SQL}) f
"""

COHORT_SUMMARY_SQL = f"""
SELECT count(*) AS cohort_size, round(avg(age_years), 1) AS avg_age,
       CAST(sum(label_obese) AS BIGINT) AS obese, CAST(sum(label_diabetes) AS BIGINT) AS diabetic,
       CAST(sum(label_prediabetes) AS BIGINT) AS prediabetic
FROM ({STUDY_FEATURES_SQL}) f
"""

FEATURE_NULL_RATES_SQL = f"""
WITH f AS ({STUDY_FEATURES_SQL}),
u AS (
  SELECT 'gender_male' AS column_name, count(*) FILTER (WHERE gender_male IS NULL) AS null_count, count(*) AS row_count FROM f
  UNION ALL SELECT 'age_years', count(*) FILTER (WHERE age_years IS NULL), count(*) FROM f
  UNION ALL SELECT 'weight_kg', count(*) FILTER (WHERE weight_kg IS NULL), count(*) FROM f
  UNION ALL SELECT 'height_cm', count(*) FILTER (WHERE height_cm IS NULL), count(*) FROM f
  UNION ALL SELECT 'bmi_ratio', count(*) FILTER (WHERE bmi_ratio IS NULL), count(*) FROM f
  UNION ALL SELECT 'bp_diastolic', count(*) FILTER (WHERE bp_diastolic IS NULL), count(*) FROM f
  UNION ALL SELECT 'bp_systolic', count(*) FILTER (WHERE bp_systolic IS NULL), count(*) FROM f
  UNION ALL SELECT 'fasting_glucose', count(*) FILTER (WHERE fasting_glucose IS NULL), count(*) FROM f
  UNION ALL SELECT 'n_measurements', count(*) FILTER (WHERE n_measurements IS NULL), count(*) FROM f
)
SELECT column_name, null_count, row_count,
       CASE WHEN row_count = 0 THEN NULL ELSE null_count / row_count END AS null_fraction
FROM u
"""

FLATTEN_LOINC_OBSERVATIONS_SQL = """
SELECT subject.patientId AS person_id, code.coding[1].code AS loinc,
       CASE WHEN isfinite("value".quantity."value") THEN "value".quantity."value" END AS val
FROM fhir_observation
WHERE code.coding[1].system = 'http://loinc.org'
"""

DIRECT_FEATURES_SQL = f"""
WITH a AS (
  SELECT person_id,
         max(CASE WHEN loinc = '59576-9' THEN val END) AS max_bmi_pct,
         max(CASE WHEN loinc = '4548-4' THEN val END) AS max_hba1c,
         avg(CASE WHEN loinc IN ('29463-7', '3141-9') THEN val END) AS weight_kg,
         avg(CASE WHEN loinc = '8302-2' THEN val END) AS height_cm,
         avg(CASE WHEN loinc = '39156-5' THEN val END) AS bmi_ratio,
         avg(CASE WHEN loinc = '8462-4' THEN val END) AS bp_diastolic,
         avg(CASE WHEN loinc = '8480-6' THEN val END) AS bp_systolic,
         avg(CASE WHEN loinc = '1558-6' THEN val END) AS fasting_glucose,
         count(*) AS n_obs
  FROM ({FLATTEN_LOINC_OBSERVATIONS_SQL}) o
  GROUP BY person_id
)
SELECT a.person_id,
       CAST(CASE WHEN p.gender = 'male' THEN 1 ELSE 0 END AS BIGINT) AS gender_male,
       2026 - CASE WHEN regexp_full_match(substr(p.birthDate, 1, 4), '[0-9]{{4}}')
                   THEN CAST(substr(p.birthDate, 1, 4) AS BIGINT) END AS age_years,
       a.weight_kg, a.height_cm, a.bmi_ratio, a.bp_diastolic, a.bp_systolic, a.fasting_glucose, a.n_obs,
       CAST(CASE WHEN a.max_bmi_pct >= 95 THEN 1 ELSE 0 END AS BIGINT) AS label_obese,
       CAST(CASE WHEN a.max_hba1c >= 6.5 THEN 1 ELSE 0 END AS BIGINT) AS label_diabetes,
       CAST(CASE WHEN a.max_hba1c >= 5.7 THEN 1 ELSE 0 END AS BIGINT) AS label_prediabetes
FROM a JOIN fhir_patient p ON p.id = a.person_id
WHERE a.max_bmi_pct IS NOT NULL OR a.max_hba1c IS NOT NULL
"""

CODE_PROFILE_SQL = """
SELECT code.coding[1].code AS loinc, count(*) AS n,
       round(avg(CASE WHEN isfinite("value".quantity."value") THEN "value".quantity."value" END), 1) AS avg_val
FROM fhir_observation
WHERE code.coding[1].code IN ('4548-4', '1558-6', '59576-9', '29463-7', '8302-2')
GROUP BY 1
ORDER BY n DESC, loinc
"""

MEASUREMENT_UNIT_PROFILE_SQL = f"""
SELECT measurement_source_value, unit_source_value, count(*) AS rows,
       count(DISTINCT person_id) AS persons, min(value_as_number) AS min_value, max(value_as_number) AS max_value
FROM ({MEASUREMENT_ROWS_SQL}) m
GROUP BY 1, 2
"""

MEASUREMENT_DROP_REASONS_SQL = """
SELECT CASE
         WHEN subject.patientId IS NULL THEN 'no_patient'
         WHEN NOT coalesce(isfinite("value".quantity."value"), false) AND coalesce(len(component) > 0, false)
           THEN 'components_only'
         WHEN NOT coalesce(isfinite("value".quantity."value"), false) AND "value".string IS NOT NULL
           THEN 'text_value'
         WHEN NOT coalesce(isfinite("value".quantity."value"), false) THEN 'no_value'
         ELSE 'kept' END AS reason,
       count(*) AS observations
FROM fhir_observation
GROUP BY 1
"""

OMOP_ROW_COUNTS_SQL = """
SELECT 'person' AS t, count(*) AS n FROM fhir_patient
UNION ALL SELECT 'measurement', count(*) FROM fhir_observation
  WHERE subject.patientId IS NOT NULL AND isfinite("value".quantity."value")
UNION ALL SELECT 'condition_occurrence', count(*) FROM fhir_condition WHERE subject.patientId IS NOT NULL
UNION ALL SELECT 'visit_occurrence', count(*) FROM fhir_encounter WHERE subject.patientId IS NOT NULL
UNION ALL SELECT 'drug_exposure', count(*) FROM fhir_medication_request WHERE subject.patientId IS NOT NULL
ORDER BY n DESC, t
"""

ORPHAN_CLINICAL_ROWS_SQL = """
WITH c AS (
  SELECT 'visit_occurrence' AS t, subject.patientId AS person_id FROM fhir_encounter
    WHERE subject.patientId IS NOT NULL
  UNION ALL SELECT 'condition_occurrence', subject.patientId FROM fhir_condition
    WHERE subject.patientId IS NOT NULL
  UNION ALL SELECT 'measurement', subject.patientId FROM fhir_observation
    WHERE subject.patientId IS NOT NULL AND isfinite("value".quantity."value")
  UNION ALL SELECT 'drug_exposure', subject.patientId FROM fhir_medication_request
    WHERE subject.patientId IS NOT NULL
)
SELECT t, count(*) AS row_count,
       count(*) FILTER (WHERE person_id NOT IN (SELECT id FROM fhir_patient)) AS orphan_rows,
       count(DISTINCT person_id) FILTER (WHERE person_id NOT IN (SELECT id FROM fhir_patient)) AS orphan_persons
FROM c GROUP BY t
"""

COHORT_ATTRITION_SQL = f"""
WITH p AS ({PERSON_SQL}), v AS ({MEASUREMENT_PIVOT_SQL}),
j AS (
  SELECT p.person_id, p.year_of_birth, v.person_id AS m_id,
         (v.max_bmi_pct IS NOT NULL OR v.max_hba1c IS NOT NULL) AS has_src
  FROM p LEFT JOIN v ON p.person_id = v.person_id
)
SELECT 'patients' AS step, count(DISTINCT person_id) AS persons FROM j
UNION ALL SELECT 'with_measurements', count(DISTINCT person_id) FROM j WHERE m_id IS NOT NULL
UNION ALL SELECT 'age_8_to_18', count(DISTINCT person_id) FROM j
  WHERE m_id IS NOT NULL AND 2026 - year_of_birth BETWEEN 8 AND 18
UNION ALL SELECT 'with_label_source', count(DISTINCT person_id) FROM j
  WHERE m_id IS NOT NULL AND 2026 - year_of_birth BETWEEN 8 AND 18 AND has_src
"""

# Held-out rows: first 8 hex digits of md5('42:' || person_id), modulo 100, below 20.
HOLDOUT_SPLIT_SQL = f"""
SELECT person_id,
       (CAST(('0x' || substr(md5('42:' || person_id), 1, 8)) AS BIGINT) % 100) < 20 AS held_out
FROM ({STUDY_FEATURES_SQL}) f
"""

TRAINING_FRAME_SQL = f"""
SELECT person_id, gender_male, age_years, weight_kg, height_cm, fasting_glucose, n_measurements,
       label_obese, label_diabetes, CAST(label_obese + 2 * label_diabetes AS VARCHAR) AS state
FROM ({STUDY_FEATURES_SQL}) f
"""

_TRAIN_ROWS_SQL = f"""
SELECT t.* FROM ({TRAINING_FRAME_SQL}) t JOIN ({HOLDOUT_SPLIT_SQL}) h USING (person_id) WHERE NOT h.held_out
"""

CLASS_WEIGHTS_SQL = f"""
WITH tr AS ({_TRAIN_ROWS_SQL}),
c AS (
  SELECT 'obesity' AS model, CAST(label_obese AS VARCHAR) AS class, count(*) AS n_train FROM tr GROUP BY 2
  UNION ALL SELECT 'diabetes', CAST(label_diabetes AS VARCHAR), count(*) FROM tr GROUP BY 2
  UNION ALL SELECT 'combined', state, count(*) FROM tr GROUP BY 2
)
SELECT model, class, n_train,
       CAST(sum(n_train) OVER (PARTITION BY model) AS DOUBLE)
         / (count(*) OVER (PARTITION BY model) * n_train) AS weight
FROM c
"""

IMPUTATION_MEANS_SQL = f"""
WITH tr AS ({_TRAIN_ROWS_SQL})
SELECT 'gender_male' AS predictor, coalesce(avg(CAST(gender_male AS DOUBLE)), 0.0) AS fill_value FROM tr
UNION ALL SELECT 'age_years', coalesce(avg(CAST(age_years AS DOUBLE)), 0.0) FROM tr
UNION ALL SELECT 'weight_kg', coalesce(avg(weight_kg), 0.0) FROM tr
UNION ALL SELECT 'height_cm', coalesce(avg(height_cm), 0.0) FROM tr
UNION ALL SELECT 'fasting_glucose', coalesce(avg(fasting_glucose), 0.0) FROM tr
UNION ALL SELECT 'n_measurements', coalesce(avg(CAST(n_measurements AS DOUBLE)), 0.0) FROM tr
"""



def fhir_date_sql(col: str) -> str:
    """The FHIR date rule in SQL: UTC date of a date-time (no zone read as UTC), first day of a partial date."""
    dt_re = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?'"
    zone_re = "'.*(Z|[+-][0-9]{2}:[0-9]{2})'"
    return f"""(CASE
      WHEN regexp_full_match({col}, {dt_re}) THEN CAST(timezone('UTC', TRY_CAST(
        CASE WHEN regexp_full_match({col}, {zone_re}) THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ)) AS DATE)
      WHEN regexp_full_match({col}, '[0-9]{{4}}') THEN TRY_CAST({col} || '-01-01' AS DATE)
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}') THEN TRY_CAST({col} || '-01' AS DATE)
      WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE)
    END)"""


# Silver rows without their surrogate ids (whose order is open).
VISIT_ROWS_SQL = f"""
SELECT subject.patientId AS person_id, {fhir_date_sql('period.start')} AS visit_start_date,
       {fhir_date_sql('period."end"')} AS visit_end_date, CAST(9202 AS BIGINT) AS visit_concept_id,
       class.code AS visit_source_value
FROM fhir_encounter WHERE subject.patientId IS NOT NULL
"""

OBSERVATION_PERIOD_ROWS_SQL = f"""
SELECT person_id, min(visit_start_date) AS observation_period_start_date,
       max(coalesce(visit_end_date, visit_start_date)) AS observation_period_end_date,
       CAST(44814724 AS BIGINT) AS period_type_concept_id
FROM ({VISIT_ROWS_SQL}) v GROUP BY person_id
"""

CONDITION_ROWS_SQL = f"""
SELECT subject.patientId AS person_id, {fhir_date_sql('onset.dateTime')} AS condition_start_date,
       CAST(0 AS BIGINT) AS condition_concept_id, code.coding[1].code AS condition_source_value,
       code.coding[1].display AS condition_source_name
FROM fhir_condition WHERE subject.patientId IS NOT NULL
"""

MEASUREMENT_FULL_ROWS_SQL = f"""
SELECT subject.patientId AS person_id, {fhir_date_sql('effective.dateTime')} AS measurement_date,
       CAST(0 AS BIGINT) AS measurement_concept_id, code.coding[1].code AS measurement_source_value,
       code.coding[1].display AS measurement_source_name, "value".quantity."value" AS value_as_number,
       "value".quantity.unit AS unit_source_value
FROM fhir_observation
WHERE subject.patientId IS NOT NULL AND isfinite("value".quantity."value")
"""

DRUG_ROWS_SQL = f"""
SELECT subject.patientId AS person_id, {fhir_date_sql('authoredOn')} AS drug_exposure_start_date,
       CAST(0 AS BIGINT) AS drug_concept_id, medication.codeableConcept.coding[1].code AS drug_source_value,
       medication.codeableConcept.text AS drug_source_name
FROM fhir_medication_request WHERE subject.patientId IS NOT NULL
"""

# Id-free reference SQL of the queries that number their rows, with the id column they add.
ROWS_WITHOUT_IDS_SQL = {
    "omop_visit_occurrence": ("visit_occurrence_id", VISIT_ROWS_SQL),
    "omop_observation_period": ("observation_period_id", OBSERVATION_PERIOD_ROWS_SQL),
    "omop_condition_occurrence": ("condition_occurrence_id", CONDITION_ROWS_SQL),
    "omop_measurement": ("measurement_id", MEASUREMENT_FULL_ROWS_SQL),
    "omop_drug_exposure": ("drug_exposure_id", DRUG_ROWS_SQL),
}

BUILD_DIRECT_FEATURES_SQL = f"""
SELECT count(*) AS n, CAST(sum(label_obese) AS BIGINT) AS obese, CAST(sum(label_diabetes) AS BIGINT) AS diabetes,
       CAST(sum(label_prediabetes) AS BIGINT) AS prediabetes
FROM ({DIRECT_FEATURES_SQL}) d
"""

OMOP_LAYER_COUNTS_SQL = f"""
SELECT 'person' AS t, count(*) AS n FROM fhir_patient
UNION ALL SELECT 'visit_occurrence', count(*) FROM fhir_encounter WHERE subject.patientId IS NOT NULL
UNION ALL SELECT 'observation_period', count(DISTINCT subject.patientId) FROM fhir_encounter
  WHERE subject.patientId IS NOT NULL
UNION ALL SELECT 'condition_occurrence', count(*) FROM fhir_condition WHERE subject.patientId IS NOT NULL
UNION ALL SELECT 'measurement', count(*) FROM fhir_observation
  WHERE subject.patientId IS NOT NULL AND isfinite("value".quantity."value")
UNION ALL SELECT 'drug_exposure', count(*) FROM fhir_medication_request WHERE subject.patientId IS NOT NULL
"""


def _differs_sql(name: str, is_double: bool) -> str:
    a, b = f"a.{name}", f"b.{name}"
    if is_double:
        test = (f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL "
                f"THEN abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b})) "
                f"ELSE ({a} IS NULL) <> ({b} IS NULL) END")
    else:
        test = f"{a} IS DISTINCT FROM {b}"
    return f"CASE WHEN {test} THEN '{name}' END"


_COMPARED = sorted([
    ("gender_male", False), ("age_years", False), ("weight_kg", True), ("height_cm", True), ("bmi_ratio", True),
    ("bp_diastolic", True), ("bp_systolic", True), ("fasting_glucose", True), ("n_measurements", False),
    ("label_obese", False), ("label_diabetes", False), ("label_prediabetes", False),
])

FEATURE_PATH_DIFFERENCES_SQL = f"""
WITH a AS ({STUDY_FEATURES_SQL}),
b AS (SELECT *, n_obs AS n_measurements FROM ({DIRECT_FEATURES_SQL}) d),
j AS (
  SELECT coalesce(a.person_id, b.person_id) AS person_id, a.person_id IS NOT NULL AS in_omop_path,
         b.person_id IS NOT NULL AS in_direct_path,
         list_filter([{", ".join(_differs_sql(n, d) for n, d in _COMPARED)}], lambda x: x IS NOT NULL) AS diffs
  FROM a FULL OUTER JOIN b ON a.person_id = b.person_id
)
SELECT person_id, in_omop_path, in_direct_path,
       CASE WHEN in_omop_path AND in_direct_path THEN diffs ELSE CAST([] AS VARCHAR[]) END AS differing_columns
FROM j
WHERE NOT (in_omop_path AND in_direct_path) OR len(diffs) > 0
"""

_NULL_RATE_ROWS_SQL = f"""
SELECT column_name, null_fraction FROM ({FEATURE_NULL_RATES_SQL}) r
"""

STUDY_SANITY_REPORT_SQL = f"""
SELECT 'bronze_rows' AS "check", 'fhir_patient' AS item, CAST(count(*) AS DOUBLE) AS "value" FROM fhir_patient
UNION ALL SELECT 'bronze_rows', 'fhir_encounter', count(*) FROM fhir_encounter
UNION ALL SELECT 'bronze_rows', 'fhir_condition', count(*) FROM fhir_condition
UNION ALL SELECT 'bronze_rows', 'fhir_observation', count(*) FROM fhir_observation
UNION ALL SELECT 'bronze_rows', 'fhir_medication_request', count(*) FROM fhir_medication_request
UNION ALL SELECT 'key_code_n', code.coding[1].code, count(*) FROM fhir_observation
  WHERE code.coding[1].code IN ('4548-4', '1558-6', '59576-9', '29463-7', '8302-2') GROUP BY 2
UNION ALL SELECT 'key_code_mean', code.coding[1].code,
  avg(CASE WHEN isfinite("value".quantity."value") THEN "value".quantity."value" END) FROM fhir_observation
  WHERE code.coding[1].code IN ('4548-4', '1558-6', '59576-9', '29463-7', '8302-2') GROUP BY 2
UNION ALL SELECT 'omop_rows', t, n FROM ({OMOP_LAYER_COUNTS_SQL}) o
UNION ALL SELECT 'class_balance', 'cohort_n', cohort_n FROM ({CLASS_BALANCE_SQL}) c
UNION ALL SELECT 'class_balance', 'obese', obese FROM ({CLASS_BALANCE_SQL}) c
UNION ALL SELECT 'class_balance', 'diabetes', diabetes FROM ({CLASS_BALANCE_SQL}) c
UNION ALL SELECT 'class_balance', 'prediabetes', prediabetes FROM ({CLASS_BALANCE_SQL}) c
UNION ALL SELECT 'feature_null_fraction', column_name, null_fraction FROM ({_NULL_RATE_ROWS_SQL}) r
"""

# Days are listed one by one, so a gap is a step of more than a year between neighbouring days.
OBSERVATION_PERIOD_GAPS_SQL = """
WITH visits AS (
  SELECT subject.patientId AS person_id, period."start" AS s, period."end" AS e FROM fhir_encounter
  WHERE subject.patientId IS NOT NULL
), dated AS (
  SELECT person_id,
         CASE WHEN length(s) > 10 THEN CAST(CAST(s AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) ELSE TRY_CAST(s AS DATE) END AS s,
         CASE WHEN length(e) > 10 THEN CAST(CAST(e AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) ELSE TRY_CAST(e AS DATE) END AS e
  FROM visits
), days AS (
  SELECT DISTINCT person_id, CAST(unnest(generate_series(
           CAST(coalesce(s, e) AS TIMESTAMP),
           CAST(CASE WHEN e IS NULL OR e < s THEN s ELSE e END AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM dated WHERE s IS NOT NULL OR e IS NOT NULL
)
SELECT person_id, before AS last_covered_date, d AS next_covered_date, d - before AS gap_days
FROM (SELECT person_id, d, lag(d) OVER (PARTITION BY person_id ORDER BY d) AS before FROM days) x
WHERE d - before > 365
"""

UNIT_NORMALISED_PIVOT_SQL = f"""
SELECT p.person_id, p.max_bmi_pct, p.max_hba1c, w.kg AS weight_kg, p.weight_kg AS weight_kg_recorded,
       coalesce(w.pounds, 0) AS pound_readings, p.height_cm, p.bmi_ratio, p.bp_diastolic, p.bp_systolic,
       p.fasting_glucose, p.n_measurements
FROM ({MEASUREMENT_PIVOT_SQL}) p LEFT JOIN (
  SELECT person_id,
         avg(value_as_number * CASE WHEN unit_source_value = '[lb_av]' THEN 0.45359237::DOUBLE ELSE 1 END) AS kg,
         count(*) FILTER (unit_source_value = '[lb_av]') AS pounds
  FROM ({MEASUREMENT_ROWS_SQL}) m WHERE measurement_source_value = '29463-7' GROUP BY person_id
) w ON w.person_id = p.person_id
"""

CHARACTERISE_COHORT_SQL = f"""
WITH f AS ({STUDY_FEATURES_SQL}),
members AS (
  SELECT person_id, 'obesity' AS outcome, label_obese AS label FROM f
  UNION ALL SELECT person_id, 'diabetes', label_diabetes FROM f
), codes AS (
  SELECT 'condition' AS domain, subject.patientId AS person_id, code.coding[1].code AS code FROM fhir_condition
  UNION SELECT 'drug', subject.patientId, medication.codeableConcept.coding[1].code FROM fhir_medication_request
), shares AS (
  SELECT c.outcome, c.domain, c.code, c.n1, c.n0, c.n1 / nullif(t.n1, 0) AS p1, c.n0 / nullif(t.n0, 0) AS p0
  FROM (SELECT outcome, domain, code, count(*) FILTER (label = 1) AS n1, count(*) FILTER (label = 0) AS n0
        FROM codes JOIN members USING (person_id) WHERE code IS NOT NULL GROUP BY ALL) c
  JOIN (SELECT outcome, count(*) FILTER (label = 1) AS n1, count(*) FILTER (label = 0) AS n0
        FROM members GROUP BY outcome) t USING (outcome)
)
SELECT outcome, domain, code, n1 AS persons_with, n0 AS persons_without, p1 AS share_with, p0 AS share_without,
       (p1 - p0) / nullif(sqrt((p1 * (1 - p1) + p0 * (1 - p0)) / 2), 0) AS std_difference
FROM shares
"""

BMI_FROM_NEAREST_HEIGHT_SQL = f"""
WITH m AS ({MEASUREMENT_FULL_ROWS_SQL.replace("SELECT", "SELECT id, ", 1)}),
h AS (SELECT person_id, measurement_date AS d, avg(value_as_number) AS height FROM m
      WHERE measurement_source_value = '8302-2' AND measurement_date IS NOT NULL GROUP BY ALL),
w AS (SELECT id, person_id, measurement_date,
             value_as_number * CASE WHEN unit_source_value = '[lb_av]' THEN 0.45359237 ELSE 1 END AS weight_kg
      FROM m WHERE measurement_source_value = '29463-7'),
n AS (SELECT w.*, h.d, h.height, row_number() OVER (PARTITION BY w.id ORDER BY abs(h.d - measurement_date), h.d) AS place
      FROM w LEFT JOIN h ON w.person_id = h.person_id AND measurement_date IS NOT NULL)
SELECT id AS observation_id, person_id, measurement_date, weight_kg, d AS height_date, height AS height_cm,
       weight_kg / nullif((height / 100) * (height / 100), 0) AS bmi
FROM n WHERE place = 1
"""

ONSET_CURVE_SQL = f"""
WITH r AS (SELECT m.person_id, o.outcome, o.threshold, measurement_date AS d, max(value_as_number) AS v
           FROM ({MEASUREMENT_FULL_ROWS_SQL}) m
           JOIN (VALUES ('obesity', '59576-9', 95.0), ('diabetes', '4548-4', 6.5)) o(outcome, code, threshold)
             ON o.code = measurement_source_value
           WHERE measurement_date IS NOT NULL AND m.person_id IN (SELECT person_id FROM ({STUDY_COHORT_SQL}))
           GROUP BY ALL),
t AS (SELECT outcome, min(d) FILTER (v >= threshold) IS NOT NULL AS onset, arg_min(v, d) >= any_value(threshold) AS late,
             coalesce(min(d) FILTER (v >= threshold), max(d)) - min(d) AS day
      FROM r GROUP BY outcome, person_id),
e AS (SELECT a.outcome, a.day, (SELECT count(*) FROM t b WHERE b.outcome = a.outcome AND NOT b.late AND b.day >= a.day) AS at_risk,
             count(*) AS onsets
      FROM t a WHERE onset AND NOT late GROUP BY a.outcome, a.day)
SELECT outcome, day, at_risk, onsets,
       product(1 - onsets / at_risk) OVER (PARTITION BY outcome ORDER BY day) AS survival
FROM e
"""

OMOP_ERAS_SQL = f"""
WITH o AS (SELECT 'condition' AS domain, person_id, condition_source_value AS code, condition_start_date AS d
           FROM ({CONDITION_ROWS_SQL})
           UNION ALL SELECT 'drug', person_id, drug_source_value, drug_exposure_start_date FROM ({DRUG_ROWS_SQL})),
s AS (SELECT *, coalesce(d - lag(d) OVER w > 30, true) AS opens FROM o WHERE code IS NOT NULL AND d IS NOT NULL
      WINDOW w AS (PARTITION BY domain, person_id, code ORDER BY d)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY domain, person_id, code ORDER BY d ROWS UNBOUNDED PRECEDING) AS era FROM s)
SELECT domain, person_id, code, min(d) AS era_start_date, max(d) AS era_end_date, count(*) AS occurrence_count
FROM n GROUP BY domain, person_id, code, era
"""


# Reference SQL by query name.
REFERENCE_SQL = {
    "build_study_gold": CLASS_BALANCE_SQL,
    "build_direct_features": BUILD_DIRECT_FEATURES_SQL,
    "build_omop_layer": OMOP_LAYER_COUNTS_SQL,
    "feature_path_differences": FEATURE_PATH_DIFFERENCES_SQL,
    "observation_period_gaps": OBSERVATION_PERIOD_GAPS_SQL,
    "measurement_unit_normalised_pivot": UNIT_NORMALISED_PIVOT_SQL,
    "characterise_cohort": CHARACTERISE_COHORT_SQL,
    "bmi_from_nearest_height": BMI_FROM_NEAREST_HEIGHT_SQL,
    "onset_curve": ONSET_CURVE_SQL,
    "build_omop_eras": OMOP_ERAS_SQL,
    "study_sanity_report": STUDY_SANITY_REPORT_SQL,
    "omop_person": PERSON_SQL,
    "measurement_pivot": MEASUREMENT_PIVOT_SQL,
    "study_cohort": STUDY_COHORT_SQL,
    "study_features": STUDY_FEATURES_SQL,
    "combined_state": COMBINED_STATE_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "cohort_summary": COHORT_SUMMARY_SQL,
    "feature_null_rates": FEATURE_NULL_RATES_SQL,
    "flatten_loinc_observations": FLATTEN_LOINC_OBSERVATIONS_SQL,
    "direct_features": DIRECT_FEATURES_SQL,
    "code_profile": CODE_PROFILE_SQL,
    "measurement_unit_profile": MEASUREMENT_UNIT_PROFILE_SQL,
    "measurement_drop_reasons": MEASUREMENT_DROP_REASONS_SQL,
    "omop_row_counts": OMOP_ROW_COUNTS_SQL,
    "orphan_clinical_rows": ORPHAN_CLINICAL_ROWS_SQL,
    "cohort_attrition": COHORT_ATTRITION_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "training_frame": TRAINING_FRAME_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "imputation_means": IMPUTATION_MEANS_SQL,
}
