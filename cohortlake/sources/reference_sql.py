"""Reference SQL (DuckDB dialect) for the NDJSON line queries.

Runs over the raw import lines registered as the view ``fhir_ndjson``. A line
is valid when, stripped of surrounding spaces, tabs, CR and LF, it is a JSON
object whose ``resourceType`` and ``id`` are non-empty JSON strings.
"""

ENVELOPE_SQL = r"""
SELECT source_file, line_number, raw,
       CASE WHEN raw = '' THEN 'blank'
            WHEN NOT json_valid(raw) THEN 'not_json_object'
            WHEN json_type(raw) <> 'OBJECT' THEN 'not_json_object'
            WHEN NOT coalesce(json_type(raw, '$.resourceType') = 'VARCHAR'
                              AND json_extract_string(raw, '$.resourceType') <> '', false) THEN 'no_resource_type'
            WHEN NOT coalesce(json_type(raw, '$.id') = 'VARCHAR'
                              AND json_extract_string(raw, '$.id') <> '', false) THEN 'no_id'
       END AS reason
FROM (SELECT source_file, line_number, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS raw FROM fhir_ndjson)
"""

PARSED_SQL = f"""
SELECT source_file, line_number,
       CASE WHEN reason IS NULL THEN json_extract_string(raw, '$.resourceType') END AS resource_type,
       CASE WHEN reason IS NULL THEN json_extract_string(raw, '$.id') END AS id,
       raw, reason IS NULL AS is_valid
FROM ({ENVELOPE_SQL}) e
"""

PARSE_RESOURCE_LINES_SQL = PARSED_SQL

REJECTED_LINES_SQL = f"""
SELECT source_file, line_number, raw, reason FROM ({ENVELOPE_SQL}) e WHERE reason IS NOT NULL
"""

IMPORT_COUNTS_SQL = f"""
WITH e AS ({PARSED_SQL})
SELECT resource_type, count(*) AS lines, count(DISTINCT id) AS resources,
       count(*) - count(DISTINCT raw) AS repeated_lines
FROM e WHERE is_valid GROUP BY resource_type
UNION ALL
SELECT CAST(NULL AS VARCHAR), count(*), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM e WHERE NOT is_valid HAVING count(*) > 0
"""

INGEST_FILE_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS rejected_lines,
       coalesce(list_sort(list_distinct(list(resource_type) FILTER (WHERE is_valid))), CAST([] AS VARCHAR[]))
         AS resource_types
FROM ({PARSED_SQL}) e
GROUP BY source_file
"""

# Valid lines with meta.lastUpdated as an instant (NULL unless ISO-8601 text with a zone).
VERSIONED_SQL = f"""
SELECT resource_type, id, raw,
       CASE WHEN regexp_full_match(json_extract_string(raw, '$.meta.lastUpdated'),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
            THEN TRY_CAST(json_extract_string(raw, '$.meta.lastUpdated') AS TIMESTAMPTZ) END AS ts
FROM ({PARSED_SQL}) e
WHERE is_valid
"""

INGEST_FHIR_FILES_SQL = f"""
SELECT resource_type, count(DISTINCT id) AS resources, CAST(0 AS BIGINT) AS rejected
FROM ({PARSED_SQL}) e WHERE is_valid GROUP BY resource_type
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), count(*)
FROM ({PARSED_SQL}) e WHERE NOT is_valid HAVING count(*) > 0
"""

TABLE_INVENTORY_SQL = f"""
SELECT resource_type AS table_id, count(DISTINCT id) AS row_count
FROM ({PARSED_SQL}) e WHERE is_valid
GROUP BY resource_type
ORDER BY row_count DESC, table_id
LIMIT 15
"""

RESOURCE_VERSION_REPORT_SQL = f"""
WITH v AS ({VERSIONED_SQL}),
k AS (SELECT resource_type, id, max(ts) AS kept_ts FROM v GROUP BY resource_type, id),
per_id AS (
  SELECT v.resource_type, v.id, count(*) AS lines, count(DISTINCT v.raw) AS texts,
         count(*) FILTER (WHERE v.ts < k.kept_ts) AS stale
  FROM v JOIN k ON v.resource_type = k.resource_type AND v.id = k.id
  GROUP BY v.resource_type, v.id
)
SELECT resource_type, count(*) AS ids, count(*) FILTER (WHERE texts >= 2) AS multi_version_ids,
       CAST(sum(stale) AS BIGINT) AS stale_lines, CAST(sum(lines) - sum(texts) AS BIGINT) AS repeated_lines
FROM per_id GROUP BY resource_type
"""

# Kept version per (type, id): latest instant (missing is oldest), then the greatest raw text,
# one of the choices left open when texts tie on the instant.
LATEST_RESOURCE_VERSIONS_SQL = f"""
WITH v AS ({VERSIONED_SQL}),
r AS (
  SELECT resource_type, id, ts, raw,
         row_number() OVER (PARTITION BY resource_type, id ORDER BY ts DESC NULLS LAST, raw DESC) AS rn,
         count(*) OVER (PARTITION BY resource_type, id) AS versions
  FROM v
)
SELECT resource_type, id, timezone('UTC', ts) AS last_updated, raw, versions FROM r WHERE rn = 1
"""

OTHER_TYPE_RESOURCES_SQL = f"""
SELECT resource_type, id, last_updated, raw FROM ({LATEST_RESOURCE_VERSIONS_SQL}) l
WHERE resource_type NOT IN ('Patient', 'Encounter', 'Condition', 'Observation', 'MedicationRequest')
"""

# Stored rows win ties and win against batch lines without a parseable instant.
UPSERT_FHIR_BATCH_SQL = f"""
WITH b AS (
  SELECT resource_type, id, max(ts) AS bts FROM ({VERSIONED_SQL}) v
  WHERE resource_type IN ('Patient', 'Encounter', 'Condition', 'Observation', 'MedicationRequest')
  GROUP BY resource_type, id
),
s AS (
  SELECT 'Patient' AS resource_type, id, meta.lastUpdated AS sts FROM fhir_patient
  UNION ALL SELECT 'Encounter', id, meta.lastUpdated FROM fhir_encounter
  UNION ALL SELECT 'Condition', id, meta.lastUpdated FROM fhir_condition
  UNION ALL SELECT 'Observation', id, meta.lastUpdated FROM fhir_observation
  UNION ALL SELECT 'MedicationRequest', id, meta.lastUpdated FROM fhir_medication_request
),
j AS (
  SELECT coalesce(s.resource_type, b.resource_type) AS resource_type, coalesce(s.id, b.id) AS id, s.id IS NULL AS is_new,
         b.id IS NOT NULL AND b.bts IS NOT NULL AND (s.sts IS NULL OR b.bts > s.sts) AS batch_newer, s.sts, b.bts
  FROM s FULL OUTER JOIN b ON s.resource_type = b.resource_type AND s.id = b.id
)
SELECT resource_type, id,
       timezone('UTC', CASE WHEN is_new OR batch_newer THEN bts ELSE sts END) AS last_updated,
       CASE WHEN is_new OR batch_newer THEN 'batch' ELSE 'stored' END AS source
FROM j
"""

# Reference SQL by query name.
REFERENCE_SQL = {
    "parse_resource_lines": PARSE_RESOURCE_LINES_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "import_counts": IMPORT_COUNTS_SQL,
    "ingest_file_summary": INGEST_FILE_SUMMARY_SQL,
    "ingest_fhir_files": INGEST_FHIR_FILES_SQL,
    "ingest_fhir_stream": INGEST_FHIR_FILES_SQL,
    "table_inventory": TABLE_INVENTORY_SQL,
    "resource_version_report": RESOURCE_VERSION_REPORT_SQL,
    "upsert_fhir_batch": UPSERT_FHIR_BATCH_SQL,
    "latest_resource_versions": LATEST_RESOURCE_VERSIONS_SQL,
    "other_type_resources": OTHER_TYPE_RESOURCES_SQL,
}
