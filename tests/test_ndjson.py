import datetime as dt

from pyspark.sql import functions as F

from cohortlake.sources import ndjson

# Made-up import lines for the test, with deliberately broken ones.
LINES = [
    ("a.ndjson", 1, '{"resourceType":"Patient","id":"p1","meta":{"versionId":"1","lastUpdated":"2026-01-01T00:00:00Z"},"gender":"male","birthDate":"2014-03-09"}'),
    ("a.ndjson", 2, '  {"resourceType":"Patient","id":"p1","meta":{"versionId":"2","lastUpdated":"2026-01-02T00:00:00+01:00"},"gender":"female","birthDate":"2014-03-09"}\r'),
    ("a.ndjson", 3, '{"resourceType":"Patient","id":"p1","meta":{"versionId":"0","lastUpdated":"2025-12-01T00:00:00Z"},"gender":"other"}'),
    ("a.ndjson", 4, '{"resourceType":"Patient","id":"p1","meta":{"versionId":"0","lastUpdated":"2025-12-01T00:00:00Z"},"gender":"other"}'),
    ("a.ndjson", 5, ""),
    ("a.ndjson", 6, '{"resourceType":"Patient","id":"p9","gender":"ma'),
    ("a.ndjson", 7, "<html><body>502 Bad Gateway</body></html>"),
    ("a.ndjson", 8, '{"resourceType":"Patient","birthDate":"2010"}'),
    ("a.ndjson", 9, '{"resourceType":"Patient","id":7}'),
    ("a.ndjson", 10, '{"id":"x"}'),
    ("b.ndjson", 1, '{"resourceType":"Observation","id":"o1","meta":{"lastUpdated":"2026-01-03T00:00:00Z"},"status":"final","code":{"coding":[{"system":"local","code":"W"},{"system":"http://loinc.org","code":"29463-7"}]},"subject":{"reference":"Group/g1"},"valueQuantity":{"value":"7,1","unit":"kg"}}'),
    ("b.ndjson", 2, '{"resourceType":"Observation","id":"o2","status":"final","code":{"coding":[]},"subject":{"reference":"urn:uuid:p1"},"effectiveDateTime":"2025-05-01","valueQuantity":{"value":"NaN","unit":"%"}}'),
    ("b.ndjson", 3, '{"resourceType":"Observation","id":"o3","status":"final","code":{"coding":[{"system":"http://loinc.org","code":"85354-9"}]},"subject":{"reference":"Patient/p1"},"component":[{"code":{"coding":[{"code":"8480-6"}]},"valueQuantity":{"value":120,"unit":"mm[Hg]"}}]}'),
    ("b.ndjson", 4, '{"resourceType":"Claim","id":"c1","meta":{"lastUpdated":"2026-01-05T00:00:00Z"},"total":{"value":10}}'),
]


def _env(spark):
    return ndjson.envelope(spark.createDataFrame(LINES, "source_file string, line_number long, line string"))


def test_envelope_and_reasons(spark):
    rows = {(r.source_file, r.line_number): r for r in _env(spark).collect()}
    assert rows[("a.ndjson", 2)].raw.startswith("{") and rows[("a.ndjson", 2)].raw.endswith("}")
    reasons = {k: r.reason for k, r in rows.items() if not r.is_valid}
    assert reasons == {
        ("a.ndjson", 5): "blank",
        ("a.ndjson", 6): "not_json_object",
        ("a.ndjson", 7): "not_json_object",
        ("a.ndjson", 8): "no_id",
        ("a.ndjson", 9): "no_id",
        ("a.ndjson", 10): "no_resource_type",
    }
    assert all(r.resource_type is None and r.id is None for r in rows.values() if not r.is_valid)


def test_whole_line_must_be_one_object(spark):
    good = '{"resourceType":"Patient","id":"p"%s}'
    lines = [good % "", good % "" + " garbage", good % "" + good % "", good % "" + "}", good % "" + "," + good % "", "[" + good % "" + "]", good % ',"id":"q"', good % "" + ',"~end"]']
    env = ndjson.envelope(spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_number long, line string"))
    assert {r.line_number: r.reason for r in env.collect()} == {0: None} | {i: "not_json_object" for i in range(1, 8)}


def test_short_instants_order_versions(spark):
    times = ["2026-01-01T00:00Z", "2026-01-01T00:30:00+0100", "2025-12-31T23:59:59.5-00:00"]
    lines = [("f", i, '{"resourceType":"Patient","id":"p","meta":{"lastUpdated":"%s"}}' % t) for i, t in enumerate(times)]
    env = ndjson.envelope(spark.createDataFrame(lines, "source_file string, line_number long, line string"))
    found = [r.last_updated.replace(tzinfo=None) for r in env.orderBy("line_number").collect()]
    assert found == [dt.datetime(2026, 1, 1), dt.datetime(2025, 12, 31, 23, 30), dt.datetime(2025, 12, 31, 23, 59, 59, 500000)]


def test_text_fields_take_json_strings_only(spark):
    lines = [
        '{"resourceType":"Patient","id":"p","gender":5,"birthDate":{"a":1},"active":true}',
        '{"resourceType":"Observation","id":"o","status":["x"],"code":{"coding":[{"code":7,"system":"s"}],"text":"t"},"component":[{"code":{"text":1},"valueQuantity":{"value":"NaN","unit":"u"}}]}',
    ]
    env = ndjson.envelope(spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_number long, line string"))
    latest = ndjson.latest_resource_versions(env)
    patient = ndjson.to_bronze(latest, "Patient").first()
    assert (patient.gender, patient.birthDate, patient.active) == (None, None, True)
    found = ndjson.to_bronze(latest, "Observation").first()
    assert (found.status, found.code.coding[0].code, found.code.coding[0].system, found.code.text) == (None, None, "s", "t")
    assert (found.component[0].value.quantity.value, found.component[0].value.quantity.unit) == (None, "u")


def test_import_counts_and_versions(spark):
    env = _env(spark)
    counts = {r.resource_type: (r.lines, r.resources, r.repeated_lines) for r in ndjson.import_counts(env).collect()}
    assert counts == {"Patient": (4, 1, 1), "Observation": (3, 3, 0), "Claim": (1, 1, 0), None: (6, 0, 0)}
    latest = {(r.resource_type, r.id): r for r in ndjson.latest_resource_versions(env).collect()}
    p1 = latest[("Patient", "p1")]
    assert p1.versions == 4 and '"versionId":"2"' in p1.raw
    assert p1.last_updated.replace(tzinfo=None) == dt.datetime(2026, 1, 1, 23, 0)
    report = {r.resource_type: r for r in ndjson.resource_version_report(env).collect()}
    assert (report["Patient"].ids, report["Patient"].multi_version_ids, report["Patient"].stale_lines,
            report["Patient"].repeated_lines) == (1, 1, 3, 1)
    other = ndjson.other_type_resources(ndjson.latest_resource_versions(env)).collect()
    assert [(r.resource_type, r.id) for r in other] == [("Claim", "c1")]


def test_observation_projection(spark):
    latest = ndjson.latest_resource_versions(_env(spark))
    obs = {r.id: r for r in ndjson.to_bronze(latest, "Observation").collect()}
    assert obs["o1"].subject.reference == "Group/g1" and obs["o1"].subject.patientId is None
    assert obs["o1"].value.quantity.value is None and obs["o1"].value.quantity.unit == "kg"
    assert [c.system for c in obs["o1"].code.coding] == ["local", "http://loinc.org"]
    assert obs["o2"].subject.patientId == "p1" and obs["o2"].value.quantity.value is None
    assert obs["o3"].value is None and obs["o3"].component[0].value.quantity.value == 120.0
    pats = ndjson.to_bronze(latest, "Patient").collect()
    assert [(p.id, p.gender, p.meta.versionId) for p in pats] == [("p1", "female", "2")]


def test_encounter_condition_and_medication_projections(spark):
    # Made-up resources: a full one and one with missing or mistyped parts for each type.
    lines = [
        '{"resourceType":"Encounter","id":"e1","status":"finished","class":{"system":"s","code":"AMB"},"subject":{"reference":"Patient/p"},"period":{"start":"2025-01-01","end":"2025-01-02"}}',
        '{"resourceType":"Encounter","id":"e2","class":"AMB","period":{"start":7}}',
        '{"resourceType":"Condition","id":"c1","clinicalStatus":{"coding":[{"code":"active"},{"code":"x"}]},"subject":{"reference":"urn:uuid:p"},"onsetDateTime":"2025","recordedDate":"2025-02-01","code":{"coding":[{"system":"s","code":"1","display":"d"},{"code":"2"}],"text":"t"}}',
        '{"resourceType":"Condition","id":"c2","clinicalStatus":{"coding":[]},"subject":{"reference":"Group/g"},"code":{"coding":[]}}',
        '{"resourceType":"MedicationRequest","id":"m1","status":"active","intent":"order","subject":{"reference":"Patient/p"},"authoredOn":"2025-03-01","medicationCodeableConcept":{"coding":[{"system":"s","code":"9"}],"text":"t"}}',
        '{"resourceType":"MedicationRequest","id":"m2","status":null,"medicationReference":{"reference":"Medication/a"}}',
    ]
    env = ndjson.envelope(spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_number long, line string"))
    latest = ndjson.latest_resource_versions(env)

    def rows(resource_type):
        return {r.id: r for r in ndjson.to_bronze(latest, resource_type).collect()}

    full, sparse = rows("Encounter")["e1"], rows("Encounter")["e2"]
    assert (full.status, full["class"].code, full.subject.patientId, full.period.start, full.period.end) == ("finished", "AMB", "p", "2025-01-01", "2025-01-02")
    assert sparse.status is None and sparse.period.start is None
    assert sparse["class"] is None or sparse["class"].code is None
    full, sparse = rows("Condition")["c1"], rows("Condition")["c2"]
    assert (full.clinicalStatus, full.subject.patientId, full.onset.dateTime, full.recordedDate) == ("active", "p", "2025", "2025-02-01")
    assert [tuple(c) for c in full.code.coding] == [("s", "1", "d"), (None, "2", None)] and full.code.text == "t"
    assert (sparse.clinicalStatus, sparse.subject.reference, sparse.subject.patientId, sparse.code.coding) == (None, "Group/g", None, [])
    full, sparse = rows("MedicationRequest")["m1"], rows("MedicationRequest")["m2"]
    assert (full.status, full.intent, full.authoredOn, full.medication.codeableConcept.coding[0].code) == ("active", "order", "2025-03-01", "9")
    assert sparse.status is None and sparse.medication.codeableConcept is None
    assert sparse.medication.reference.reference == "Medication/a"


def test_file_summary(spark):
    rows = {r.source_file: r for r in ndjson.ingest_file_summary(_env(spark)).collect()}
    assert (rows["a.ndjson"].lines, rows["a.ndjson"].valid_lines, rows["a.ndjson"].rejected_lines) == (10, 4, 6)
    assert rows["b.ndjson"].resource_types == ["Claim", "Observation"]
    assert rows["a.ndjson"].resource_types == ["Patient"]


def test_parse_matches_rows(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/fhir_ndjson.parquet")
    parsed = ndjson.parse_resource_lines(lines)
    assert parsed.count() == lines.count()
    assert parsed.where(F.col("is_valid") & (F.col("id").isNull() | (F.col("id") == ""))).count() == 0


def test_read_files_numbers_lines_across_splits(spark, scratch):
    # Made-up resource files: LF, CRLF and CR line endings, a blank line, many small splits.
    files = {
        "Patient.ndjson": "\n".join(f'{{"resourceType":"Patient","id":"p{i}"}}' for i in range(300)) + "\n",
        "Claim.ndjson": "\r\n".join(['{"resourceType":"Claim","id":"c1"}', "", '{"resourceType":"Claim","id":"c2"}']),
        "Old.ndjson": "\r".join(['{"resourceType":"Encounter","id":"e1"}', '{"resourceType":"Encounter","id":"e2"}']),
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", newline="") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = ndjson.read_ndjson_files(spark, f"{scratch}/*.ndjson").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.source_file.rsplit("/", 1)[-1], {})[r.line_number] = r.line
    for name, text in files.items():
        expected = dict(enumerate(text.splitlines(), start=1))
        assert by_file[name] == expected, name
