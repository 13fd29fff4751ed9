import datetime as dt

from pyspark.sql import functions as F

from cohortlake.functions import fhir_date, fhir_instant, finite_or_null, leading_int, patient_id_from_reference


def test_fhir_date_rule(spark):
    cases = [
        ("2020-01-01T23:30:00-05:00", dt.date(2020, 1, 2)),  # zone moves the instant to the next UTC day
        ("2020-01-01T23:30:00Z", dt.date(2020, 1, 1)),
        ("2020-01-01T23:30:00", dt.date(2020, 1, 1)),  # no zone: read as UTC
        ("2020-01-02T01:00:00.250+03:00", dt.date(2020, 1, 1)),
        ("2024-02", dt.date(2024, 2, 1)),
        ("2008", dt.date(2008, 1, 1)),
        ("2024-02-30", None),
        ("garbage", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(fhir_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_fhir_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-01-01T23:30:00",), ("2020-01-01T23:30:00-05:00",)], "s string")
        assert [r[0] for r in df.select(fhir_date("s")).collect()] == [dt.date(2020, 1, 1), dt.date(2020, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_instant_requires_zone(spark):
    df = spark.createDataFrame([("2026-01-02T03:04:05Z",), ("2026-01-02T03:04:05",), ("2026-01-02",)], "s string")
    got = df.select(F.unix_micros(fhir_instant("s", require_zone=True))).collect()
    assert got[0][0] == int(dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[1][0] is None and got[2][0] is None


def test_reference_and_numbers(spark):
    df = spark.createDataFrame(
        [("Patient/p1", 1.5, "2014-03-09"), ("urn:uuid:p2", float("nan"), "2008"), ("Group/g", float("inf"), None),
         (None, None, "20x4-01")],
        "r string, v double, b string",
    )
    rows = df.select(patient_id_from_reference("r"), finite_or_null("v"), leading_int("b", 1, 4),
                     leading_int("b", 6, 2)).collect()
    assert [tuple(r) for r in rows] == [("p1", 1.5, 2014, 3), ("p2", None, 2008, None), (None, None, None, None),
                                        (None, None, None, 1)]
