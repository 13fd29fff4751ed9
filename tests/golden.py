"""Small hand-built Bronze rows with known cohort and feature outcomes (made up for the tests)."""

from cohortlake import schemas

LOINC = "http://loinc.org"

PATIENTS = [
    ("p1", "male", "2014-03-09"),  # values exactly on both thresholds
    ("p2", "female", "2018-12-31"),  # lower age bound; prediabetes threshold
    ("p3", "female", "2008"),  # upper age bound; no month; no HbA1c
    ("p4", "male", "2007-01-01"),  # age 19
    ("p5", "unknown", "2012-06"),  # gender concept 0; no BMI percentile
    ("p6", "male", "2015-05-05"),  # no label source
    ("p7", "female", None),  # unknown age
]

# (id, subject, system, code, value); o17 has an empty coding list.
OBSERVATIONS = [
    ("o1", "p1", LOINC, "59576-9", 95.0),
    ("o2", "p1", LOINC, "59576-9", 80.0),
    ("o3", "p1", LOINC, "4548-4", 6.5),
    ("o4", "p1", LOINC, "29463-7", 70.0),
    ("o5", "p1", LOINC, "29463-7", 72.0),
    ("o6", "p1", LOINC, "3141-9", 77.0),
    ("o7", "p1", LOINC, "72166-2", None),
    ("o8", "p2", LOINC, "59576-9", 94.9),
    ("o9", "p2", LOINC, "4548-4", 5.7),
    ("o10", "p3", LOINC, "59576-9", 97.0),
    ("o11", "p3", "local", "29463-7", 90.0),
    ("o12", "p4", LOINC, "4548-4", 7.0),
    ("o13", "p5", LOINC, "4548-4", 6.6),
    ("o14", "p6", LOINC, "29463-7", 40.0),
    ("o15", "p7", LOINC, "4548-4", 5.6),
    ("o16", None, LOINC, "4548-4", 9.0),
    ("o17", "p2", None, None, 1.0),
]


def patients(spark):
    rows = [(pid, None, None, g, b) for pid, g, b in PATIENTS]
    return spark.createDataFrame(rows, schemas.PATIENT)


def observations(spark):
    rows = []
    for oid, subj, system, code, value in OBSERVATIONS:
        coding = [] if code is None else [(system, code, None)]
        subject = None if subj is None else (f"Patient/{subj}", subj)
        val = None if value is None else ((value, "u"), None)
        rows.append((oid, None, "final", (coding, None), subject, ("2025-01-01T00:00:00Z",), val, None))
    return spark.createDataFrame(rows, schemas.OBSERVATION)
