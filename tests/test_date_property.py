"""The FHIR date rule against a plain-Python statement of it, on generated text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.functions import fhir_date

zones = st.one_of(
    st.just(""), st.just("Z"),
    st.builds(lambda sign, h, m: f"{sign}{h:02d}:{m:02d}", st.sampled_from("+-"), st.integers(0, 14),
              st.sampled_from([0, 30, 45])),
)
stamps = st.builds(
    lambda d, h, mi, s, frac, z: f"{d.isoformat()}T{h:02d}:{mi:02d}:{s:02d}{frac}{z}",
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)), st.integers(0, 23), st.integers(0, 59),
    st.integers(0, 59), st.sampled_from(["", ".5", ".123", ".123456"]), zones,
)
partials = st.one_of(
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()[:7]),
    st.integers(1990, 2030).map(str),
)
junk = st.sampled_from(["", "2020-13-01", "2020-02-30", "20-01-01", "2020/01/01", "2020-01-01 10:00:00", "x"])


def expected(s):
    try:
        if "T" in s:
            text = s if s.endswith("Z") or s[-6] in "+-" else s + "Z"
            return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).date()
        parts = s.split("-")
        if not all(p.isdigit() for p in parts) or len(parts[0]) != 4 or any(len(p) != 2 for p in parts[1:]):
            return None
        y, m, d = (int(parts[0]), int(parts[1]) if len(parts) > 1 else 1, int(parts[2]) if len(parts) > 2 else 1)
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(stamps, partials, junk), min_size=1, max_size=60))
def test_fhir_date_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(fhir_date("s")).collect()]
    assert got == [expected(t) for t in texts]
