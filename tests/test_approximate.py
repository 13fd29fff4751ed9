"""Approximate figures stay within their error bounds, compared with exact ones."""

import math

from pyspark.sql import functions as F

from cohortlake import queries as Q
from cohortlake.operators import omop, readings
from cohortlake.sources.tables import BronzeTables


def _measurements(spark, data_dir):
    return omop.measurement_rows(BronzeTables(data_dir).observation(spark)).select(
        "person_id", "measurement_source_value", "value_as_number").toPandas()


def test_quantiles_are_values_near_their_exact_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = _measurements(spark, data_dir).groupby("measurement_source_value")["value_as_number"]
    rows = Q.lab_value_quantiles(spark, data_dir).collect()
    assert rows
    for r in rows:
        values = exact.get_group(r["code"]).sort_values().to_numpy()
        assert r["n"] == len(values)
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            first, last = values.searchsorted(got) + 1, values.searchsorted(got, "right")
            assert first <= last, "not a value of this code"
            rank = math.ceil(q * len(values))
            assert first - 0.01 * len(values) <= rank <= last + 0.01 * len(values)


def test_patient_estimates_are_within_a_twentieth(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = _measurements(spark, data_dir).groupby("measurement_source_value", dropna=False)["person_id"]
    persons = {None if code != code else code: n for code, n in exact.nunique().items()}
    rows = Q.approx_patients_per_code(spark, data_dir).collect()
    assert {r["measurement_source_value"] for r in rows} == set(persons)
    for r in rows:
        n = persons[r["measurement_source_value"]]
        assert abs(r["approx_persons"] - n) <= 0.05 * n and r["approx_persons"] <= r["rows"]


def test_running_profiles_stay_within_their_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    recorded = F.year("meta.lastUpdated").alias("year")
    exact = omop.measurement_rows(BronzeTables(data_dir).observation(spark), recorded).select(
        "person_id", "measurement_source_value", "value_as_number", "year").toPandas()
    rows = Q.yearly_value_profiles(spark, data_dir).collect()
    assert len(rows) == len(exact.groupby(["measurement_source_value", "year"], dropna=False).size())
    for r in rows:
        own = exact.measurement_source_value.isna() if r.measurement_source_value is None else exact.measurement_source_value == r.measurement_source_value
        known = exact[own & (exact.year <= r.year)]
        assert r.rows == len(known) and r.rows_in_year == (known.year == r.year).sum()
        assert abs(r.approx_persons - known.person_id.nunique()) <= 0.05 * known.person_id.nunique()
        values = known.value_as_number.sort_values().to_numpy()
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            first, last = values.searchsorted(got) + 1, values.searchsorted(got, "right")
            assert first <= last and first - 0.01 * len(values) <= math.ceil(q * len(values)) <= last + 0.01 * len(values)


def test_drift_matches_a_direct_comparison(spark, data_root):
    for scale in ("sf0.01", "odd"):
        stored = readings.coded_values(BronzeTables(f"{data_root}/{scale}").observation(spark)).toPandas()
        batch = readings.coded_values(Q.bronze_observation_from_lines(spark, f"{data_root}/{scale}")).toPandas()
        rows = {r.code: r for r in Q.batch_value_drift(spark, f"{data_root}/{scale}").collect()}
        assert rows.keys() == {*stored.code, *batch.code}
        for code, r in rows.items():
            sides = [side[side.code.isna() if code is None else side.code == code] for side in (stored, batch)]
            assert (r.stored_rows, r.batch_rows) == tuple(side.n.sum() for side in sides)
            known = [side[side.value.notna()] for side in sides]
            if all(len(side) for side in known):
                points = {*known[0].value, *known[1].value}
                shares = [[side.n[side.value <= x].sum() / side.n.sum() for x in points] for side in known]
                assert math.isclose(r.distance, max(abs(a - b) for a, b in zip(*shares)), abs_tol=1e-12)
            else:
                assert r.distance is None
