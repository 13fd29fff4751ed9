import datetime as dt
import math

import duckdb
import pytest

from cohortlake import queries as Q
from cohortlake.operators.reference_sql import REFERENCE_SQL as CLINICAL_SQL
from cohortlake.operators.reference_sql import ROWS_WITHOUT_IDS_SQL
from cohortlake.sources.reference_sql import REFERENCE_SQL as LINES_SQL

REFERENCE_SQL = {**CLINICAL_SQL, **LINES_SQL}

TABLES = ("fhir_patient", "fhir_observation", "fhir_encounter", "fhir_condition", "fhir_medication_request",
          "fhir_ndjson")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    got = getattr(Q, name)(spark, data_dir)
    expected = duck(data_dir).execute(REFERENCE_SQL[name])
    assert got.columns == [d[0] for d in expected.description]
    same_rows(got.collect(), expected.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ROWS_WITHOUT_IDS_SQL))
def test_numbered_rows_match_reference_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    id_col, sql = ROWS_WITHOUT_IDS_SQL[name]
    got = getattr(Q, name)(spark, data_dir)
    ids = sorted(r[0] for r in got.select(id_col).collect())
    assert ids == list(range(1, len(ids) + 1))
    expected = duck(data_dir).execute(sql)
    rest = got.drop(id_col)
    assert rest.columns == [d[0] for d in expected.description]
    same_rows(rest.collect(), expected.fetchall())
