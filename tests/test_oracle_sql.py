"""Every job that SQL can state equals its DuckDB statement, on a scaled
table folder and on the folder of dirty rows (nulls, repeats, odd codes)."""

import os

import duckdb
import pytest

from skyledger import queries
from skyledger.plans.sql import oracle_statements
from tests.compare import assert_same_rows

TABLES = ("ontime_lines", "coupon_lines", "lookups", "itinerary_store")
STATEMENTS = oracle_statements()


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    actual = getattr(queries, name)(spark, folder).toPandas()
    expected = _duck(folder).execute(STATEMENTS[name]).df()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, label=f"{name}@{folder_name}")
