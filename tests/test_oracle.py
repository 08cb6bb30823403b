"""Each query with expected-result SQL returns the same rows as that SQL, on two datasets."""

import pytest

from benchlake.plans import queries
from benchlake.plans.oracle import oracle_queries

from .conftest import data_dir
from .frames import assert_same_rows, duckdb_rows, spark_rows

import os

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, scale):
    root = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(queries, name)(spark, root)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duckdb_rows(root, oracle_queries()[name], cols))
