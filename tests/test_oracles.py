"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from kerbside.plans import catalog
from kerbside.plans.oracles import oracle_queries
from tests.compare import diff, duckdb_rows, normalise, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    root = f"{data_root}/{scale}"
    s_cols, s_rows = spark_rows(getattr(catalog, name)(spark, root))
    d_cols, d_rows = duckdb_rows(ORACLES[name], root)
    assert s_cols == d_cols
    a, b = normalise(s_rows), normalise(d_rows)
    assert a == b, diff(a, b)
