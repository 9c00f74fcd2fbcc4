"""Every query with reference SQL equals it, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from reelflow.plans import queries as batch_queries
from reelflow.reference_sql import ORACLE_SQL
from reelflow.streaming import jobs as streaming_jobs
from tests.oracle import diff, duck


def runner(name):
    return getattr(batch_queries, name, None) or getattr(streaming_jobs, name)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, request, dataset, name):
    base = request.getfixturevalue(dataset)
    df = runner(name)(spark, base)
    cols, n_spark, n_duck, only_spark, only_duck, n_os, n_od = diff(df, duck(base), ORACLE_SQL[name])
    assert (n_os, n_od) == (0, 0), f"{name}: only in Spark {only_spark[:3]}, only in DuckDB {only_duck[:3]}"
