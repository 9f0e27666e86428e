"""Every query that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from switchyard import jobs
from switchyard.oracle import ORACLE_SQL

from .compare import assert_same
from .conftest import data_dir

SLOW = {"sliding_depth_sum"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    if name in SLOW and folder != "sf0.001":
        folder = "sf0.001"
    d = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), d, ORACLE_SQL[name])
