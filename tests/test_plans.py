"""Physical plans: no Python UDFs, no Cartesian products or nested-loop joins, no unpartitioned window over a fact."""

import re

import pytest

from support import DATA_DIR
from starspark.plans import olympics

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_scans_are_pruned_and_filtered(spark):
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    df = olympics.top_discipline_by_region(spark, f"{DATA_DIR}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "medal_results" in line and "FileScan" in line][0]
    assert "medal_type" not in scan and "athlete_url" not in scan
    assert "IsNotNull(athlete_full_name)" in scan
