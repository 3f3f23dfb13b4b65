"""Physical plan checks: no Python in the plans, filters and column pruning
reach the Parquet scans, and no incident-level step funnels into one task."""

import contextlib
import io
import os

import pytest

from areacast.plans import panel_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


QUERIES = [
    (panel_reports, "daily_counts"), (panel_reports, "area_panel"),
    (panel_reports, "training_features"), (panel_reports, "forecast_features"),
    (panel_reports, "recent_history"), (panel_reports, "daily_count_quantiles"),
    
    
]


@pytest.mark.parametrize("mod,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_and_no_single_partition(spark, tables, mod, name):
    text = plan(getattr(mod, name)(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text


def test_daily_counts_reads_only_its_columns(spark, tables):
    text = plan(panel_reports.daily_counts(spark, tables))
    assert "ReadSchema: struct<date:timestamp_ntz,community_area:bigint>" in text
