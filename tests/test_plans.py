"""Physical plans of the read-only jobs: no pairs without a key, Python only where needed, pruned scans."""

import inspect

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import access, listings, reports, search

READ_ONLY = [
    (m, name) for m in (reports, access, listings, search)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", READ_ONLY, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in READ_ONLY])
def test_no_cartesian_and_no_python(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in text, f"{name} plans {bad}"
    spark.catalog.clearCache()


def test_dashboard_scans_are_pruned(spark, sf001, monkeypatch):
    # Ranking stores its input, so the scans show only in the plan before it.
    monkeypatch.setattr("rosterflow.operators.reports.rank_within", lambda df, *rest: df.withColumn("position", F.lit(1)))
    text = plan_text(reports.event_dashboard(spark, sf001))
    assert "ReadSchema: struct<event_id:string,is_registered:boolean>" in text
    assert "ReadSchema: struct<event_id:string>" in text
    assert "raw_data" not in text
    spark.catalog.clearCache()


def test_ingest_uses_python_only_for_header_names(spark, sf001):
    from rosterflow.plans import ingest

    text = plan_text(ingest.column_mapping_inference(spark, sf001))
    assert text.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text
