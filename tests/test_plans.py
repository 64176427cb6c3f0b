"""Physical plans: filters reach the scan, no Python runs where none is needed, top-k pages."""

from __future__ import annotations

from emberlake import session
from emberlake.operators import detections, keys
from emberlake.plans.tables import write_partitioned
from emberlake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_summary_pushes_date_filter_and_prunes_columns(spark, small_dir):
    plan = plan_of(detections.hotspots_summary(spark, small_dir))
    assert "PushedFilters: [IsNotNull(acq_date), GreaterThanOrEqual(acq_date," in plan
    assert "ReadSchema: struct<satellite:string,acq_date:date>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert_no_python(plan)


def test_page_is_a_top_k(spark, small_dir):
    plan = plan_of(detections.hotspots_page(spark, small_dir, page=3, page_size=20))
    assert "TakeOrderedAndProject(limit=60, offset=40" in plan
    assert_no_python(plan)


def test_date_filter_prunes_partitions(spark, small_dir, tmp_path):
    out = str(tmp_path / "by_date")
    write_partitioned(read_table(spark, small_dir, "hotspots"), out)
    from emberlake.operators.detections import filter_date_range
    import datetime as dt

    df = filter_date_range(spark.read.parquet(out), dt.date(2025, 7, 29), dt.date(2025, 7, 30))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(acq_date" in plan and "2025-07-29" in plan


def test_dedup_has_no_window(spark, small_dir):
    plan = plan_of(keys.batch_dedup(spark, small_dir))
    assert "Window" not in plan and "partial_min" in plan


def test_long_expressions_are_split_into_small_methods(spark, monkeypatch):
    """The JVM interprets methods over 8000 bytes, so staging parsed feed lines must not generate them."""
    limit = "spark.sql.codegen.hugeMethodLimit"
    before, seen = spark.conf.get(limit), []
    whole = session.checkpointed
    monkeypatch.setattr(session, "checkpointed", lambda df: seen.append(spark.conf.get(limit)) or whole(df))
    assert session.checkpointed_in_small_methods(spark.range(3)).count() == 3
    assert seen == ["8000"] and spark.conf.get(limit) == before
