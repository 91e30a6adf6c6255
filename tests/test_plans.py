"""Physical plans: no Python in reports and searches, pruned scans, bounded top-k."""

import pytest

from rentscope.plans import jobs

from .conftest import data_dir

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["district_overview", "district_report", "market_stats", "search_listings",
                                  "stats_by_district", "top_matches", "retrieval_context", "upsert_counts",
                                  "newest_first", "price_change_events"])
def test_no_python_stage(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_overview_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.district_overview(spark, data_dir("sf0.01")))
    read = [line for line in plan.split("\n") if "listing_rows" in line][0]
    for unused in ("description", "photos", "seller_name", "title"):
        assert unused not in read


def test_requests_are_broadcast_and_listings_streamed(spark):
    plan = plan_of(jobs.search_matches(spark, data_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" in plan and "BuildRight" in plan
    assert "CartesianProduct" not in plan


def test_top_matches_cut_before_shuffle(spark):
    plan = plan_of(jobs.top_matches(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def wide_tables(spark):
    """The sf0.01 tables with captures split into many files, as a large input would be."""
    import os
    import tempfile

    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(root):
        src = os.path.join(root, name)
        df = spark.read.parquet(src)
        (df.repartition(16) if name == "captures.parquet" else df).write.parquet(os.path.join(out, name))
    return out


@pytest.mark.parametrize("name", ["enrich_with_details", "normalize_cards", "extract_cards", "parse_detail_pages"])
def test_page_bodies_never_shuffled(spark, wide_tables, name):
    text = formatted(getattr(jobs, name)(spark, wide_tables))
    assert "MapInArrow" in text
    blocks = text.split("\n\n")
    for block in blocks:
        head = block.strip().split("\n")[0]
        if "Exchange" in head:
            assert "html" not in block, block


def test_command_line_runs_a_job(spark, tmp_path):
    from rentscope.__main__ import job_names, run

    assert "district_overview" in job_names() and "incremental_upsert" in job_names()
    out = str(tmp_path / "overview")
    run(spark, "district_overview", data_dir("sf0.001"), out)
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        run(spark, "no_such_job", data_dir("sf0.001"))


def test_page_bodies_stay_out_of_the_page_list(spark):
    from rentscope.plans import jobs

    plan = jobs.category_pages(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "html" not in plan.split("Relation")[0]
