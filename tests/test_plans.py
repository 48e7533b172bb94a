"""Plan shape: pruned scans, no pair products, top-k planned as top-k."""

from reelcat import jobs
from reelcat.operators import reports
from reelcat.plans import refresh
from tests.conftest import data_root


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _reports(spark):
    """The reports as computed from the raw snapshot, before they are stored."""
    return reports.all_views(jobs.Snapshot(spark, data_root("sf0.001")).cleaned)


def test_views_have_no_cartesian_product_or_python(spark):
    for name, report in _reports(spark).items():
        plan = _plan(report)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "EvalPython" not in plan, name


def test_top_movies_use_take_ordered(spark):
    assert "TakeOrderedAndProject" in _plan(_reports(spark)["top_global_ratings"])


def test_scans_read_only_needed_columns(spark):
    plan = _plan(_reports(spark)["genre_ratings"])
    assert "ReadSchema: struct<tconst:string,genres:string>" in plan
    assert "ReadSchema: struct<tconst:string,averageRating:string,numVotes:string>" in plan


def test_top_k_per_genre_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_titles_per_genre(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan_of_published_tables(spark, fresh_warehouse):
    jobs.full_refresh(spark, data_root("sf0.001"))
    plan = _plan(reports.all_views(refresh.read_catalog(spark))["actor_ratings"])
    assert "PushedFilters: [In(category, [actor,actress])" in plan
    assert "ReadSchema: struct<tconst:string,nconst:string,category:string>" in plan
