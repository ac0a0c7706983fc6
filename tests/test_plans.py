"""Physical plans: no Python in the hot path, pushdown and pruning reach the scan, lookups broadcast."""

import inspect

import pytest

from fuelgrid.plans import cell_queries, feed_queries, line_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LAZY_QUERIES = [getattr(m, n) for m in (cell_queries, feed_queries, line_queries)
                for n, f in inspect.getmembers(m, inspect.isfunction)
                if f.__module__ == m.__name__ and not n.startswith("_")
                and n not in ("key_counts", "sort_by_measure", "sort_by_keys", "state_fuel_matrix",
                              "fuel_bar_chart", "state_bar_chart", "access_bar_chart")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, sf_small, query):
    plan = plan_text(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_text(feed_queries.filter_cities(spark, sf_small))
    assert "PushedFilters: [In(city" in plan or "In(city" in plan
    plan = plan_text(feed_queries.count_by_city(spark, sf_small))
    assert "ReadSchema: struct<city:string>" in plan
    plan = plan_text(feed_queries.fuel_state_counts(spark, sf_small))
    assert "ReadSchema: struct<fuel:string,state:string>" in plan
    assert "IsNotNull(fuel)" in plan and "IsNotNull(state)" in plan


def test_lookups_are_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in plan_text(cell_queries.state_labels(spark, sf_small))
    assert "BroadcastHashJoin" in plan_text(cell_queries.fuel_labels(spark, sf_small))


def test_summary_report_scans_the_cells_once(spark, sf_small):
    plan = plan_text(cell_queries.fuel_summary(spark, sf_small))
    assert plan.count("FileScan parquet") == 1


def test_aggregates_combine_before_the_shuffle(spark, sf_small):
    plan = plan_text(cell_queries.state_analysis(spark, sf_small))
    assert "partial_max_by" in plan and "partial_count" in plan
    plan = plan_text(feed_queries.duplicate_station_ids(spark, sf_small))
    assert plan.count("partial_") >= 3


def test_shares_use_no_single_partition_window(spark, sf_small):
    for df in (cell_queries.state_share(spark, sf_small), cell_queries.geo_density(spark, sf_small)):
        plan = plan_text(df)
        assert "Window" not in plan and "SinglePartition" not in plan.split("Subquery")[0]


def test_scalar_totals_reuse_the_counting_shuffle(spark, sf_small):
    for df in (cell_queries.state_share(spark, sf_small), cell_queries.geo_density(spark, sf_small),
               cell_queries.state_fuel_dense(spark, sf_small)):
        df.collect()
        assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_checked_broadcast_falls_back_to_a_shuffle_join(spark, sf_small):
    from fuelgrid.operators.broadcast import checked_broadcast
    from fuelgrid.sources.tables import read_table
    names = read_table(spark, sf_small, "fuel_names")
    rows = cell_queries.explode_count_map(spark, sf_small)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = rows.join(checked_broadcast(names), rows["fuel"] == names["fuel_code"], "left")
        large = rows.join(checked_broadcast(names, max_rows=3), rows["fuel"] == names["fuel_code"], "left")
        assert "BroadcastHashJoin" in plan_text(small)
        assert "BroadcastHashJoin" not in plan_text(large) and "SortMergeJoin" in plan_text(large)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_counts_request_only_their_own_cell(spark, sf_small):
    plan = plan_text(cell_queries.count_by_state(spark, sf_small))
    assert plan.split("HashAggregate")[0].count("max_by") <= 1 and "fuel" not in plan and "access" not in plan


def test_cluster_levels_scan_the_cells_once(spark, sf_small):
    levels = cell_queries.geo_cluster_levels(spark, sf_small)
    levels.collect()
    final = plan_text(levels).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
