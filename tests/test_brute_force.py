"""Queries without expected-result SQL, checked against plain-Python computations over the same tables."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fuelgrid.functions.dates import open_year
from fuelgrid.operators import station_stats
from fuelgrid.plans import cell_queries, feed_queries, jobs
from fuelgrid.sources.tables import read_table


def _feed_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/fuel_stations.parquet").to_pylist()


def _strip_lower(v):
    if v is None:
        return None
    i, j = 0, len(v)
    while i < j and ord(v[i]) <= 0x20:
        i += 1
    while j > i and ord(v[j - 1]) <= 0x20:
        j -= 1
    return v[i:j].lower()


def _null_low(v):
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cells_load_picks_the_newest_record(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    winners = {}
    for r in _feed_rows(tables_dir):
        if r["id"] is None:
            continue
        key = (r["received_at"], r["source_file"]) + tuple(
            _null_low(r[c]) if not (isinstance(r[c], float) and math.isnan(r[c])) else (True, math.inf)
            for c in ("fuel", "state", "access", "station_name", "latitude", "longitude"))
        if r["id"] not in winners or key > winners[r["id"]][0]:
            winners[r["id"]] = (key, r)
    expected = {}
    for rid, (_, r) in winners.items():
        cells = {("fuel", "fuel_type_code"): _strip_lower(r["fuel"]), ("info", "state"): _strip_lower(r["state"]),
                 ("access", "groups_with_access_code"): r["access"], ("info", "station_name"): r["station_name"],
                 ("location", "latitude"): r["latitude"], ("location", "longitude"): r["longitude"]}
        for (fam, qual), v in cells.items():
            if v is not None and not (isinstance(v, float) and math.isnan(v)):
                expected[(str(rid), fam, qual)] = v
    got = {}
    for row in feed_queries.station_cells_load(spark, tables_dir).collect():
        value = row["value"]
        if row["family"] == "location":
            value = float(value)
        got[(row["row_key"], row["family"], row["qualifier"])] = value
    assert got == expected


def test_state_fuel_matrix_matches_dense_grid(spark, data_root):
    tables_dir = f"{data_root}/odd"
    dense = {(r["state"], r["fuel"]): r["count"] for r in cell_queries.state_fuel_dense(spark, tables_dir).collect()}
    names = {r["fuel_code"]: r["fuel_name"] for r in read_table(spark, tables_dir, "fuel_names").collect()}
    matrix = cell_queries.state_fuel_matrix(spark, tables_dir)
    rows = matrix.collect()
    fuels = sorted({f for _, f in dense})
    assert len(matrix.columns) == 3 + len(fuels) and len(rows) == len({s for s, _ in dense})
    assert [r["station_count"] for r in rows] == sorted((r["station_count"] for r in rows), reverse=True)
    label_of = {c: c for c in matrix.columns}
    for r in rows:
        assert sum(r[c] for c in matrix.columns[3:]) == r["station_count"]
        for code, name in names.items():
            assert r[label_of[name]] == dense[(r["state"], code)]


def test_access_pivot_matches_plain_counts(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    counts = {}
    for r in _feed_rows(tables_dir):
        counts[(r["state"], r["access"])] = counts.get((r["state"], r["access"]), 0) + 1
    pivot = feed_queries.access_pivot(spark, tables_dir)
    labels_seen = sorted({a for _, a in counts if a is not None})
    assert all(label in pivot.columns or f"{label} (2)" in pivot.columns for label in labels_seen)
    for row in pivot.collect():
        total = sum(row[c] for c in pivot.columns[1:])
        assert total == sum(n for (s, _), n in counts.items() if s == row["state"])
        if "Public" in pivot.columns:
            assert row["Public"] == counts.get((row["state"], "Public"), 0)


def test_batch_analysis_matches_the_single_queries(spark, data_root):
    tables_dir = f"{data_root}/odd"
    feed = read_table(spark, tables_dir, "fuel_stations")
    result = jobs.batch_station_analysis(feed).cache()

    def part(name, *cols):
        return sorted((tuple(r) for r in result.filter(F.col("analysis") == name).select(*cols).collect()), key=repr)

    def plain(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert part("by_state", "state", "avg_ports") == plain(station_stats.avg_ports_by_state(feed))
    assert part("by_state", "state", "public_count", "private_count", "public_private_ratio") == plain(
        station_stats.public_private_ratio(feed))
    assert part("by_city", "city", "count") == plain(station_stats.count_by_city(feed))
    assert part("city_fuel", "city", "fuel", "count") == plain(station_stats.city_fuel_counts(feed))
    assert part("by_year", "year", "count") == plain(station_stats.openings_by_year(feed))
    result.unpersist()


def test_stack_offsets_law(spark, data_root):
    tables_dir = f"{data_root}/odd"
    totals = {r["state"]: r["station_count"] for r in cell_queries.state_analysis(spark, tables_dir).collect()}
    tops = {}
    for r in cell_queries.stack_offsets(spark, tables_dir).collect():
        assert r["stack_top"] == r["stack_bottom"] + r["count"]
        tops[r["state"]] = max(tops.get(r["state"], 0), r["stack_top"])
    assert tops == totals


def test_open_year_expression_matches_python(spark, data_root):
    import datetime as dt
    import re
    rows = spark.read.parquet(f"{data_root}/odd/fuel_stations.parquet").select(
        "open_date", open_year("open_date").alias("year")).distinct().collect()
    for r in rows:
        text, want = r["open_date"], None
        if text is not None and re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
            try:
                want = dt.datetime.strptime(text, "%m/%d/%Y").year
            except ValueError:
                want = None
        assert r["year"] == want, text
