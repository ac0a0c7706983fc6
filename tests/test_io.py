"""Sources, sinks, jobs and streams: every writer round-trips through its reader."""

import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from fuelgrid.operators import geo, reports
from fuelgrid.operators.records import records_from_cells
from fuelgrid.operators.station_stats import fuel_state_counts
from fuelgrid.plans import jobs
from fuelgrid.plans.line_queries import key_counts
from fuelgrid.schema import FEED_COLUMNS, HEADER_OF_COLUMN
from fuelgrid.sinks import write_key_counts_text, write_points, write_report, write_state_report
from fuelgrid.sources import (parse_station_lines, read_points, read_state_report,
                              read_summary_report, read_table, scan_cells)
from fuelgrid.streaming import (latest_snapshot, read_quarantine, running_state_counts, start_quarantine_query,
                                start_snapshot_query, stream_station_csv, stream_text_lines)
from fuelgrid.sources.lines import reject_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_counts_text_sink(spark, data_root, folder, tmp_dir):
    counts = key_counts(parse_station_lines(read_table(spark, f"{data_root}/{folder}", "station_lines")))
    path = f"{tmp_dir}/keys"
    write_key_counts_text(counts, path)
    files = glob.glob(f"{path}/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert sorted((k, int(c)) for k, c in (line.split("\t") for line in lines)) == sorted(
        (r["key"], r["count"]) for r in counts.collect())


def test_report_documents_round_trip(spark, odd_dir, tmp_dir):
    recs = records_from_cells(read_table(spark, odd_dir, "station_cells"))
    summary = reports.fuel_summary(recs)
    path = f"{tmp_dir}/summary"
    write_report(summary, path)
    write_report(summary, path)  # an existing document is replaced
    files = glob.glob(f"{path}/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        doc = json.load(fh)
    assert set(doc) == {"total_stations", "fuel_type_counts", "state_counts", "access_type_counts"}
    assert list(doc["state_counts"]) == sorted(doc["state_counts"])
    assert read_summary_report(spark, path).first().asDict() == summary.first().asDict()

    state = reports.state_analysis(recs)
    write_state_report(state, f"{tmp_dir}/states")
    back = read_state_report(spark, f"{tmp_dir}/states")
    assert _rows(back.select("state", "station_count", F.to_json("fuel_type_counts"))) == \
        _rows(state.select("state", "station_count", F.to_json("fuel_type_counts")))

    empty = reports.fuel_summary(recs.limit(0))
    write_report(empty, f"{tmp_dir}/empty")
    e = read_summary_report(spark, f"{tmp_dir}/empty").first()
    assert (e["total_stations"], e["fuel_type_counts"], e["state_counts"]) == (0, {}, {})


@pytest.mark.parametrize("shards", [1, 3])
def test_points_documents(spark, sf_small, tmp_dir, shards):
    points = geo.points_from_cells(read_table(spark, sf_small, "station_cells"))
    path = f"{tmp_dir}/points"
    write_points(points, path, shards)
    docs = glob.glob(f"{path}/*/part-*")
    assert len([d for d in docs if os.path.getsize(d) > 0]) == shards
    with open(docs[0], encoding="utf-8") as fh:
        text = fh.read().strip()
    assert text.startswith('{"stations":[') and ": " not in text
    assert _rows(read_points(spark, path)) == _rows(points)


def test_cell_load_supersedes_older_versions(spark, tmp_dir):
    import datetime as dt
    from fuelgrid.schema import FEED_SCHEMA

    def feed(fuel, day):
        row = dict.fromkeys(FEED_SCHEMA.fieldNames())
        row.update(id=5, fuel=fuel, state="IL", source_file="f", received_at=dt.datetime(2024, 1, day))
        return spark.createDataFrame([tuple(row[c] for c in FEED_SCHEMA.fieldNames())], FEED_SCHEMA)

    table = f"{tmp_dir}/cells"
    jobs.station_cells_load_job(spark, feed("ELEC", 1), table)
    jobs.station_cells_load_job(spark, feed("E85", 2), table)
    stored = spark.read.parquet(table)
    assert stored.filter(F.col("qualifier") == "fuel_type_code").count() == 2
    assert scan_cells(stored).first()["fuel"] == "e85"


def _stage_uploads(spark, tables_dir, staging):
    feed = read_table(spark, tables_dir, "fuel_stations").select(*FEED_COLUMNS)
    (feed.withColumn("_file", F.col("source_file")).withColumnsRenamed(HEADER_OF_COLUMN).repartition("_file").write.partitionBy("_file")
     .options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(staging))
    order = [r[0] for r in feed.groupBy("source_file").agg(F.min("received_at").alias("t"))
             .orderBy("t").select("source_file").collect()]
    return feed, order


def _release(staging, landing, names):
    for name in names:
        for i, part in enumerate(sorted(glob.glob(f"{staging}/_file={name}/part-*"))):
            shutil.move(part, f"{landing}/{name}.{i}.csv")


def test_stream_counts_survive_restarts(spark, sf_small, tmp_dir):
    feed, order = _stage_uploads(spark, sf_small, f"{tmp_dir}/staged")
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    checkpoint, snapshots = f"{tmp_dir}/ckpt", f"{tmp_dir}/snap"
    seen = []
    for chunk in (order[:3], order[3:6], order[6:]):
        _release(f"{tmp_dir}/staged", landing, chunk)
        seen += chunk
        counts = running_state_counts(stream_station_csv(spark, landing, max_files_per_trigger=2))
        q = start_snapshot_query(counts, "snapshot", checkpoint, trigger={"availableNow": True}, path=snapshots)
        q.awaitTermination()
        expected = feed.filter(F.col("source_file").isin(seen)).groupBy("state").count()
        assert _rows(latest_snapshot(spark, snapshots)) == _rows(expected)


def test_stream_rows_and_quarantine(spark, sf_small, tmp_dir):
    feed, order = _stage_uploads(spark, sf_small, f"{tmp_dir}/staged")
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    _release(f"{tmp_dir}/staged", landing, order)
    q = (stream_station_csv(spark, landing).writeStream.format("memory").queryName("streamed_rows")
         .option("checkpointLocation", f"{tmp_dir}/c1").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.table("streamed_rows")
    assert streamed.exceptAll(feed).count() == 0 and feed.exceptAll(streamed).count() == 0

    lines = read_table(spark, sf_small, "station_lines")
    staged = f"{tmp_dir}/lines-staged"
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("value", F.col("file_name").alias("_file")).write.partitionBy("_file").text(staged))
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    line_landing = f"{tmp_dir}/lines"
    os.makedirs(line_landing)
    for chunk in (names[:2], names[2:]):
        for name in chunk:
            shutil.move(glob.glob(f"{staged}/_file={name}/part-*")[0], f"{line_landing}/{name}")
        start_quarantine_query(stream_text_lines(spark, line_landing, max_files_per_trigger=2),
                               f"{tmp_dir}/quarantine", f"{tmp_dir}/c2",
                               trigger={"availableNow": True}).awaitTermination()
    assert _rows(read_quarantine(spark, f"{tmp_dir}/quarantine")) == _rows(reject_lines(lines))


def test_quarantined_lines_carry_their_numbers(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/up")
    for name in ("a.csv", "b.csv"):  # made-up uploads; the third line of each is deliberately malformed
        with open(f"{tmp_dir}/up/{name}", "w", encoding="utf-8") as fh:
            fh.write('1,ELEC\n2,E85\n3,"x"y\n4,LPG\n')
    start_quarantine_query(stream_text_lines(spark, f"{tmp_dir}/up"), f"{tmp_dir}/bad", f"{tmp_dir}/ckpt",
                           trigger={"availableNow": True}).awaitTermination()
    got = _rows(read_quarantine(spark, f"{tmp_dir}/bad"))
    assert got == [("a.csv", 3, '3,"x"y'), ("b.csv", 3, '3,"x"y')]


def test_text_lines_keep_carriage_returns_and_empty_lines(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/up")
    with open(f"{tmp_dir}/up/a.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("ID,Fuel Type Code\n1,ELEC\r\n\n2,\"x,\ny\"\n")
    with open(f"{tmp_dir}/up/b.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("3,E85")
    from fuelgrid.sources import read_text_lines
    got = _rows(read_text_lines(spark, f"{tmp_dir}/up"))
    assert got == sorted([("a.csv", 1, "ID,Fuel Type Code"), ("a.csv", 2, "1,ELEC\r"), ("a.csv", 3, ""),
                          ("a.csv", 4, '2,"x,'), ("a.csv", 5, 'y"'), ("b.csv", 1, "3,E85")], key=repr)


def test_text_lines_numbered_across_splits(spark, tmp_dir):
    # Made-up lines of varying length, long enough that each file spans many splits.
    os.makedirs(f"{tmp_dir}/big")
    expected = []
    for name, n in (("one.csv", 3000), ("two.csv", 1700)):
        lines = [f"{i},ELEC,{'x' * (i % 50)},\r" if i % 7 == 0 else f"{i},CNG,{'y' * (i % 13)}" for i in range(n)]
        lines[5] = ""
        with open(f"{tmp_dir}/big/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(name, i + 1, line) for i, line in enumerate(lines)]
    from fuelgrid.sources import read_text_lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, f"{tmp_dir}/big")
        assert df.rdd.getNumPartitions() > 10
        got = _rows(df)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(expected, key=repr)


def test_stream_reads_a_late_file_with_an_old_timestamp(spark, tmp_dir):
    # Made-up station rows in two small uploads; the second arrives later but
    # carries a modification time 400 days older than the first.
    import time
    from fuelgrid.schema import HEADER_LINE, STATION_SCHEMA
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)

    def upload(name, states, age_days):
        path = f"{landing}/{name}"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(HEADER_LINE + "\n")
            for i, state in enumerate(states):
                fh.write(f"{i},ELEC,n,a,,c,{state}" + "," * 17 + "\n")
        stamp = time.time() - age_days * 86400
        os.utime(path, (stamp, stamp))

    counts = None
    upload("a.csv", ["IL", "IL", "WI"], 0)
    for late in (False, True):
        if late:
            upload("b.csv", ["IL", "IN"], 400)
        stream = stream_station_csv(spark, landing, schema=STATION_SCHEMA)
        start_snapshot_query(running_state_counts(stream), "snapshot", f"{tmp_dir}/ckpt",
                             trigger={"availableNow": True}, path=f"{tmp_dir}/snap").awaitTermination()
        counts = {r["state"]: r["count"] for r in latest_snapshot(spark, f"{tmp_dir}/snap").collect()}
    assert counts == {"IL": 3, "WI": 1, "IN": 1}


def test_every_snapshot_is_the_count_of_the_files_seen(spark, tmp_dir):
    # Made-up uploads: each file holds a different number of rows, so every
    # micro-batch (one file each) must grow the snapshot by exactly one file.
    from fuelgrid.schema import HEADER_LINE, STATION_SCHEMA
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    files = {"a.csv": ["IL"] * 3, "b.csv": ["WI", "IL"], "c.csv": ["IN"] * 5 + [None, ""], "d.csv": ["il"]}
    spelled = {None: "", "": '""'}
    for name, states in files.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write(HEADER_LINE + "\n")
            fh.writelines(f"{i},ELEC,n,a,,c,{spelled.get(s, s)}" + "," * 17 + "\n" for i, s in enumerate(states))
    stream = stream_station_csv(spark, landing, schema=STATION_SCHEMA, max_files_per_trigger=1)
    start_snapshot_query(running_state_counts(stream), "snapshot", f"{tmp_dir}/ckpt",
                         trigger={"availableNow": True}, path=f"{tmp_dir}/snap",
                         keep_snapshots=None).awaitTermination()
    snaps = spark.read.parquet(f"{tmp_dir}/snap")
    per_epoch = {}
    for r in snaps.collect():
        per_epoch.setdefault(r["epoch"], {})[r["state"]] = r["count"]
    assert len(per_epoch) == len(files)
    seen: dict = {}
    remaining = dict(files)
    for epoch in sorted(per_epoch):
        added = [n for n, states in remaining.items()
                 if all(per_epoch[epoch].get(s, 0) - seen.get(s, 0) == states.count(s) for s in set(states))
                 and sum(per_epoch[epoch].values()) - sum(seen.values()) == len(states)]
        assert added, epoch
        remaining.pop(added[0])
        seen = per_epoch[epoch]

    # By default superseded snapshots go, but for the one before the newest.
    start_snapshot_query(running_state_counts(stream), "snapshot", f"{tmp_dir}/ckpt-few",
                         trigger={"availableNow": True}, path=f"{tmp_dir}/few").awaitTermination()
    assert len([f for f in os.listdir(f"{tmp_dir}/few") if f.startswith("epoch=")]) == 2
    assert {r["state"]: r["count"] for r in latest_snapshot(spark, f"{tmp_dir}/few").collect()} == seen
    assert seen == {"IL": 4, "WI": 1, "IN": 5, None: 1, "": 1, "il": 1}


def test_memory_and_console_sinks(spark, tmp_dir):
    from fuelgrid.schema import HEADER_LINE, STATION_SCHEMA
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER_LINE + "\n" + "1,ELEC,n,a,,c,IL" + "," * 17 + "\n")
    for sink in ("memory", "console"):
        stream = stream_station_csv(spark, landing, schema=STATION_SCHEMA)
        q = start_snapshot_query(running_state_counts(stream), sink, f"{tmp_dir}/ckpt-{sink}",
                                 trigger={"availableNow": True}, query_name=f"state_counts_{sink}")
        q.awaitTermination()
        assert q.exception() is None
    assert [tuple(r) for r in spark.table("state_counts_memory").collect()] == [("IL", 1)]


def test_key_counts_text_keys_may_hold_tabs(spark, tmp_dir):
    from fuelgrid.plans.jobs import read_key_counts_text
    counts = spark.createDataFrame([("el\tec_il", 3), ("bd_in", 12)], "key string, count bigint")
    write_key_counts_text(counts, f"{tmp_dir}/k")
    assert _rows(read_key_counts_text(spark, f"{tmp_dir}/k")) == _rows(counts)


def test_stream_reads_a_file_with_an_old_timestamp(spark, tmp_dir):
    from fuelgrid.schema import STATION_SCHEMA, HEADER_NAMES
    from fuelgrid.streaming import stream_station_csv

    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    for round_, (name, stamp) in enumerate((("new.csv", None), ("old.csv", 0))):
        with open(f"{landing}/{name}", "w") as f:  # made-up uploads
            f.write(",".join(HEADER_NAMES) + f"\n{round_},ELEC" + "," * 22 + "\n")
        if stamp is not None:
            os.utime(f"{landing}/{name}", (stamp, stamp))
        (stream_station_csv(spark, landing, schema=STATION_SCHEMA).writeStream.format("parquet")
         .option("path", f"{tmp_dir}/out").option("checkpointLocation", f"{tmp_dir}/ckpt")
         .trigger(availableNow=True).start().awaitTermination())
    assert sorted(r["id"] for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == [0, 1]


def test_indented_point_document_loads(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/points")
    with open(f"{tmp_dir}/points/a.json", "w") as f:
        f.write('{\n  "stations": [\n    {"id": "1", "latitude": 1.5,\n     "longitude": -2.0}\n  ]\n}\n')
    assert [tuple(r) for r in read_points(spark, f"{tmp_dir}/points").collect()] == [("1", 1.5, -2.0)]
