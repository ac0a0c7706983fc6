"""The command line runs the jobs end to end in its own Spark process."""

import glob
import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-m", "fuelgrid", *args], cwd=ROOT, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    return done


def test_summary_report_command(data_root, tmp_dir):
    out = f"{tmp_dir}/summary"
    done = run_cli("summary-report", f"{data_root}/sf0.001/station_cells.parquet", out)
    with open(glob.glob(f"{out}/part-*")[0], encoding="utf-8") as fh:
        doc = json.load(fh)
    assert doc["total_stations"] == sum(doc["state_counts"].values()) > 0
    assert "rows scanned" in done.stderr


def test_key_count_command_reads_text_uploads(tmp_dir):
    # Made-up upload with a header, a good record, a short record and a malformed line.
    os.makedirs(f"{tmp_dir}/up")
    with open(f"{tmp_dir}/up/u.csv", "w", encoding="utf-8") as fh:
        fh.write('ID,Fuel Type Code,a,b,c,d,State\n1,ELEC,"a, b",x,,c,IL,z\n4,ELEC,short\n6,ELEC,"open,x,,c,IL\n')
    run_cli("fuel-state-key-counts", f"{tmp_dir}/up", f"{tmp_dir}/keys", "--rejects", f"{tmp_dir}/bad")
    with open(glob.glob(f"{tmp_dir}/keys/part-*")[0], encoding="utf-8") as fh:
        assert fh.read() == "elec_il\t1\n"
    assert glob.glob(f"{tmp_dir}/bad/part-*")


def test_chart_and_map_commands(data_root, tmp_dir):
    tables = f"{data_root}/sf0.001"
    run_cli("chart-tables", tables, f"{tmp_dir}/charts")
    run_cli("map-layers", tables, f"{tmp_dir}/maps")
    from fuelgrid.__main__ import CHART_TABLES, MAP_LAYERS
    for name in CHART_TABLES:
        assert glob.glob(f"{tmp_dir}/charts/{name}/part-*"), name
    for name in MAP_LAYERS:
        assert glob.glob(f"{tmp_dir}/maps/{name}/part-*"), name


def test_stream_commands_once(tmp_dir):
    # Made-up uploads: one station CSV file and one CSV text file with a malformed line.
    from fuelgrid.schema import HEADER_LINE
    os.makedirs(f"{tmp_dir}/stations")
    with open(f"{tmp_dir}/stations/a.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER_LINE + "\n" + "1,ELEC,n,a,,c,IL" + "," * 17 + "\n" + "2,E85,n,a,,c,WI" + "," * 17 + "\n")
    run_cli("stream-state-counts", f"{tmp_dir}/stations", f"{tmp_dir}/ck1", "--sink", "snapshot",
            "--path", f"{tmp_dir}/snap", "--once")
    assert glob.glob(f"{tmp_dir}/snap/epoch=*/part-*")
    os.makedirs(f"{tmp_dir}/lines")
    with open(f"{tmp_dir}/lines/u.csv", "w", encoding="utf-8") as fh:
        fh.write('ID,Fuel Type Code,a,b,c,d,State\n1,ELEC,n,x,,c,IL\n6,ELEC,"open,x,,c,IL\n')
    run_cli("stream-line-validation", f"{tmp_dir}/lines", f"{tmp_dir}/q", f"{tmp_dir}/k", f"{tmp_dir}/ck2", "--once")
    assert glob.glob(f"{tmp_dir}/q/epoch=*/part-*") and glob.glob(f"{tmp_dir}/k/epoch=*/part-*")
