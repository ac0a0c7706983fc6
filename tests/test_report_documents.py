"""The three report documents for a fixed mix of 1,828 station records.

The records are made up for the test, expanded from the state-by-fuel and
access-label counts below.  They check grouping and document shape, not
parsing.
"""

import glob
import json

from fuelgrid.operators import reports
from fuelgrid.sinks import write_report, write_state_report

# Stations per state and fuel code.
STATE_FUEL = {
    "il": {"elec": 1271, "e85": 188, "bd": 93, "lpg": 42, "cng": 24, "lng": 1},
    "in": {"elec": 72, "e85": 46, "lpg": 5, "cng": 4, "lng": 1},
    "wi": {"elec": 52, "e85": 22, "lpg": 3, "cng": 2},
    "az": {"elec": 1},
    "ct": {"elec": 1},
}
# Access labels: (all stations, electric stations).
ACCESS = {
    "Public": (1492, 1160),
    "Private": (99, 85),
    "TEMPORARILY UNAVAILABLE (Public)": (98, 98),
    "Public - Call ahead": (55, 29),
    "Public - Credit card at all times": (35, 15),
    "Private - Government only": (28, 7),
    "Public - Credit card after hours": (14, 0),
    "Private - Fleet customers only": (4, 1),
    "PLANNED - not yet accessible (Public)": (2, 2),
    "PLANNED - not yet accessible (Public - Credit card at all times)": (1, 0),
}


def fixed_mix_records(spark):
    ev_labels = [label for label, (_, ev) in ACCESS.items() for _ in range(ev)]
    other_labels = [label for label, (n, ev) in ACCESS.items() for _ in range(n - ev)]
    rows = []
    for state, fuels in STATE_FUEL.items():
        for fuel, n in fuels.items():
            for _ in range(n):
                labels = ev_labels if fuel == "elec" else other_labels
                rows.append((str(len(rows) + 1), fuel, state, labels.pop()))
    return spark.createDataFrame(rows, "id string, fuel string, state string, access string")


def _document(path):
    with open(glob.glob(f"{path}/part-*")[0], encoding="utf-8") as fh:
        return json.load(fh)


def test_summary_document(spark, tmp_dir):
    write_report(reports.fuel_summary(fixed_mix_records(spark)), f"{tmp_dir}/summary")
    doc = _document(f"{tmp_dir}/summary")
    assert doc == {
        "total_stations": 1828,
        "fuel_type_counts": {"e85": 256, "bd": 93, "lng": 2, "cng": 30, "lpg": 50, "elec": 1397},
        "state_counts": {"wi": 79, "il": 1619, "az": 1, "in": 128, "ct": 1},
        "access_type_counts": {label: n for label, (n, _) in ACCESS.items()},
    }


def test_state_document(spark, tmp_dir):
    write_state_report(reports.state_analysis(fixed_mix_records(spark)), f"{tmp_dir}/states")
    doc = _document(f"{tmp_dir}/states")
    assert doc == {state: {"station_count": sum(fuels.values()), "fuel_type_counts": fuels}
                   for state, fuels in STATE_FUEL.items()}
    assert list(doc) == sorted(doc)


def test_ev_document(spark, tmp_dir):
    write_report(reports.ev_analysis(fixed_mix_records(spark)), f"{tmp_dir}/ev")
    assert _document(f"{tmp_dir}/ev") == {
        "total_ev_stations": 1397,
        "ev_access_type_counts": {label: ev for label, (_, ev) in ACCESS.items() if ev},
    }
