"""Property tests: generated inputs against small plain-Python implementations."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelgrid.functions.csvline import field_text, has_min_fields, is_well_formed
from fuelgrid.operators import reports
from fuelgrid.operators.records import records_from_cells
from fuelgrid.sources.cells import scan_cells

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
CELL_NAMES = [("fuel", "fuel_type_code"), ("info", "state"), ("access", "groups_with_access_code"),
              ("location", "latitude"), ("location", "longitude"), ("info", "city"), ("meta", "source"),
              ("fuel", "fuel_type")]
MAPPING = {"fuel": "fuel:fuel_type_code", "state": "info:state", "access": "access:groups_with_access_code",
           "lat_text": "location:latitude", "lon_text": "location:longitude"}

cell_rows = st.lists(st.tuples(st.sampled_from(["1", "2", "3", "10"]), st.sampled_from(CELL_NAMES),
                               st.integers(0, 5), st.binary(max_size=4)), max_size=40)


def _cells_frame(spark, rows):
    # Made-up cells; a (row, cell, version) triple always carries one value, as in a real table.
    by_version = {}
    for key, (fam, qual), version, value in rows:
        by_version.setdefault((key, fam, qual, version), value)
    table = [(k, f, q, v, bytearray(x)) for (k, f, q, v), x in by_version.items()]
    table += table[: len(table) // 3]  # repeated cell rows
    return by_version, spark.createDataFrame(table, "row_key string, family string, qualifier string, "
                                                    "version bigint, value binary")


@SETTINGS
@given(rows=cell_rows, partitions=st.integers(1, 5))
def test_cell_scan_matches_newest_versions(spark, rows, partitions):
    by_version, df = _cells_frame(spark, rows)
    expected = {}
    for (key, fam, qual, version), value in by_version.items():
        entry = expected.setdefault(key, {})
        name = f"{fam}:{qual}"
        if name in MAPPING.values() and (name not in entry or version > entry[name][0]):
            entry[name] = (version, value)
    got = {r["id"]: r.asDict() for r in scan_cells(df.repartition(partitions), MAPPING).collect()}
    assert set(got) == set(expected)
    for key, cells in expected.items():
        for out, name in MAPPING.items():
            want = cells[name][1].decode("utf-8", "replace") if name in cells else None
            assert got[key][out] == want


@SETTINGS
@given(rows=cell_rows, partitions=st.integers(1, 5))
def test_summary_counts_are_partition_independent(spark, rows, partitions):
    _, df = _cells_frame(spark, rows)
    one = reports.fuel_summary(records_from_cells(df.coalesce(1))).first().asDict()
    many = reports.fuel_summary(records_from_cells(df.repartition(partitions))).first().asDict()
    assert one == many
    assert all(sum(one[m].values()) == one["total_stations"]
               for m in ("fuel_type_counts", "state_counts", "access_type_counts"))


def split_fields(line):
    """Fields of a line by the quoting rules, or None when it is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            text = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        text.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                text.append(line[i])
                i += 1
            while i < n and line[i] in " \t\n\x0b\f\r":
                i += 1
            fields.append("".join(text))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


line_text = st.text(alphabet=list('ab ,"\t') + ["é"], max_size=30)


@SETTINGS
@given(lines=st.lists(line_text, min_size=1, max_size=30))
def test_line_classification_matches_a_field_scanner(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "i int, v string")
    rows = df.orderBy("i").select(is_well_formed("v"), has_min_fields("v", 3),
                                  field_text("v", 0), field_text("v", 2)).collect()
    for line, (good, three, first, third) in zip(lines, rows):
        fields = split_fields(line)
        assert good == (fields is not None), line
        assert three == (fields is not None and len(fields) >= 3), line
        if fields is not None and len(fields) >= 3:
            assert (first, third) == (fields[0] or None, fields[2] or None), line


@SETTINGS
@given(values=st.lists(st.text(alphabet=string.digits + "+-.eE ,x\t", max_size=8), min_size=1, max_size=20))
def test_parse_double_matches_python(spark, values):
    import re
    from fuelgrid.functions.numbers import parse_double
    pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_double(F.col("v"))).collect()]
    for value, parsed in zip(values, got):
        stripped = value.strip("".join(chr(c) for c in range(0x21)))
        assert parsed == (float(stripped) if pattern.fullmatch(stripped) else 0.0), value


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=30))
def test_percent_half_up_matches_exact_fractions(spark, pairs):
    from fractions import Fraction
    from fuelgrid.functions.numbers import percent_half_up
    rows = [(i, min(c, t), t) for i, (c, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, c long, t long")
    got = [r[0] for r in df.orderBy("i").select(percent_half_up("c", "t")).collect()]
    for (_, c, t), share in zip(rows, got):
        tenths = Fraction(1000 * c, t)
        want = int(tenths + Fraction(1, 2))  # half up, exactly
        assert share == want / 10, (c, t)
