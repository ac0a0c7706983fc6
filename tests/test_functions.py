"""Scalar functions on hand-built values, including odd ones."""

from pyspark.sql import functions as F

from fuelgrid.functions import (composite_key, decode_utf8, fill_unknown, normalize_code, open_year,
                                parse_double, percent_half_up)
from fuelgrid.functions.csvline import field_text, has_min_fields, is_header, is_well_formed


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_double(spark):
    values = [" 41.5 ", "1e2", None, "", "41,5", " ", "n/a", "-87.6", "+3", ".5", "5.", "NaN", "Infinity",
              "1.5d", "0x1p3", "\t12\r"]
    got = _one_col(spark, values, lambda c: parse_double(c))
    assert got == [41.5, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, -87.6, 3.0, 0.5, 5.0, 0.0, 0.0, 0.0, 0.0, 12.0]
    assert _one_col(spark, ["x", "2"], lambda c: parse_double(c, None)) == [None, 2.0]


def test_open_year(spark):
    values = ["01/05/2020", "1/5/2020", "02/30/2020", "2020-01-05", " 01/05/2020", "01/05/2020 00:00:00",
              "", None, "n/a", "12/31/1999", "02/29/2024", "02/29/2023"]
    got = _one_col(spark, values, open_year)
    assert got == [2020, None, None, None, None, None, None, None, None, 1999, 2024, None]


def test_normalize_code(spark):
    values = ["\tIL\t", " ELEC ", None, "", "   ", "Il\r", "ÉLEC"]
    assert _one_col(spark, values, normalize_code) == ["il", "elec", None, "", "", "il", "élec"]
    assert _one_col(spark, values, lambda c: normalize_code(c, trim=False))[0] == "\til\t"


def test_composite_key_and_fill_unknown(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), (None, "x"), ("e", "")], "f string, s string")
    assert [r[0] for r in df.select(composite_key("f", "s")).collect()] == ["a_b_c", "a_b_c", None, "e_"]
    assert [r[0] for r in df.select(fill_unknown("f")).collect()] == ["a_b", "a", "unknown", "e"]


def test_decode_utf8_replaces_bad_bytes(spark):
    # Made-up byte strings: one valid, one with a stray continuation byte.
    df = spark.createDataFrame([(bytearray("Café".encode()),), (bytearray(b"ab\x80c"),)], "b binary")
    assert [r[0] for r in df.select(decode_utf8("b")).collect()] == ["Café", "ab�c"]


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (1, 8), (0, 5), (5, 5)], "c long, t long")
    got = [r[0] for r in df.select(percent_half_up("c", "t")).collect()]
    assert got == [6.3, 33.3, 66.7, 12.5, 0.0, 100.0]


LINES = [
    ("ID,Fuel Type Code,a,b,c,d,State", "header"),
    ('1,ELEC,"a, b",x,,c,IL,z,z', ("ELEC", "IL")),
    ('2,ELEC,"say ""hi"", ok",x,,c,IL', ("ELEC", "IL")),
    ('3, Elec ,a"b,x,,c, IL', (" Elec ", " IL")),
    ("4,ELEC,short", "short"),
    ("5,ELEC,n,x,,c,", ("ELEC", None)),
    ('6,ELEC,"open,x,,c,IL', "reject"),
    ('7,ELEC,"a"b,x,,c,IL', "reject"),
    ('8,ELEC,n,x,,c,IL,"open', "reject"),
    ('9,"EL""EC"  ,n,x,,c,"I,L"\r', ('EL"EC', "I,L")),
    ("", "short"),
]


def test_line_classification(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "i int, v string")
    line = F.regexp_replace("v", "\r$", "")
    rows = df.orderBy("i").select(is_header(F.col("v")), is_well_formed(line), has_min_fields(line, 7),
                                  field_text(line, 1), field_text(line, 6)).collect()
    for (text, expected), (header, good, long_enough, fuel, state) in zip(LINES, rows):
        if expected == "header":
            assert header, text
        elif expected == "reject":
            assert not good, text
        elif expected == "short":
            assert good and not long_enough, text
        else:
            assert good and long_enough and (fuel, state) == expected, text


def test_decode_utf8_matches_maximal_subpart_replacement(spark):
    # Made-up byte strings covering truncated, overlong, surrogate and out-of-range sequences.
    cases = [b"\xe2\x82", b"\xff\xfe", b"a\xe2\x82b", b"\xc3\x28", b"\xf0\x9f\x98", b"\xed\xa0\x80",
             b"\xc0\xaf", b"\xf4\x90\x80\x80", b"ok\xe2\x82\xac"]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(cases)], "i int, b binary")
    got = [r[0] for r in df.orderBy("i").select(decode_utf8("b")).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases]


def test_final_line_terminators_are_ordinary_characters(spark):
    from fuelgrid.functions.numbers import is_decimal_text

    row = spark.range(1).select(
        is_well_formed(F.lit('"a" ')).alias("line"), is_decimal_text(F.lit("41.5 ")).alias("number"),
        normalize_code(F.lit("IL \u0085")).alias("code"), open_year(F.lit("2020-03-01"), "yyyy-MM-dd").alias("year")).first()
    assert tuple(row) == (False, False, "il \u0085", 2020)
