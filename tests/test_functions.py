from datetime import datetime

from pyspark.sql import functions as F

from servicelens.functions.numbers import parse_nonnegative_whole, parse_plain_decimal, round_half_even
from servicelens.functions.text import clean_feedback_text, clean_text, null_tokens, safe_cell
from servicelens.functions.timestamps import matching_formats, parse_timestamp
from servicelens.functions.vocab import normalize_priority, normalize_status, parse_flag


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_round_half_even_uses_exact_binary_value(spark):
    vals = [0.35, 2.675, 0.25, 1.05, -0.04, 1234567.25, None, float("nan")]
    got = _col(spark, vals, lambda c: round_half_even(c, 1), "double")
    assert got == [round(v, 1) + 0.0 if v is not None and v == v else None for v in vals]
    assert _col(spark, [2.5, 3.5, 2.675], lambda c: round_half_even(c, 2), "double") == [2.5, 3.5, 2.67]
    assert _col(spark, [2.5, 3.5, -0.5], lambda c: round_half_even(c, 0), "double") == [2.0, 4.0, 0.0]


def test_clean_text_trims_unicode_whitespace_and_nulls_tokens(spark):
    vals = ["  a b ", "\tnan\n", "None", "NULL", " N/A ", " x　", "", None, "null "]
    assert _col(spark, vals, clean_text) == ["a b", None, None, "NULL", "N/A", "x", None, None, None]
    assert _col(spark, ["n/a", " NA ", "Treatment ", "CONTROL"], clean_feedback_text) == [
        None, None, "Treatment", "CONTROL"]
    assert _col(spark, ["NA", "n/a", " NA", "x", ""], null_tokens) == [None, None, " NA", "x", None]


def test_safe_cell(spark):
    vals = ["=1+2", "+x", "-3", "@a", " =x", None, "ok"]
    assert _col(spark, vals, safe_cell) == ["'=1+2", "'+x", "'-3", "'@a", " =x", "", "ok"]


def test_vocabularies(spark):
    assert _col(spark, [" 1 ", "Critical", "sev2", "1 - Critical", "P3 - Medium", "", None, "Lowest"],
                normalize_priority) == ["P1", "P1", "P2", "1 - Critical", "P3 - Medium", "", None, "P5"]
    assert _col(spark, ["Closed ", "canceled", "On Hold", "To Do", "work in progress", None],
                normalize_status) == ["Resolved", "Cancelled", "Pending", "To Do", "In Progress", None]


def test_feedback_parsers(spark):
    assert _col(spark, ["yes", " Y ", "0", "FALSE", "t", "unknown", "", None, "2"], parse_flag) == [
        True, True, False, False, None, None, None, None, None]
    assert _col(spark, ["2.0", " 1 ", "0", "-1", "1.5", "x", "", None, "NaN"], parse_nonnegative_whole) == [
        2, 1, 0, None, None, None, None, None, None]
    assert _col(spark, ["12.5", "-3", "NaN", "12h", " 7 ", ""], parse_plain_decimal) == [
        12.5, -3.0, None, None, 7.0, None]


def test_timestamp_formats(spark):
    cases = [
        ("2024-02-29 13:05:09", 1, datetime(2024, 2, 29, 13, 5, 9)),
        ("2023-02-29 13:05:09", 1, None),
        ("2024-12-01T00:07:07+02:00", 2, datetime(2024, 11, 30, 22, 7, 7)),
        ("2024-12-01T00:07:07.250Z", 2, datetime(2024, 12, 1, 0, 7, 7, 250000)),
        ("2024-12-01T00:07:07-0500", 2, datetime(2024, 12, 1, 5, 7, 7)),
        ("02/03/2024 10:00", 3, datetime(2024, 2, 3, 10, 0)),
        ("02/03/2024 10:00", 4, datetime(2024, 3, 2, 10, 0)),
        ("12/31/2024 12:30 AM", 5, datetime(2024, 12, 31, 0, 30)),
        ("31/12/2024 01:30 pm", 6, datetime(2024, 12, 31, 13, 30)),
        ("12-31-2024 11:59:59 PM", 7, datetime(2024, 12, 31, 23, 59, 59)),
        ("31-12-2024 00:10:00 AM", 8, None),
        (" 2024-01-01 00:00:00 ", 1, datetime(2024, 1, 1)),
        ("TBD", 1, None),
    ]
    df = spark.createDataFrame([(v, f) for v, f, _ in cases], "v string, f int")
    got = []
    for (v, f, _), row in zip(cases, df.collect()):
        got.append(spark.createDataFrame([(v,)], "x string").select(parse_timestamp(F.col("x"), f)).first()[0])
    assert got == [e for _, _, e in cases]


def test_timestamps_of_a_batch_take_each_row_s_own_format(spark):
    cells = [("02/03/2024 10:00", 4, [3, 4]), ("02/13/2024 10:00", 3, [3]), ("2024-01-02T10:00:00.5-01:30", 2, [2]), ("2024-01-02 10:00:00", None, [1]),
             ("2024-01-02 10:00:00\x00", 1, []), ("٢٠/01/2024 10:00", 4, []), (None, 1, [])]
    df = spark.createDataFrame([(i, cell, fmt) for i, (cell, fmt, _) in enumerate(cells)], "i int, x string, f int").coalesce(1)
    rows = df.select("i", parse_timestamp(F.col("x"), F.col("f")).alias("time"), matching_formats(F.col("x")).alias("formats")).orderBy("i").collect()
    assert [r.time for r in rows] == [datetime(2024, 3, 2, 10), datetime(2024, 2, 13, 10), datetime(2024, 1, 2, 11, 30, 0, 500000), None, None, None, None]
    assert [r.formats for r in rows] == [sum(1 << k for k in found) for *_, found in cells]
