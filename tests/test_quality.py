"""Data quality of exports made up for the tests, as delivered: raw cells of one layout without an application column."""

import pytest
from pyspark.sql import functions as F

from servicelens.operators import quality as Q
from servicelens.operators.tickets import classification_text_expr, mapped_lines

HEADERS = ["number", "opened", "resolved", "state", "priority", "category", "assignment_group", "short_description", "reopen_count", "escalated"]
ROWS = [
    (1, 2, "T1", "2024-01-01 00:00:00", "2024-01-01 12:00:00", "Closed", "1", "Net", "L1", "slow", "2.0", "yes"),
    (1, 3, "T1", "2024-01-03 23:00:00", "2024-01-04 00:00:00", "Closed ", "1", None, "L1", None, "-1", "maybe"),
    (1, 4, "T2", "2024-01-02 00:00:00", None, "Open", "P1", "Net", None, "down", "n/a", None),
    (1, 5, None, "junk", None, None, "nan", "Net", "L1", "N/A", None, "no"),
    (2, 2, "T9", "junk", None, None, None, None, None, None, None, None),
]


def rows(df, key=0):
    return {tuple(r)[key]: tuple(r)[key + 1:] for r in df.filter("export_id = 1").collect()}


def test_empty_rows_and_columns(spark):
    """A made-up export with a row and a column of null tokens only, beside one whose columns are all used."""
    raw = spark.createDataFrame(
        [(1, 2, "a", "NA", "x"), (1, 3, "nan", "", None), (1, 4, " ", None, "N/A"), (2, 2, "b", "c", "NULL "), (2, 3, None, "null", "0")],
        "export_id long, line_no long, `first.name` string, colour string, note string")
    got = {tuple(r) for r in Q.clean_table_profile(raw).collect()}
    assert got == {(1, "first.name", 2, True, 2), (1, "colour", 0, False, 2), (1, "note", 1, True, 2),
                   (2, "first.name", 1, True, 2), (2, "colour", 1, True, 2), (2, "note", 2, True, 2)}


def test_classification_text(spark):
    parts = spark.createDataFrame([(" Printer\t DOWN ", "nan", "Room\n4"), (None, None, None), ("ÄRGER", "", "x")], "a string, b string, c string")
    assert [r[0] for r in parts.select(classification_text_expr([F.col(c) for c in "abc"])).collect()] == ["printer down room 4", "", "ärger x"]


def test_grades(spark):
    got = spark.createDataFrame([(80,), (79,), (60,), (59,), (40,), (39,)], "s int").select(Q.grade(F.col("s"))).collect()
    assert [r[0] for r in got] == ["Strong", "Adequate", "Adequate", "Weak", "Weak", "Poor"]


def test_lines_of_exports_without_ids_repeat_as_a_whole(spark):
    """A made-up export whose ids are all null tokens, with a column that no field uses."""
    cells = [("NA", "x", None, "1"), (None, "x", "", "1"), (None, None, "x", "1"), (None, "x", None, "2"), ("", "x ", None, "1")]
    with_ids = [("T1", "a", None, "1"), ("T1", "b", None, "1"), (None, "a", None, "1"), (None, "b", None, "2")]
    rows = [(1, i, *c) for i, c in enumerate(cells)] + [(2, i, *c) for i, c in enumerate(with_ids)]
    raw = spark.createDataFrame(rows, "export_id long, line_no long, number string, category string, priority string, colour string")
    got = {tuple(r) for r in Q.duplicate_count(mapped_lines(raw, "standard")).collect()}
    assert got == {(1, 5, 4, 1), (2, 4, 2, 2)}
