"""Small inputs made up for the tests, with results worked out by hand."""
from datetime import datetime as D

from pyspark.sql import functions as F

from servicelens.operators.findings import uat_cases
from servicelens.operators.ranking import global_position
from servicelens.plans.coverage import coverage_gaps, late_rows

EXPORTS = "export_id long, desk_id long, window_start timestamp_ntz, exported_at timestamp_ntz"


def test_positions_are_exact_over_many_rows_with_ties(spark):
    rows = spark.range(120_000).select("id", (F.col("id") * 7919 % 1000).alias("key"))
    got = global_position(rows, [F.col("key").desc(), F.col("id").asc()])
    row = got.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(row) == (120_000, 1, 120_000)
    first = [r.id for r in got.filter("position <= 3").orderBy("position").collect()]
    assert first == [r.id for r in rows.orderBy(F.desc("key"), "id").limit(3).collect()]


def test_approval_theme_may_rank_below_the_listed_ones(spark):
    themes = [f"T{i}" for i in range(8)]
    facts = spark.createDataFrame(
        [(1, themes, [*themes, "Approval / Workflow"], ["P1"], [], [], None, 0)],
        "export_id long, eligible8 array<string>, eligible_all array<string>, priorities4 array<string>, groups6 array<string>,"
        "missing_core array<string>, slowest_theme string, duplicate_rows long")
    rows = uat_cases(facts).filter("area = 'approvals'").orderBy("case_id").collect()
    assert [(r.gate, r.subject) for r in rows] == [("Must", "Approval / Workflow"), ("Should", "Approval / Workflow")]


def test_coverage_gaps(spark):
    day = lambda n: D(2024, 1, n)
    rows = [(1, 1, day(1), day(5)), (2, 1, day(3), day(4)), (3, 1, day(5), day(6)), (4, 1, day(8), day(10)), (5, 2, day(2), day(9)), (6, 2, day(9), day(9))]
    got = coverage_gaps(spark.createDataFrame(rows, EXPORTS)).collect()
    assert {tuple(r) for r in got} == {(1, day(6), day(8), 2.0, False), (2, day(9), day(10), 1.0, True)}


def test_late_rows(spark):
    exports = spark.createDataFrame([(1, 7, D(2024, 1, 2), D(2024, 1, 9)), (2, 7, D(2024, 1, 2), D(2024, 1, 9))], EXPORTS)
    lines = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 2)), (1, D(2024, 1, 3)), (1, None), (9, D(2024, 1, 1))], "export_id long, created timestamp_ntz")
    assert {tuple(r) for r in late_rows(lines, exports).collect()} == {(1, 7, 4, 3, 1, 33.3), (2, 7, 0, 0, 0, None)}
