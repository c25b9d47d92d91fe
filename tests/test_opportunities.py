"""Automation backlog and what follows from it; themes and catalog are made up for the tests."""
import pytest
from pyspark.sql import functions as F

from servicelens.operators import findings as FD
from servicelens.operators import opportunities as O

K = ["export_id"]
USE_CASE = "struct<trigger:string,target_system:string,permissions:string,steps:array<string>,feasibility:string,fallback:string,approval:string,impact:string>"


@pytest.fixture(scope="module")
def enriched(spark):
    themes = spark.createDataFrame(
        [(1, "Access", 50, 50.0, "High"), (1, "Mail", 25, 25.0, "Medium"), (1, "Print", 9, 9.0, "Low"), (1, "New", 16, 16.0, "High")],
        "export_id long, theme string, count long, pct double, confidence string")
    steps = ("asked", "directory", "write", ["check", "reset"], "High", "person", "none", "fast")
    catalog = spark.createDataFrame(
        [("Access", ["B", "A"], 30, 50, "High", "Low", "Low", steps), ("Mail", ["A"], 10, 90, "Low", "Medium", "Medium", None),
         ("Print", ["D", "F"], 50, 50, "Low", "High", "High", steps)],
        f"theme string, automation_types array<string>, band_low_pct int, band_high_pct int, mttr_gain string, risk string, complexity string, use_case {USE_CASE}")
    return O.enriched_themes(themes, catalog).cache()


@pytest.fixture(scope="module")
def backlog(enriched):
    return O.opportunity_backlog(enriched, K).cache()


def values(df, *order):
    return [tuple(r)[1:] for r in df.orderBy(*order).collect()]


def test_backlog(enriched, backlog):
    # Halves go to the even number: 25 * 10 % = 2.5 gives 2, 25 * 90 % = 22.5 gives 22, 9 * 50 % = 4.5 gives 4.
    assert values(backlog.select(*K, *O.BACKLOG_COLUMNS), "position") == [
        ("Access", 1, 50, 50.0, "Workflow Automation", 15, 25, "Low", "Low", "High"),
        ("Mail", 2, 25, 25.0, "Knowledge AI", 2, 22, "Medium", "Medium", "Medium"),
        ("Print", 3, 9, 9.0, "Agentic AI", 4, 4, "High", "High", "Low")]
    assert values(O.opportunity_confidence(enriched, K), "theme") == [
        ("Access", "High", "High"), ("Mail", "Medium", "Medium"), ("New", "High", "Medium"), ("Print", "Low", "Low")]
    assert ("New", 16, ["F"], "No Automation Recommended") in values(O.solution_map(enriched, K), "theme")


def test_use_cases_need_ten_tickets(enriched):
    assert values(O.agentic_backlog(enriched, K), "position") == [
        ("Access", 1, 50, "asked", "directory", "write", ["check", "reset"], "High", "person", "none", "fast", "High")]


def test_estimate_and_pilot(spark, backlog):
    lines = spark.createDataFrame([(1, 100), (2, 5)], "export_id long, lines long")
    assert values(O.roi_summary(backlog, lines, K), "export_id") == [(100, 84, 21, 51, 21.0, 51.0), (5, 0, 0, 0, 0.0, 0.0)]
    assert values(O.recommend_pilot(backlog, K), "export_id") == [("Access", "Workflow Automation", 50.0, 50.0, 100.0, 100.0, 100.0, 50, "High", "Low")]


def test_quick_wins_and_roadmap(backlog):
    assert values(FD.quick_wins(backlog), "position") == [
        (1, "Access", "Workflow Automation", 30, 50, "Low", "High"), (2, "Mail", "Knowledge AI", 10, 90, "Medium", "Medium")]
    assert values(FD.roadmap(backlog), "phase", "position") == [("days_0_30", 1, "Mail"), ("days_30_60", 1, "Access"), ("days_60_90", 1, "Print")]
    rest = backlog.filter(F.col("theme") != "Mail").withColumn("position", F.when(F.col("theme") == "Access", 1).otherwise(2))
    assert values(FD.roadmap(rest), "phase", "position")[:2] == [("days_0_30", 1, "Access"), ("days_0_30", 2, "Print")]
