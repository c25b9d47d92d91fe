"""Summaries of a small export made up for the tests, worked out by hand.

Export 1 has six access tickets (1 to 6 hours), five mail tickets (10 to 50
hours) and one unclassified ticket about which nothing is known.
"""
from datetime import datetime as D

import pytest
from pyspark.sql import functions as F

from servicelens.operators import summaries as S

SCHEMA = ("export_id long, theme string, theme_score int, created timestamp_ntz, status string, priority string, type string, category string,"
          "subcategory string, application string, assignment_group string, short_description string, mttr_hours double")
ACCESS_APPS = ["A", "A", "A", "A", "B", None]
ROWS = [(1, "Access", 2, D(2024, 1, 5), "Resolved", "P3", "Incident", None, None, app, None, None if h == 6 else "text", float(h))
        for h, app in enumerate(ACCESS_APPS, 1)]
ROWS += [(1, "Mail", 1, D(2024, 2, 5), "Open" if h == 50 else "Resolved", "P3", "Request", None, None, "Mailer", None, "text", float(h))
         for h in range(10, 60, 10)]
ROWS += [(1, S.OTHER_THEME, 0, None, None, "P3", None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def tickets(spark):
    return spark.createDataFrame(ROWS, SCHEMA).cache()


def values(df, *order):
    return [tuple(r)[1:] for r in df.orderBy("export_id", *order).collect()]


def test_volume(tickets):
    assert values(S.volume_by_month(tickets), "month") == [("2024-01", 6), ("2024-02", 5)]
    assert values(S.volume_mix(tickets), "dimension", "value") == [
        ("priority", "P3", 12, 100.0), ("status", "Open", 1, 8.3), ("status", "Resolved", 10, 83.3),
        ("type", "Incident", 6, 50.0), ("type", "Request", 5, 41.7)]
    assert values(S.open_backlog(tickets)) == [(12, 10, 2)]
    assert S.open_backlog(tickets.withColumn("status", F.lit(None).cast("string"))).count() == 0


def test_themes(tickets):
    assert values(S.theme_summary(tickets), "position") == [
        ("Access", 1, 6, 50.0, 3.5, 5.5, 2.0, 83.3, "Low"), ("Mail", 2, 5, 41.7, 30.0, 46.0, 1.0, 100.0, "Low"),
        (S.OTHER_THEME, 3, 1, 8.3, None, None, 0.0, 0.0, "Low")]
    assert values(S.theme_top_values(tickets), "theme", "kind", "position") == [
        ("Access", "application", 1, "A", 4), ("Access", "application", 2, "B", 1), ("Access", "type", 1, "Incident", 6),
        ("Mail", "application", 1, "Mailer", 5), ("Mail", "type", 1, "Request", 5)]


def test_confidence_limits(spark):
    cases = [("T", 40, 2.0, 70.0, "High"), ("T", 39, 2.0, 70.0, "Medium"), ("T", 40, 2.0, 69.9, "Medium"), ("T", 15, 1.0, 40.0, "Medium"),
             ("T", 15, 0.9, 90.0, "Low"), ("T", 14, 3.0, 100.0, "Low"), (S.OTHER_THEME, 99, 3.0, 100.0, "Low")]
    rows = spark.createDataFrame(cases, "theme string, n long, mean double, coverage double, want string")
    label = S.confidence_label(*map(F.col, ("theme", "n", "mean", "coverage")))
    assert rows.filter(label != F.col("want")).count() == 0


def test_resolution_times(tickets):
    assert values(S.mttr_overall(tickets)) == [(True, 11, 6.0, 15.5, 40.0)]
    none = tickets.withColumn("mttr_hours", F.lit(None).cast("double"))
    assert values(S.mttr_overall(none)) == [(False, 0, None, None, None)]
    by_dimension = S.mttr_by_dimension(tickets)
    assert values(by_dimension, "dimension", "position") == [
        ("application", "Mailer", 1, 5, 30.0, 30.0, 46.0), ("priority", "P3", 1, 11, 6.0, 15.5, 40.0),
        ("theme", "Mail", 1, 5, 30.0, 30.0, 46.0), ("theme", "Access", 2, 6, 3.5, 3.5, 5.5)]
    assert values(S.mttr_extremes(by_dimension), "list", "position") == [
        ("fastest", 1, "Access", 3.5, 6), ("fastest", 2, "Mail", 30.0, 5), ("slowest", 1, "Mail", 30.0, 5), ("slowest", 2, "Access", 3.5, 6)]


def test_pareto(tickets):
    rows = S.pareto(tickets)
    assert values(rows.filter("dimension = 'theme'"), "rank") == [
        ("theme", "Access", 1, 6, 50.0, 50.0), ("theme", "Mail", 2, 5, 41.7, 91.7), ("theme", S.OTHER_THEME, 3, 1, 8.3, 100.0)]
    assert values(S.pareto_vital_few(rows), "dimension") == [("application", 10, 3, 2, 66.7), ("theme", 12, 3, 2, 66.7)]


def test_effort(tickets):
    pain = S.pain_ranking(tickets)
    assert values(pain, "dimension", "rank") == [
        ("application", 1, "Mailer", 5, 30.0, 150.0), ("application", 2, "A", 4, 2.5, 10.0), ("application", 3, "B", 1, 5.0, 5.0),
        ("theme", 1, "Mail", 5, 30.0, 150.0), ("theme", 2, "Access", 6, 3.5, 21.0)]
    assert values(S.friction_points(pain), "rank") == [(1, "Mail", 5, 30.0, 150.0), (2, "Access", 6, 3.5, 21.0)]


def test_landscape(tickets):
    assert values(S.application_landscape(tickets), "position") == [(1, "Mailer", 5, 41.7, 3), (2, "A", 4, 33.3, 3), (3, "B", 1, 8.3, 3)]
    assert values(S.observed_values(tickets), "kind", "position") == [
        ("priority", 1, "P3"), ("status", 1, "Open"), ("status", 2, "Resolved"), ("type", 1, "Incident"), ("type", 2, "Request")]
