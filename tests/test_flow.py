"""Tickets over time, rule packs and treatment groups; rows are made up for the tests."""
from datetime import datetime as D

from servicelens.operators.flow import monthly_backlog, status_stays
from servicelens.operators.pilots import treatment_changes
from servicelens.operators.themes import OTHER_THEME, rule_pack_from_rows
from servicelens.plans.tuning import frequent_terms, theme_moves


def pack(*terms):
    rows = [{"rule_id": i, "theme": theme, "theme_rank": 1, "term": term, "is_negative": False} for i, (theme, term) in enumerate(terms)]
    return rule_pack_from_rows("p", rows)


def test_status_stays(spark):
    day = lambda n: D(2024, 1, n)
    rows = [(1, "a", 1, day(1), 2, "Open"), (1, "a", 1, day(1), 9, "Pending"), (1, "a", 2, day(2), 2, "Pending"), (1, "a", 3, day(3), 2, None),
            (1, "a", 4, day(4), 2, "Resolved"), (1, "a", 5, day(6), 2, "Pending"),
            (1, "b", 1, day(1), 3, "Open"), (1, "b", 2, day(2), 3, "Open"), (2, "a", 6, day(1), 2, "Open")]
    stays = status_stays(spark.createDataFrame(rows, "desk_id long, ticket_id string, export_id long, exported_at timestamp_ntz, line_no long, status string"))
    assert [tuple(r) for r in stays.orderBy("stay").collect()] == [
        (1, "a", 1, "Pending", 2, day(1), day(4), 72.0), (1, "a", 2, "Resolved", 1, day(4), day(6), 48.0), (1, "a", 3, "Pending", 1, day(6), None, None)]


def test_monthly_backlog(spark):
    rows = [(1, "Resolved", D(2024, 1, 3), D(2024, 3, 1)), (1, "Open", D(2024, 1, 4), D(2024, 1, 5)), (1, None, D(2024, 3, 4), None),
            (1, "Cancelled", D(2024, 1, 4), None), (1, "Resolved", D(2024, 1, 4), D(2024, 1, 3)), (1, "Open", None, None), (2, "Resolved", D(2024, 1, 1), D(2024, 1, 1))]
    got = monthly_backlog(spark.createDataFrame(rows, "desk_id long, status string, created timestamp_ntz, resolved timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {(1, "2024-01", 2, 0, 2), (1, "2024-03", 1, 1, 2), (2, "2024-01", 1, 1, 0)}


def test_theme_moves(spark):
    lines = spark.createDataFrame([("reset password",), ("password",), ("printer jam",), ("",)], "text string")
    old, new = pack(("Access", "password"), ("Print", "printer")), pack(("Access", "reset"))
    got = {tuple(r) for r in theme_moves(lines, old, new).collect()}
    assert got == {("Access", "Access", 1, 50.0), ("Access", OTHER_THEME, 1, 50.0), ("Print", OTHER_THEME, 1, 100.0), (OTHER_THEME, OTHER_THEME, 1, 100.0)}
    assert {(a, b, pct) for a, b, _, pct in theme_moves(lines, old, old).collect()} == {(t, t, 100.0) for t in ("Access", "Print", OTHER_THEME)}


def test_frequent_terms(spark):
    tickets = spark.createDataFrame([("vpn vpn down",), ("vpn-slow",), ("password vpn",), ("",)], "text string")
    got = frequent_terms(tickets, pack(("Access", "password")), min_tickets=2)
    assert [tuple(r) for r in got.collect()] == [("vpn", 2, 1, False)]


def test_treatment_groups(spark):
    schema = ("pilot_id string, treatment_group string, status string, mttr_hours double, reopen_count long, sla_breached boolean, escalated boolean,"
              "human_override boolean, first_contact_resolved boolean, ai_accepted boolean, user_confirmed_resolved boolean")
    row = lambda pilot, group, hours, breached=None: (pilot, group, "Resolved", hours, None, breached, *[None] * 5)
    tickets = spark.createDataFrame([row("p", "Control", 10.0, True), row("p", "control", 20.0, False), row("p", "Bot", 6.0, None), row("q", "bot", 1.0)], schema)
    got = {(r.pilot_id, r.metric): tuple(r)[1:2] + tuple(r)[3:] for r in treatment_changes(tickets).collect()}
    assert len(got) == 20
    assert got["p", "median_mttr_hours"] == ("bot", 6.0, 15.0, 1, 2, "measured", 60.0)
    assert got["p", "sla_breach_rate"] == ("bot", None, 50.0, 0, 2, "not_measurable", None)
    assert got["q", "median_mttr_hours"] == ("bot", 1.0, None, 1, 0, "not_measurable", None)
