"""Findings, rollout tables and written results of two small exports made up for the tests.

The first export has 60 lines: 40 on access (2 h each), 8 on mail (5 h each) and
12 that no rule fits (20 h each); one id occurs twice. The second has three open
issues that no rule fits, so nothing in it can be automated."""
import json
from datetime import date

import pytest

from servicelens.operators import findings as FD
from servicelens.plans import analysis, outputs
from servicelens.plans.workspace import Workspace

ACCESS, OTHER = "Access & Authentication", "Other / Unclear"
USE_CASE = "struct<trigger:string,target_system:string,permissions:string,steps:array<string>,feasibility:string,fallback:string,approval:string,impact:string>"


def ticket(i):
    text, hours = ("password for access", 2) if i < 40 else ("mail", 5) if i < 48 else ("=hello", 20)
    start = 1 + i % 20
    return (1, i + 2, f"T{max(i, 1)}", f"2024-01-{start:02d} 01:00:00", f"2024-01-{start:02d} {1 + hours:02d}:00:00", "Closed",
            "P1" if i < 5 else "P3", "Request" if i < 10 else "Incident", "Apps", "L2" if i < 20 else "L1", "Portal", text)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    use_case = ("form", "directory", "write", ["check", "reset"], "High", "person", None, "fast")
    tables = {
        "ticket_rows": ([ticket(i) for i in range(60)],
                        "export_id long, line_no long, number string, opened string, resolved string, state string, priority string, type string, "
                        "category string, assignment_group string, configuration_item string, short_description string"),
        "tracker_issues": ([(2, i, f"A-{i}", "hello", "Open", "2024-02-01T00:00:00+00:00") for i in (2, 3, 4)],
                           "export_id long, line_no long, issue_key string, summary string, status string, created string"),
        "exports": ([(1, 10, "standard"), (2, 20, "tracker")], "export_id long, desk_id long, layout string"),
        "theme_rules": ([(i, "default", theme, rank, term, False) for i, (theme, rank, term) in enumerate(
                            [(ACCESS, 1, "password"), (ACCESS, 1, "access"), ("Mail", 2, "mail")])],
                        "rule_id long, pack_id string, theme string, theme_rank int, term string, is_negative boolean"),
        "solution_catalog": ([(ACCESS, ["B", "D"], 30, 50, "High", "Low", "Low", use_case), ("Mail", ["A"], 10, 90, "Low", "Medium", "Medium", None)],
                             f"theme string, automation_types array<string>, band_low_pct int, band_high_pct int, mttr_gain string, risk string, complexity string, use_case {USE_CASE}"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def facts(spark, root):
    return analysis.export_facts(Workspace(spark, root)).checkpoint()


def of(df, export, *order):
    return [tuple(r)[1:] for r in df.filter(f"export_id = {export}").orderBy(*(order or ["export_id"])).collect()]


def test_summary(facts):
    got = FD.executive_summary(facts)
    assert of(got, 1) == [(60, date(2024, 1, 1), date(2024, 1, 20), 19, 91, "Strong", [ACCESS, OTHER, "Mail"], 2.0, 20.0, 21.7, 45.0)]
    ((lines, first, last, days, _, _, themes, median, p90, low, high),) = of(got, 2)
    assert (lines, first, last, days, themes) == (3, date(2024, 2, 1), date(2024, 2, 1), 0, [OTHER])
    assert (median, p90, low, high) == (None, None, 0.0, 0.0)


def test_findings(facts):
    got = FD.top_findings(facts)
    assert of(got, 1, "position") == [
        (1, "vital_few", "High", ACCESS, 2.0), (2, "other_share", "Medium", OTHER, 20.0), (3, "slowest_theme", "Medium", OTHER, 20.0),
        (4, "top_opportunity", "High", ACCESS, 20.0), (5, "data_gap", "High", "few_rows", None)]
    assert of(got, 2, "position") == [
        (1, "vital_few", "High", OTHER, 1.0), (2, "other_share", "Medium", OTHER, 100.0), (3, "data_gap", "High", "missing_resolved", None)]


def test_plans_need_only_some_facts(spark, root, facts):
    """Phase scopes and roles are the same from the facts they read alone, for which no times are parsed."""
    ws = Workspace(spark, root, columns=["short_description", *analysis.OBSERVED_COLUMNS])
    some = analysis.export_facts(ws, ["themes", "observed"]).cache()
    for plan, order in ((FD.phase_scope, "export_id"), (FD.role_matrix, "position")):
        for export in (1, 2):
            assert of(plan(some), export, order) == of(plan(facts), export, order)
    assert "profile" not in vars(ws)


def test_acceptance_cases_need_only_some_facts(spark, root, facts):
    for export in (1, 2):
        assert of(analysis.uat_cases(spark, root), export, "case_id") == of(FD.uat_cases(facts), export, "case_id")


def test_ticket_ids_need_no_times(spark, root):
    fields = ["line_no", "ticket_id", "id_synthetic", "category"]
    some, full = Workspace(spark, root, columns=fields), Workspace(spark, root)
    rows = [ws.classified.select("export_id", "theme", *fields).orderBy("export_id", "line_no").collect() for ws in (some, full)]
    assert rows[0] == rows[1] and len(rows[0]) == 63
    assert "profile" not in vars(some)


def test_follow_up_actions(spark, root):
    got = analysis.follow_up_actions(spark, root).cache()
    always = ["q_automated", "q_api", "q_knowledge", "q_approval"]
    first, second = of(got, 1, "position"), of(got, 2, "position")
    assert [r[2] for r in first] == [*always, "q_unclassified", "q_system_owner", "r_low_confidence", "rec_quick_wins", "rec_top_backlog", "rec_agentic_pilot", "rec_ranges"]
    assert [r[2] for r in second] == [*always, "q_timestamps", "q_unclassified", "r_low_confidence", "rec_ranges"]
    assert first[4:8] == [(5, "question", "q_unclassified", OTHER), (6, "question", "q_system_owner", ACCESS),
                          (7, "risk", "r_low_confidence", None), (8, "recommendation", "rec_quick_wins", ACCESS)]


def test_readiness_gates(facts):
    got = FD.readiness_gates(facts)
    fixed = ["notifications_off", "test_accounts", "must_cases_signed_off", "rollback_plan", "launch_support", "user_training"]
    first = of(got, 1, "position")
    assert [r[1] for r in first[:6]] == fixed and [r[2] for r in first[:6]] == ["Must"] * 5 + ["Should"]
    assert first[6:] == [(7, "top_themes", "Must", f"{ACCESS}, Mail", None), (8, "reduce_unclassified", "Should", None, 20.0),
                         (9, "resolve_duplicates", "Must", None, 1.0), (10, "request_types", "Should", "Incident, Request", None), (11, "baseline_saved", "Should", None, None)]
    assert [r[1] for r in of(got, 2, "position")[6:]] == ["reduce_unclassified", "capture_timestamps", "baseline_saved"]


def test_roles_and_scope(facts):
    assert of(FD.role_matrix(facts), 1, "position") == [
        (1, "Requester / End User", None), (2, "Service Desk Agent", None), (3, "Agent: L1", "L1"), (4, "Agent: L2", "L2"),
        (5, "Service Desk Manager", None), (6, "Administrator", None)]
    assert len(of(FD.role_matrix(facts), 2)) == 4
    assert of(FD.phase_scope(facts), 1) == [(f"{ACCESS}, Mail", "L1, L2")] and of(FD.phase_scope(facts), 2) == [("top request areas", "agent groups")]


def test_acceptance_cases(facts):
    cases = of(FD.uat_cases(facts), 1, "case_id")
    assert [c[0] for c in cases] == [f"TC-{i:03d}" for i in range(1, len(cases) + 1)]
    assert [c[1:] for c in cases] == [
        ("lifecycle", "Must", ACCESS), ("lifecycle", "Must", "Mail"), ("sla", "Should", "P3"), ("sla", "Must", "P1"), ("sla", "Should", OTHER),
        ("roles", "Must", None), ("roles", "Must", "L1"), ("roles", "Must", "L2"), *[("notifications", "Must", None)] * 3,
        ("approvals", "Must", ACCESS), ("approvals", "Should", ACCESS), *[("reporting", "Should", None)] * 2,
        ("migration", "Must", None), ("migration", "Must", "duplicates"),
        ("migration", "Should", "subcategory, assignee, requester, department, mttr_hours")]
    assert [c[1] for c in of(FD.uat_cases(facts), 2, "case_id")] == ["roles", *["notifications"] * 3, *["reporting"] * 2, *["migration"] * 2]


def test_evidence(spark, root):
    got = analysis.evidence_packet(spark, root).cache()
    # Ten columns give eleven fields: the description is read from the short description.
    assert of(got, 1) == [(91, "Strong", 11, 2.0, 48, 13, 27, [ACCESS, OTHER, "Mail"], [ACCESS, "Mail"])]
    assert of(got, 2)[0][2:] == (4, None, 0, 0, 0, [OTHER], [])


def test_written_analysis(spark, root, tmp_path):
    got = {r.export_id: tuple(r)[1:] for r in outputs.analyze(spark, root, f"{tmp_path}/all").collect()}
    assert got[1] == (10, 60, 91, "Strong", 3, 2.0, 20.0, 13, 27, ACCESS)
    assert got[2][:2] == (20, 3) and got[2][4:] == (1, None, None, 0, 0, None)
    backlog = spark.read.parquet(f"{tmp_path}/all/opportunity_backlog")
    assert of(backlog.select("export_id", "theme", "deflectable_low", "deflectable_high"), 1, "theme") == [(ACCESS, 12, 20), ("Mail", 1, 7)]
    assert of(backlog, 2) == [] and spark.read.parquet(f"{tmp_path}/all/metadata").count() == 1


def test_written_tables(spark, root, tmp_path):
    counts = {(r.table_name, r.export_id): r.row_count for r in outputs.write_result_tables(spark, root, str(tmp_path)).collect()}
    assert counts["theme_summary", 1] == 3 and counts["opportunity_backlog", 1] == 2 and ("opportunity_backlog", 2) not in counts
    backlog = spark.read.parquet(f"{tmp_path}/opportunity_backlog")
    assert backlog.columns[-3:] == ["owner", "status", "notes"] and backlog.select("owner", "status", "notes").distinct().collect() == [("", "", "")]
    reasons = spark.read.parquet(f"{tmp_path}/quality_score").filter("export_id = 1").first().reasons
    assert reasons == "few_rows, duplicates"


def test_written_documents(spark, root, tmp_path):
    documents = {r.export_id: json.loads(r.document) for r in outputs.write_analysis_json(spark, root, str(tmp_path)).collect()}
    one, two = documents[1], documents[2]
    assert one["quality"] == {"score": 91, "grade": "Strong", "reasons": ["few_rows", "duplicates"]}
    assert [t["theme"] for t in one["themes"]] == [ACCESS, OTHER, "Mail"] and one["volume"] == {"tickets": 60, "by_month": [{"month": "2024-01", "count": 60}]}
    assert one["roi"]["deflectable_high"] == 27 and one["pilot"]["theme"] == ACCESS
    assert two["opportunities"] == [] and two["pilot"] is None and two["mttr"]["overall"]["median_hours"] is None
    lines = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/json").collect()]
    assert sorted(d["volume"]["tickets"] for d in lines) == [3, 60]
