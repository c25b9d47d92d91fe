"""Comparisons without stored charters; all tickets are made up."""
import pytest
from pyspark.sql import functions as F

from servicelens.operators import pilots as P
from servicelens.plans.comparisons import Charter, compare_exports, compare_tables
from servicelens.plans.pilots import Comparison
from servicelens.plans.workspace import Workspace


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([(1, "default", "Network", 1, "vpn", False)], "rule_id long, pack_id string, theme string, theme_rank int, term string, is_negative boolean")


def tickets(spark, first, hours, breached, headers):
    rows = [(f"T{first + i}", "vpn down" if i % 5 else "printer", str(hours + i % 3), "yes" if i < breached else "no", "P1") for i in range(50)]
    return spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in headers))


def test_any_two_tables(spark, rules):
    before = tickets(spark, 0, 10, 10, ["Ticket ID", "Subject", "Handle Time", "SLA breached", "Severity"])
    after = tickets(spark, 100, 5, 10, ["number", "short_description", "resolution_time_hours", "sla_breach", "priority"])
    guard = (("sla_breach_rate", 5.0, True),)
    charter = Charter("VPN guide", "New guide", themes=("Network",), guardrails=guard)
    c = compare_tables(before, after, charter, rules)
    got = c.decisions.first()
    assert (got.decision, got.baseline_cohort_size, got.follow_up_cohort_size, got.comparability) == ("widen", 40, 40, "comparable")
    assert got.evidence == "association, not causation"
    assert got.primary_improvement_pct == 45.45 and c.guardrails.first().status == "passed"
    worse = tickets(spark, 100, 5, 30, ["number", "short_description", "resolution_time_hours", "sla_breach", "priority"])
    assert compare_tables(before, worse, charter, rules).decisions.first().decision == "stop"
    assert compare_tables(before, before, charter, rules).decisions.first().decision == "continue_measuring"
    with pytest.raises(ValueError, match="unsupported_primary_metric"):
        compare_tables(before, after, Charter("a", "b", primary_metric="ticket_count"), rules)


def test_consecutive_exports_equal_charters_for_them(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = {(r.follow_up_export_id, r.theme): r for r in compare_exports(spark, root, min_cohort_size=5).collect()}
    ws = Workspace(spark, root)
    lines = {(r.export_id, r.theme): r["count"] for r in ws.classified.groupBy("export_id", "theme").count().collect()}
    assert got and all(r.baseline_cohort_size == lines.get((r.baseline_export_id, t), 0) and r.follow_up_cohort_size == lines.get((f, t), 0) for (f, t), r in got.items())
    one = max(got.values(), key=lambda r: r.follow_up_cohort_size)
    charter = ws.tables.pilot_charters.limit(1).withColumns({
        "pilot_id": F.lit("p"), "name": F.lit("n"), "intervention": F.lit("i"), "baseline_export_id": F.lit(one.baseline_export_id),
        "follow_up_export_id": F.lit(one.follow_up_export_id), "themes": F.array(F.lit(one.theme)), "primary_metric": F.lit("median_mttr_hours"),
        "min_improvement_pct": F.lit(10.0), "min_cohort_size": F.lit(5), "guardrails": F.array().cast(ws.tables.pilot_charters.schema["guardrails"].dataType),
        **{c: F.array().cast("array<string>") for c in P.COHORT_FILTERS if c != "themes"}})
    c = Comparison(ws)
    c.charters = charter
    want = c.decisions.join(c.changes, "pilot_id").first()
    assert (one.decision, one.comparability, one.before, one.after, one.improvement_pct) == (want.decision, want.comparability, want.before, want.after, want.improvement_pct)
