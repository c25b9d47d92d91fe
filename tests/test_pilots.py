from pyspark.sql import functions as F

from servicelens.operators import pilots as P

TICKET_SCHEMA = ("export_id bigint, line_no bigint, ticket_id string, id_synthetic boolean, theme string, "
                 "assignment_group string, priority string, application string, department string, "
                 "status string, mttr_hours double, reopen_count bigint, sla_breached boolean, escalated boolean, "
                 "human_override boolean, first_contact_resolved boolean, ai_accepted boolean, "
                 "user_confirmed_resolved boolean")
CHARTER_SCHEMA = ("pilot_id string, name string, intervention string, desk_id bigint, baseline_export_id bigint, "
                  "follow_up_export_id bigint, themes array<string>, assignment_groups array<string>, "
                  "priorities array<string>, applications array<string>, departments array<string>, "
                  "primary_metric string, min_improvement_pct double, min_cohort_size int, "
                  "guardrails array<struct<metric:string,max_worsening_pct:double,required:boolean>>")


def _lines(export_id, n, hours=10.0, status="Resolved", reopen=None, prefix=None, theme="Access", prio="P3"):
    prefix = prefix or f"E{export_id}-"
    rows = []
    for i in range(n):
        r = reopen[i] if reopen else None
        rows.append((export_id, i + 2, f"{prefix}{i}", False, theme, "L1", prio, None, None, status, hours, r,
                     None, None, None, None, None, None))
    return rows


def _charter(pid, base, follow, metric="median_mttr_hours", threshold=20.0, min_size=5, guards=None):
    return (pid, "Pilot", "Intervention", 1, base, follow, ["Access"], ["L1"], [], [], [], metric, threshold,
            min_size, guards or [])


def run(spark, lines, charters):
    tickets = spark.createDataFrame(lines, TICKET_SCHEMA)
    compared = P.compared_charters(spark.createDataFrame(charters, CHARTER_SCHEMA))
    cohort = P.filter_cohort(tickets, compared)
    aggs = P.cohort_aggregates(cohort, compared)
    changes = P.metric_change(P.outcome_metrics(aggs), compared)
    comp = P.comparability(aggs, compared, P.id_overlap(cohort, compared), P.priority_mix_distance(cohort, compared))
    guards = P.guardrail_results(compared, changes, comp)
    return {r["pilot_id"]: r for r in P.decide(compared, comp, changes, guards).collect()}, changes


def test_decision_branches(spark):
    reopen_guard = [("reopen_rate", 0.0, True)]
    lines = (_lines(1, 10) + _lines(2, 10, 6.0)            # widen
             + _lines(3, 10) + _lines(4, 10)                # correct, new ids
             + _lines(5, 3) + _lines(6, 3, 5.0)             # too small
             + _lines(7, 10) + _lines(8, 10, 5.0)           # guardrail metric missing
             + _lines(9, 10, reopen=[1] + [0] * 9) + _lines(10, 10, 5.0, reopen=[1] * 5 + [0] * 5)  # stop
             + _lines(11, 10) + _lines(12, 10, status="Open")  # zero baseline
             + _lines(13, 10, prefix="X") + _lines(14, 10, 5.0, prefix="X"))  # shared ids
    charters = [
        _charter("widen", 1, 2), _charter("correct", 3, 4), _charter("small", 5, 6),
        _charter("missing", 7, 8, guards=reopen_guard), _charter("stop", 9, 10, guards=reopen_guard),
        _charter("zero", 11, 12, metric="open_backlog_rate"), _charter("overlap", 13, 14),
        _charter("no_follow_up", 1, None), _charter("bad", 1, 2, metric="ticket_count"),
    ]
    got, changes = run(spark, lines, charters)
    assert set(got) == {"widen", "correct", "small", "missing", "stop", "zero", "overlap"}
    assert got["widen"]["decision"] == "widen" and got["widen"]["primary_improvement_pct"] == 40.0
    assert got["correct"]["decision"] == "correct" and got["correct"]["primary_improvement_pct"] == 0.0
    assert got["small"]["comparability"] == "insufficient" and got["small"]["decision"] == "continue_measuring"
    assert got["missing"]["decision"] == "continue_measuring"
    assert got["stop"]["decision"] == "stop"
    assert got["zero"]["decision"] == "continue_measuring"
    zero = changes.filter((F.col("pilot_id") == "zero") & (F.col("metric") == "open_backlog_rate")).first()
    assert zero["status"] == "partially_measurable" and zero["improvement_pct"] is None
    assert got["overlap"]["comparability"] == "insufficient"


def test_priority_mix_distance(spark):
    """Shares of 66.67 and 33.33 % against 25, 25 and 50 %: half of 41.67 + 8.33 + 50."""
    priorities = {"baseline": ["P1", "P1", "P2", None], "follow_up": ["P1", "P2", "P3", "P3"]}
    rows = [("mixed", period, p) for period, values in priorities.items() for p in values]
    rows += [("same", period, "P1") for period in priorities] + [("unknown", "baseline", "P1"), ("unknown", "follow_up", None)]
    cohort = spark.createDataFrame(rows, "pilot_id string, period string, priority string")
    pilots = spark.createDataFrame([("mixed",), ("same",), ("unknown",), ("empty",)], "pilot_id string")
    got = {r.pilot_id: r.distance for r in P.priority_mix_distance(cohort, pilots).collect()}
    assert got == {"mixed": 50.0, "same": 0.0, "unknown": None, "empty": None}


def test_validation_reasons(spark):
    rows = [
        _charter("ok", 1, 2),
        (" ", "n", "i", 1, 1, 2, [], [], [], [], [], "median_mttr_hours", 1.0, 1, []),
        _charter("metric", 1, 2, metric="ticket_count"),
        _charter("threshold", 1, 2, threshold=-1.0),
        _charter("cohort", 1, 2, min_size=0),
        _charter("guard", 1, 2, guards=[("reopen_rate", 5.0, None), (None, 1.0, True)]),
        _charter("limit", 1, 2, guards=[("reopen_rate", -5.0, True)]),
        _charter("null_limit", 1, 2, guards=[("reopen_rate", None, None)]),
    ]
    got = {r["pilot_id"]: r["reason"] for r in P.validate_charters(spark.createDataFrame(rows, CHARTER_SCHEMA)).collect()}
    assert got == {"ok": None, " ": "blank_field", "metric": "unsupported_primary_metric",
                   "threshold": "negative_threshold", "cohort": "small_min_cohort",
                   "guard": "unsupported_guardrail_metric", "limit": "negative_guardrail_limit", "null_limit": None}
