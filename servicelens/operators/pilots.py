"""Pilot charters and before/after cohort comparison.

A charter names a baseline and a follow-up export and cohort filters. Each
comparison is computed for every compared charter at once: charters are
exploded into (charter, period, export) rows and joined to ticket lines on
``export_id``; every metric is one grouped aggregate over the joined cohort
lines. Results describe association between the pilot and the outcome, not
causation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.numbers import round_half_even
from servicelens.functions.text import trim_ws
from servicelens.functions.vocab import CLOSED_STATUSES

# Metrics a charter may name; ticket_count is reported but never a target.
SUPPORTED_METRICS = [
    "median_mttr_hours", "p90_mttr_hours", "open_backlog_rate", "reopen_rate",
    "sla_breach_rate", "escalation_rate", "human_override_rate",
    "first_contact_resolution_rate", "ai_acceptance_rate", "confirmed_resolution_rate",
]
# Metrics where a higher value is better; for all others lower is better.
HIGHER_IS_BETTER = ["first_contact_resolution_rate", "ai_acceptance_rate", "confirmed_resolution_rate"]
# Rate metrics: name -> (source column, kind of numerator).
RATE_METRICS = {
    "open_backlog_rate": ("status", "open"),
    "reopen_rate": ("reopen_count", "positive"),
    "sla_breach_rate": ("sla_breached", "true"),
    "escalation_rate": ("escalated", "true"),
    "human_override_rate": ("human_override", "true"),
    "first_contact_resolution_rate": ("first_contact_resolved", "true"),
    "ai_acceptance_rate": ("ai_accepted", "true"),
    "confirmed_resolution_rate": ("user_confirmed_resolved", "true"),
}
DURATION_METRICS = ["ticket_count", "median_mttr_hours", "p90_mttr_hours"]
# Cohort filters: charter list column -> ticket column.
COHORT_FILTERS = {
    "themes": "theme", "assignment_groups": "assignment_group", "priorities": "priority",
    "applications": "application", "departments": "department",
}
PERIODS = ["baseline", "follow_up"]
PRIORITY_MIX_WARNING = 20.0
COVERAGE_GAP_WARNING = 20.0

METRIC_SCHEMA = "pilot_id string, period string, metric string, status string, value double, " \
                "numerator bigint, denominator bigint, coverage_pct double"


def _supported(c: Column) -> Column:
    return F.coalesce(c.isin(SUPPORTED_METRICS), F.lit(False))


def validate_charters(charters: DataFrame) -> DataFrame:
    """First reason each charter is invalid (null when valid)."""
    blank = reduce(lambda a, b: a | b, [F.coalesce(trim_ws(F.col(c)) == "", F.lit(True))
                                        for c in ["pilot_id", "name", "intervention"]])
    guard_reason = F.transform(F.coalesce(F.col("guardrails"), F.array()), lambda g: (
        F.when(~_supported(g["metric"]), F.lit("unsupported_guardrail_metric"))
        .when(F.coalesce(g["max_worsening_pct"], F.lit(0.0)) < 0, F.lit("negative_guardrail_limit"))))
    first_guard = F.try_element_at(F.filter(guard_reason, lambda r: r.isNotNull()), F.lit(1))
    reason = (F.when(blank, F.lit("blank_field"))
              .when(~_supported(F.col("primary_metric")), F.lit("unsupported_primary_metric"))
              .when(F.coalesce(F.col("min_improvement_pct") < 0, F.lit(False)), F.lit("negative_threshold"))
              .when(F.coalesce(F.col("min_cohort_size") < 1, F.lit(True)), F.lit("small_min_cohort"))
              .otherwise(first_guard))
    return charters.select("pilot_id", reason.isNull().alias("valid"), reason.alias("reason"))


def compared_charters(charters: DataFrame) -> DataFrame:
    """Valid charters that have a follow-up export."""
    checked = validate_charters(charters).filter("valid").select("pilot_id")
    return charters.join(checked, "pilot_id", "left_semi").filter(F.col("follow_up_export_id").isNotNull())


def cohort_periods(compared: DataFrame) -> DataFrame:
    """One row per compared charter and period with the export to read."""
    return compared.select(
        "pilot_id", *COHORT_FILTERS,
        F.inline(F.array(
            F.struct(F.lit("baseline").alias("period"), F.col("baseline_export_id").alias("export_id")),
            F.struct(F.lit("follow_up").alias("period"), F.col("follow_up_export_id").alias("export_id")))))


def filter_cohort(tickets: DataFrame, compared: DataFrame) -> DataFrame:
    """Cohort lines per charter and period: an equi-join on export_id, then the
    charter's exact, case-sensitive lists (empty list = no filter, null never
    matches)."""
    periods = cohort_periods(compared)
    lines = tickets.drop("pilot_id", "treatment_group")
    j = lines.join(periods, "export_id")
    conds = [(F.size(F.col(lst)) == 0) | F.coalesce(F.array_contains(F.col(lst), F.col(col)), F.lit(False))
             for lst, col in COHORT_FILTERS.items()]
    return j.filter(reduce(lambda a, b: a & b, conds)).drop(*COHORT_FILTERS)


def metric_counts() -> list[Column]:
    """Aggregates over ticket lines that hold every count the metrics need."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count("mttr_hours").alias("valid_mttr"),
            F.percentile("mttr_hours", 0.5).alias("median"), F.percentile("mttr_hours", 0.9).alias("p90")]
    for metric, (col, kind) in RATE_METRICS.items():
        c = F.col(col)
        num = (~c.isin(CLOSED_STATUSES)) if kind == "open" else (c > 0) if kind == "positive" else c
        aggs += [F.count(c).alias(f"_d_{metric}"), F.count_if(num).alias(f"_n_{metric}")]
    return aggs


def cohort_aggregates(cohort: DataFrame, compared: DataFrame) -> DataFrame:
    """One row per compared charter and period (empty cohorts included) with
    every count the metrics need."""
    agg = cohort.groupBy("pilot_id", "period").agg(*metric_counts())
    periods = compared.select("pilot_id", F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period"))
    filled = periods.join(agg, ["pilot_id", "period"], "left")
    zero = {c: 0 for c in agg.columns if c.startswith("_") or c in ("n", "valid_mttr")}
    return filled.fillna(zero)


def _metric_row(metric: str, status: Column, value: Column, numerator: Column,
                denominator: Column, coverage: Column) -> Column:
    return F.struct(F.lit(metric).alias("metric"), status.alias("status"), value.cast("double").alias("value"),
                    numerator.cast("long").alias("numerator"), denominator.cast("long").alias("denominator"),
                    coverage.cast("double").alias("coverage_pct"))


def _pct1(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, round_half_even(F.lit(100.0) * part / whole, 1)).otherwise(F.lit(0.0))


def outcome_metrics(aggs: DataFrame) -> DataFrame:
    """Long table of every metric per charter and period, each with status,
    numerator, denominator and coverage; unknown values never count as false."""
    n = F.col("n")
    rows = [_metric_row("ticket_count", F.lit("measured"), n, n, n,
                        F.when(n > 0, F.lit(100.0)).otherwise(F.lit(0.0)))]
    valid = F.col("valid_mttr")
    for metric, col in [("median_mttr_hours", "median"), ("p90_mttr_hours", "p90")]:
        measured = valid > 0
        rows.append(_metric_row(
            metric, F.when(measured, F.lit("measured")).otherwise(F.lit("not_measurable")),
            F.when(measured, round_half_even(F.col(col), 1)), F.lit(None), valid, _pct1(valid, n)))
    for metric in RATE_METRICS:
        d, num = F.col(f"_d_{metric}"), F.col(f"_n_{metric}")
        measured = d > 0
        rows.append(_metric_row(
            metric, F.when(measured, F.lit("measured")).otherwise(F.lit("not_measurable")),
            F.when(measured, round_half_even(F.lit(100.0) * num / d, 1)), F.when(measured, num), d,
            _pct1(d, n)))
    return aggs.select("pilot_id", "period", F.inline(F.array(*rows)))


def metric_change(metrics: DataFrame, compared: DataFrame) -> DataFrame:
    """Before/after per compared charter for its primary and guardrail metrics."""
    wanted = compared.select("pilot_id", F.array_distinct(F.concat(
        F.array(F.col("primary_metric")),
        F.transform(F.coalesce(F.col("guardrails"), F.array()), lambda g: g["metric"]))).alias("_m"))
    wanted = wanted.select("pilot_id", F.explode("_m").alias("metric"))
    b = metrics.filter(F.col("period") == "baseline").select(
        "pilot_id", "metric", F.col("value").alias("before"), F.col("status").alias("_bs"))
    a = metrics.filter(F.col("period") == "follow_up").select(
        "pilot_id", "metric", F.col("value").alias("after"), F.col("status").alias("_as"))
    j = wanted.join(b, ["pilot_id", "metric"], "left").join(a, ["pilot_id", "metric"], "left")
    return j.select("pilot_id", "metric", "before", "after", *change_columns())


def change_columns() -> list[Column]:
    """Status, absolute difference and signed improvement from ``before`` to ``after``,
    whose own statuses are ``_bs`` and ``_as``."""
    both = (F.col("_bs") == "measured") & (F.col("_as") == "measured")
    sign = F.when(F.col("metric").isin(HIGHER_IS_BETTER), F.lit(1.0)).otherwise(F.lit(-1.0))
    status = (F.when(~F.coalesce(both, F.lit(False)), F.lit("not_measurable"))
              .when(F.col("before") == 0, F.lit("partially_measurable")).otherwise(F.lit("measured")))
    improvement = F.when(status == "measured", round_half_even(
        sign * (F.col("after") - F.col("before")) / F.abs(F.col("before")) * 100, 2))
    absolute = F.when(status != "not_measurable", round_half_even(F.col("after") - F.col("before"), 2))
    return [status.alias("status"), absolute.alias("absolute"), improvement.alias("improvement_pct")]


def treatment_changes(tickets: DataFrame) -> DataFrame:
    """Each pilot's treated tickets against its control tickets of the same time.

    ``tickets`` has one row per ticket with ``pilot_id`` and ``treatment_group``.
    A pilot without control tickets is not measurable.
    """
    grouped = tickets.withColumn("period", F.lower("treatment_group")).groupBy("pilot_id", "period").agg(*metric_counts())
    metrics = outcome_metrics(grouped).filter("metric <> 'ticket_count'")
    control = metrics.filter("period = 'control'").select(
        "pilot_id", "metric", F.col("value").alias("before"), F.col("status").alias("_bs"), F.col("denominator").alias("_n"))
    treated = metrics.filter("period <> 'control'").select(
        "pilot_id", F.col("period").alias("treatment_group"), "metric", F.col("value").alias("after"), F.col("status").alias("_as"),
        F.col("denominator").alias("group_n"))
    status, _, improvement = change_columns()
    return treated.join(control, ["pilot_id", "metric"], "left").select(
        "pilot_id", "treatment_group", "metric", F.col("after").alias("group_value"), F.col("before").alias("control_value"),
        "group_n", F.coalesce("_n", F.lit(0)).alias("control_n"), status, improvement)


def id_overlap(cohort: DataFrame, compared: DataFrame) -> DataFrame:
    """Distinct ticket ids present in both cohorts; unknown (null) when either
    cohort holds synthetic ids."""
    ids = cohort.filter(F.col("ticket_id").isNotNull()).groupBy("pilot_id", "ticket_id").agg(
        F.countDistinct("period").alias("_periods"))
    shared = ids.groupBy("pilot_id").agg(F.count_if(F.col("_periods") == 2).alias("_shared"))
    synthetic = cohort.groupBy("pilot_id").agg(F.bool_or("id_synthetic").alias("_synthetic"))
    j = compared.select("pilot_id").join(shared, "pilot_id", "left").join(synthetic, "pilot_id", "left")
    return j.select("pilot_id", F.when(F.coalesce(F.col("_synthetic"), F.lit(False)), F.lit(None))
                    .otherwise(F.coalesce(F.col("_shared"), F.lit(0))).cast("long").alias("overlap_count"))


def priority_mix_distance(cohort: DataFrame, compared: DataFrame) -> DataFrame:
    """Half the summed absolute difference of priority shares (2 decimals);
    null when either cohort has no priority."""
    counts = cohort.filter(F.col("priority").isNotNull()).groupBy("pilot_id", "period", "priority") \
        .agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy("pilot_id", "period").agg(F.sum("_c").alias("_t"))
    shares = counts.join(totals, ["pilot_id", "period"]).withColumn(
        "_share", round_half_even(F.lit(100.0) * F.col("_c") / F.col("_t"), 2))
    b = shares.filter(F.col("period") == "baseline").select("pilot_id", "priority", F.col("_share").alias("_b"))
    f = shares.filter(F.col("period") == "follow_up").select("pilot_id", "priority", F.col("_share").alias("_f"))
    diff = b.join(f, ["pilot_id", "priority"], "full_outer").groupBy("pilot_id").agg(
        F.sum(F.abs(F.coalesce(F.col("_b"), F.lit(0.0)) - F.coalesce(F.col("_f"), F.lit(0.0)))).alias("_sum"))
    present = totals.groupBy("pilot_id").agg(F.count(F.lit(1)).alias("_sides"))
    j = compared.select("pilot_id").join(diff, "pilot_id", "left").join(present, "pilot_id", "left")
    return j.select("pilot_id", F.when(F.col("_sides") == 2, round_half_even(F.col("_sum") / 2, 2))
                    .alias("distance"))


def comparability(aggs: DataFrame, compared: DataFrame, overlap: DataFrame, mix: DataFrame) -> DataFrame:
    """Blockers, warnings and status of each compared charter's cohorts."""
    b = aggs.filter(F.col("period") == "baseline").select(
        "pilot_id", F.col("n").alias("_bn"), F.col("valid_mttr").alias("_bv"))
    f = aggs.filter(F.col("period") == "follow_up").select(
        "pilot_id", F.col("n").alias("_fn"), F.col("valid_mttr").alias("_fv"))
    j = compared.select("pilot_id", "min_cohort_size").join(b, "pilot_id").join(f, "pilot_id") \
        .join(overlap, "pilot_id", "left").join(mix, "pilot_id", "left")

    def cov(v: Column, n: Column) -> Column:
        return F.when(n > 0, F.lit(100.0) * v / n).otherwise(F.lit(0.0))

    delta = round_half_even(F.abs(cov(F.col("_bv"), F.col("_bn")) - cov(F.col("_fv"), F.col("_fn"))), 2)
    blockers = F.array_compact(F.array(
        F.when(F.col("_bn") < F.col("min_cohort_size"), F.lit("baseline_below_minimum")),
        F.when(F.col("_fn") < F.col("min_cohort_size"), F.lit("follow_up_below_minimum")),
        F.when(F.coalesce(F.col("overlap_count"), F.lit(0)) > 0, F.lit("id_overlap"))))
    warnings = F.array_compact(F.array(
        F.when(F.coalesce(F.col("distance") > PRIORITY_MIX_WARNING, F.lit(False)), F.lit("priority_mix")),
        F.when(delta > COVERAGE_GAP_WARNING, F.lit("mttr_coverage"))))
    out = j.select("pilot_id", blockers.alias("blockers"), warnings.alias("warnings"),
                   F.col("distance").alias("priority_mix_distance"), delta.alias("mttr_coverage_delta"),
                   F.col("_bn").alias("baseline_cohort_size"), F.col("_fn").alias("follow_up_cohort_size"))
    status = (F.when(F.size("blockers") > 0, F.lit("insufficient"))
              .when(F.size("warnings") > 0, F.lit("warning")).otherwise(F.lit("comparable")))
    return out.withColumn("status", status)


def guardrail_results(compared: DataFrame, changes: DataFrame, comp: DataFrame) -> DataFrame:
    """Pass, fail or not measurable per guardrail of charters whose cohorts are
    comparable enough (not 'insufficient')."""
    ok = comp.filter(F.col("status") != "insufficient").select("pilot_id")
    g = compared.join(ok, "pilot_id", "left_semi").select(
        "pilot_id", F.posexplode(F.coalesce(F.col("guardrails"), F.array())).alias("_pos", "_g"))
    g = g.select("pilot_id", (F.col("_pos") + 1).alias("position"), F.col("_g.metric").alias("metric"),
                 F.coalesce(F.col("_g.required"), F.lit(True)).alias("required"),
                 F.coalesce(F.col("_g.max_worsening_pct"), F.lit(0.0)).alias("limit_pct"))
    ch = changes.select("pilot_id", "metric", F.col("status").alias("_cs"), "improvement_pct")
    j = g.join(ch, ["pilot_id", "metric"], "left")
    worsening = F.greatest(F.lit(0.0), -F.col("improvement_pct"))
    status = (F.when(F.coalesce(F.col("_cs"), F.lit("")) != "measured", F.lit("not_measurable"))
              .when(worsening > F.col("limit_pct"), F.lit("failed")).otherwise(F.lit("passed")))
    return j.select("pilot_id", "position", "metric", "required", "limit_pct", status.alias("status"))


def decide(compared: DataFrame, comp: DataFrame, changes: DataFrame, guards: DataFrame) -> DataFrame:
    """Decision per compared charter; the first matching rule wins and
    warnings never change it."""
    g = guards.groupBy("pilot_id").agg(
        F.bool_or(F.col("status") == "failed").alias("_failed"),
        F.bool_or(F.col("required") & (F.col("status") == "not_measurable")).alias("_missing"))
    primary = compared.select("pilot_id", "primary_metric", "min_improvement_pct").join(
        changes.select("pilot_id", F.col("metric").alias("primary_metric"), F.col("status").alias("_ps"),
                       F.col("improvement_pct").alias("_pi")), ["pilot_id", "primary_metric"], "left")
    j = primary.join(comp, "pilot_id").join(g, "pilot_id", "left")
    measured = F.col("_ps") == "measured"
    decision = (F.when(F.col("status") == "insufficient", F.lit("continue_measuring"))
                .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("stop"))
                .when(F.coalesce(F.col("_missing"), F.lit(False)), F.lit("continue_measuring"))
                .when(~F.coalesce(measured, F.lit(False)), F.lit("continue_measuring"))
                .when(F.col("_pi") >= F.col("min_improvement_pct"), F.lit("widen"))
                .otherwise(F.lit("correct")))
    return j.select("pilot_id", "baseline_cohort_size", "follow_up_cohort_size",
                    F.col("status").alias("comparability"),
                    F.when(measured, F.col("_pi")).alias("primary_improvement_pct"), decision.alias("decision"))
