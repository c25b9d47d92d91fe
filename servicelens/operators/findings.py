"""Rule-derived result tables: findings, quick wins, roadmap, follow-up
actions and the rollout test plan.

All of these read per-export result rows (a few dozen per export), never
ticket lines. Each export's inputs are gathered into one row of short, bounded
arrays (top-k lists cut before collecting), then the rules emit ordered rows
with ``posexplode``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.operators.themes import OTHER_THEME

KEYS = ["export_id"]
OTHER_SHARE_FLAG = 15.0
QUICK_WIN_LIMIT = 5
ELIGIBLE_MIN_COUNT = 5
APPROVAL_THEMES = ["Approval / Workflow", "Access & Authentication"]
# Roadmap phases: name, primary types that qualify, themes per phase.
ROADMAP_PHASES = [
    ("days_0_30", ["Knowledge AI"], 3),
    ("days_30_60", ["Workflow Automation"], 3),
    ("days_60_90", ["Integration Automation", "Agentic AI"], 3),
]
ROADMAP_FALLBACK = 2


def ordered_list(df: DataFrame, order: str, value: str, limit: int, name: str, keys: list[str] = KEYS) -> DataFrame:
    """Per export, the first ``limit`` values of ``value`` by ``order`` as an array."""
    cut = df.filter(F.col(order) <= limit)
    agg = cut.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                                      F.col(value).alias("v")))).alias("_l"))
    return agg.select(*keys, F.transform("_l", lambda x: x["v"]).alias(name))


def _arr(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast("array<string>"))


def quick_wins(backlog: DataFrame) -> DataFrame:
    """Well-evidenced, not complex, not risky backlog themes, in backlog order."""
    ok = backlog.filter(F.col("confidence").isin("High", "Medium") & F.col("complexity").isin("Low", "Medium")
                        & F.col("risk").isin("Low", "Medium"))
    w = Window.partitionBy(*KEYS).orderBy("position")
    ranked = ok.withColumn("_qw", F.row_number().over(w)).filter(F.col("_qw") <= QUICK_WIN_LIMIT)
    return ranked.select(*KEYS, F.col("_qw").alias("position"), "theme", "primary_type", "band_low_pct",
                         "band_high_pct", "complexity", "confidence")


def roadmap(backlog: DataFrame) -> DataFrame:
    """Up to three backlog themes per 30-day phase by primary type; the first
    phase falls back to the first two backlog themes when it has none."""
    parts = []
    for phase, types, n in ROADMAP_PHASES:
        w = Window.partitionBy(*KEYS).orderBy("position")
        rows = backlog.filter(F.col("primary_type").isin(types)).withColumn("_p", F.row_number().over(w)) \
            .filter(F.col("_p") <= n).select(*KEYS, F.lit(phase).alias("phase"), F.col("_p").alias("position"), "theme")
        parts.append(rows)
    first_phase, first_types, _ = ROADMAP_PHASES[0]
    has_first = backlog.groupBy(*KEYS).agg(F.bool_or(F.col("primary_type").isin(first_types)).alias("_has"))
    fallback = backlog.join(has_first.filter(~F.col("_has")), KEYS, "left_semi") \
        .filter(F.col("position") <= ROADMAP_FALLBACK) \
        .select(*KEYS, F.lit(first_phase).alias("phase"), "position", "theme")
    out = parts[0].unionByName(fallback)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_facts(lines: DataFrame, themes: DataFrame | None = None, backlog: DataFrame | None = None, agentic: DataFrame | None = None,
                 quick: DataFrame | None = None, quality: DataFrame | None = None, availability: DataFrame | None = None,
                 duplicates: DataFrame | None = None, observed: DataFrame | None = None, extremes: DataFrame | None = None,
                 vital: DataFrame | None = None, pareto_rows: DataFrame | None = None, date_rng: DataFrame | None = None,
                 mttr: DataFrame | None = None, roi: DataFrame | None = None, missing_core: DataFrame | None = None) -> DataFrame:
    """One row per export with the small facts that the rule tables need, of those results that are given."""
    parts = []
    if themes is not None:
        w = Window.partitionBy(*KEYS).orderBy("position")
        eligible = themes.filter((F.col("theme") != OTHER_THEME) & (F.col("count") >= ELIGIBLE_MIN_COUNT)).withColumn("_e", F.row_number().over(w))
        named = themes.filter(F.col("theme") != OTHER_THEME).withColumn("_n", F.row_number().over(w))
        parts += [ordered_list(themes, "position", "theme", 5, "top_themes5"), ordered_list(eligible, "_e", "theme", 8, "eligible8"),
                  eligible.groupBy(*KEYS).agg(F.collect_set("theme").alias("eligible_all")), ordered_list(named, "_n", "theme", 5, "named5"),
                  themes.filter(F.col("theme") == OTHER_THEME).select(*KEYS, F.col("pct").alias("other_pct")),
                  themes.groupBy(*KEYS).agg(F.bool_or(F.col("confidence") == "Low").alias("any_low"))]
    if backlog is not None:
        parts += [ordered_list(backlog, "position", "theme", 1, "backlog1"), backlog.filter(F.col("position") == 1).select(
            *KEYS, F.col("deflectable_high").alias("top_high"), F.col("confidence").alias("top_conf"))]
    if agentic is not None:
        parts.append(ordered_list(agentic, "position", "theme", 1, "agentic1"))
    if quick is not None:
        parts.append(ordered_list(quick, "position", "theme", 3, "quick3"))
    if quality is not None:
        parts.append(quality.select(*KEYS, "score", "grade", "reasons"))
    if availability is not None:
        parts.append(availability.select(*KEYS, "available"))
    if duplicates is not None:
        parts.append(duplicates.select(*KEYS, "duplicate_rows"))
    if observed is not None:
        parts += [ordered_list(observed.filter(F.col("kind") == kind), "position", "value", limit, name)
                  for kind, limit, name in (("priority", 4, "priorities4"), ("assignment_group", 6, "groups6"), ("type", 5, "types5"))]
    if extremes is not None:
        parts.append(extremes.filter((F.col("list") == "slowest") & (F.col("position") == 1))
                     .select(*KEYS, F.col("theme").alias("slowest_theme"), F.col("median_hours").alias("slowest_median")))
    if vital is not None:
        parts.append(vital.filter(F.col("dimension") == "theme").select(*KEYS, "vital_count"))
    if pareto_rows is not None:
        parts.append(pareto_rows.filter((F.col("dimension") == "theme") & (F.col("rank") == 1)).select(*KEYS, F.col("value").alias("pareto_top")))
    if date_rng is not None:
        parts.append(date_rng)
    if mttr is not None:
        parts.append(mttr.select(*KEYS, "median_hours", "p90_hours"))
    if roi is not None:
        parts.append(roi.select(*KEYS, "low_pct", "high_pct"))
    if missing_core is not None:
        parts.append(missing_core)
    return reduce(lambda facts, part: facts.join(part, KEYS, "left"), parts, lines)


def executive_summary(facts: DataFrame) -> DataFrame:
    return facts.select(
        *KEYS, F.col("lines").alias("ticket_count"), "first_date", "last_date", "span_days",
        F.col("score").alias("quality_score"), F.col("grade").alias("quality_grade"),
        F.slice(_arr("top_themes5"), 1, 3).alias("top_themes"),
        F.col("median_hours").alias("median_mttr_hours"), F.col("p90_hours").alias("p90_mttr_hours"),
        F.col("low_pct").alias("deflectable_low_pct"), F.col("high_pct").alias("deflectable_high_pct"))


def _row(cond: Column | None, **fields: Column) -> Column:
    s = F.struct(*[v.alias(k) for k, v in fields.items()])
    return s if cond is None else F.when(cond, s)


def _emit(facts: DataFrame, rows: list[Column]) -> DataFrame:
    return facts.select(*KEYS, F.posexplode(F.array_compact(F.array(*rows))).alias("_pos", "_r")) \
        .select(*KEYS, (F.col("_pos") + 1).cast("int").alias("position"), "_r.*")


def _s(v: str | None) -> Column:
    return F.lit(v).cast("string")


def top_findings(facts: DataFrame) -> DataFrame:
    other_flag = F.coalesce(F.col("other_pct") >= OTHER_SHARE_FLAG, F.lit(False))
    reasons = _arr("reasons")
    rows = [
        _row(F.col("vital_count").isNotNull(), code=_s("vital_few"), confidence=_s("High"),
             subject=F.col("pareto_top"), value=F.col("vital_count").cast("double")),
        _row(other_flag, code=_s("other_share"), confidence=_s("Medium"), subject=_s(OTHER_THEME),
             value=F.col("other_pct").cast("double")),
        _row(F.col("slowest_theme").isNotNull(), code=_s("slowest_theme"), confidence=_s("Medium"),
             subject=F.col("slowest_theme"), value=F.col("slowest_median").cast("double")),
        _row(F.size(_arr("backlog1")) > 0, code=_s("top_opportunity"), confidence=F.col("top_conf"),
             subject=_arr("backlog1")[0], value=F.col("top_high").cast("double")),
        _row(F.size(reasons) > 0, code=_s("data_gap"), confidence=_s("High"), subject=reasons[0],
             value=F.lit(None).cast("double")),
    ]
    return _emit(facts, rows)


def follow_up_actions(facts: DataFrame, timestamps_missing: Column) -> DataFrame:
    other_flag = F.coalesce(F.col("other_pct") >= OTHER_SHARE_FLAG, F.lit(False))
    agentic = _arr("agentic1")
    quick = _arr("quick3")
    backlog = _arr("backlog1")

    def q(code: str, cond: Column | None = None, subject: Column | None = None, kind: str = "question") -> Column:
        return _row(cond, kind=_s(kind), code=_s(code), subject=subject if subject is not None else _s(None))

    rows = [
        q("q_automated"), q("q_api"), q("q_knowledge"), q("q_approval"),
        q("q_timestamps", timestamps_missing),
        q("q_unclassified", other_flag, _s(OTHER_THEME)),
        q("q_system_owner", F.size(agentic) > 0, agentic[0]),
        q("r_low_confidence", F.coalesce(F.col("any_low"), F.lit(False)), kind="risk"),
        q("rec_quick_wins", F.size(quick) > 0, F.array_join(quick, ", "), kind="recommendation"),
        q("rec_top_backlog", F.size(backlog) > 0, backlog[0], kind="recommendation"),
        q("rec_agentic_pilot", F.size(agentic) > 0, agentic[0], kind="recommendation"),
        q("rec_ranges", kind="recommendation"),
    ]
    return _emit(facts, rows)


def readiness_gates(facts: DataFrame) -> DataFrame:
    other_flag = F.coalesce(F.col("other_pct") >= OTHER_SHARE_FLAG, F.lit(False))
    named = _arr("named5")
    types = _arr("types5")

    def g(code: str, gate: str, cond: Column | None = None, subject: Column | None = None,
          value: Column | None = None) -> Column:
        return _row(cond, code=_s(code), gate=_s(gate),
                    subject=subject if subject is not None else _s(None),
                    value=(value if value is not None else F.lit(None)).cast("double"))

    rows = [
        g("notifications_off", "Must"), g("test_accounts", "Must"), g("must_cases_signed_off", "Must"),
        g("rollback_plan", "Must"), g("launch_support", "Must"), g("user_training", "Should"),
        g("top_themes", "Must", F.size(named) > 0, F.array_join(named, ", ")),
        g("reduce_unclassified", "Should", other_flag, value=F.col("other_pct")),
        g("capture_timestamps", "Must", ~F.coalesce(F.col("available"), F.lit(False))),
        g("resolve_duplicates", "Must", F.coalesce(F.col("duplicate_rows"), F.lit(0)) > 0,
          value=F.col("duplicate_rows")),
        g("request_types", "Should", F.size(types) > 0, F.array_join(types, ", ")),
        g("baseline_saved", "Should"),
    ]
    return _emit(facts, rows)


def role_matrix(facts: DataFrame) -> DataFrame:
    groups = _arr("groups6")

    def base(role: str) -> Column:
        return F.array(F.struct(_s(role).alias("role"), _s(None).alias("group")))

    derived = F.transform(groups, lambda g: F.struct(F.concat(F.lit("Agent: "), g).alias("role"), g.alias("group")))
    roles = F.concat(base("Requester / End User"), base("Service Desk Agent"), derived,
                     base("Service Desk Manager"), base("Administrator"))
    return facts.select(*KEYS, F.posexplode(roles).alias("_pos", "_r")).select(
        *KEYS, (F.col("_pos") + 1).cast("int").alias("position"), "_r.role", F.col("_r.group").alias("group"))


def phase_scope(facts: DataFrame) -> DataFrame:
    core = F.slice(_arr("eligible8"), 1, 4)
    groups = _arr("groups6")
    return facts.select(
        *KEYS,
        F.when(F.size(core) > 0, F.array_join(core, ", ")).otherwise(F.lit("top request areas")).alias("core_themes"),
        F.when(F.size(groups) > 0, F.array_join(groups, ", ")).otherwise(F.lit("agent groups")).alias("role_groups"))


def uat_cases(facts: DataFrame) -> DataFrame:
    """Acceptance cases in id order from observed themes, priorities and groups."""
    def case(area: str, gate: Column | str, subject: Column | None = None) -> Column:
        gate_c = gate if isinstance(gate, Column) else _s(gate)
        return F.struct(_s(area).alias("area"), gate_c.alias("gate"),
                        (subject if subject is not None else _s(None)).alias("subject"))

    def one(c: Column, cond: Column | None = None) -> Column:
        arr = F.array(c)
        return arr if cond is None else F.when(cond, arr).otherwise(F.array().cast(arr_type))

    arr_type = "array<struct<area:string,gate:string,subject:string>>"
    eligible = _arr("eligible8")
    approval = F.coalesce(*[F.when(F.array_contains(_arr("eligible_all"), t), _s(t)) for t in APPROVAL_THEMES])
    missing = _arr("missing_core")
    lifecycle = F.transform(eligible, lambda t: case("lifecycle", "Must", t))
    sla = F.transform(_arr("priorities4"), lambda p: case(
        "sla", F.when(p.isin("P1", "P2"), F.lit("Must")).otherwise(F.lit("Should")), p))
    slowest = one(case("sla", "Should", F.col("slowest_theme")), F.col("slowest_theme").isNotNull())
    roles = F.concat(F.array(case("roles", "Must")), F.transform(_arr("groups6"), lambda g: case("roles", "Must", g)))
    notes = F.array(case("notifications", "Must"), case("notifications", "Must"), case("notifications", "Must"))
    approvals = F.when(approval.isNotNull(), F.array(case("approvals", "Must", approval),
                                                     case("approvals", "Should", approval))) \
        .otherwise(F.array().cast(arr_type))
    reporting = F.array(case("reporting", "Should"), case("reporting", "Should"))
    migration = F.concat(
        F.array(case("migration", "Must")),
        one(case("migration", "Must", _s("duplicates")), F.coalesce(F.col("duplicate_rows"), F.lit(0)) > 0),
        one(case("migration", "Should", F.array_join(F.slice(missing, 1, 6), ", ")), F.size(missing) > 0))
    cases = F.concat(lifecycle, sla, slowest, roles, notes, approvals, reporting, migration)
    out = facts.select(*KEYS, F.posexplode(cases).alias("_pos", "_c"))
    return out.select(*KEYS, F.format_string("TC-%03d", F.col("_pos") + 1).alias("case_id"),
                      "_c.area", "_c.gate", "_c.subject")
