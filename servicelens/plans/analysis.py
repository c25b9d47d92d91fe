"""Per-export analysis jobs: every export of every desk is analysed in one job.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame keyed by ``export_id``. Aggregates run over the canonical
classified lines; rankings and rules run over the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import findings as FD
from servicelens.operators import opportunities as opp
from servicelens.operators import quality as Q
from servicelens.operators import summaries as S
from servicelens.plans.workspace import BY_EXPORT, Workspace

K = BY_EXPORT


# Columns of the classified lines that theme figures, and all that follows from them, are made of.
THEME_COLUMNS = ["mttr_hours", "short_description"]


def _ws(spark: SparkSession, root: str, columns: list[str] | None = None) -> Workspace:
    return Workspace(spark, root, columns=columns)


# Volume -------------------------------------------------------------------------
def volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    return S.volume_by_month(_ws(spark, root).normalized, K)


def volume_mix(spark: SparkSession, root: str) -> DataFrame:
    return S.volume_mix(_ws(spark, root).normalized, K)


def open_backlog(spark: SparkSession, root: str) -> DataFrame:
    return S.open_backlog(_ws(spark, root).normalized, K)


# Themes -------------------------------------------------------------------------
def theme_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.theme_summary(_ws(spark, root, THEME_COLUMNS).classified, K)


def theme_confidence(spark: SparkSession, root: str) -> DataFrame:
    return S.theme_confidence(_ws(spark, root, THEME_COLUMNS).classified, K)


def theme_top_values(spark: SparkSession, root: str) -> DataFrame:
    return S.theme_top_values(_ws(spark, root, ["type", "application"]).classified, K)


# Resolution time ------------------------------------------------------------------
def mttr_overall(spark: SparkSession, root: str) -> DataFrame:
    return S.mttr_overall(_ws(spark, root).normalized, K)


def mttr_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root, ["mttr_hours", *S.MTTR_DIMENSIONS[1:]]).mttr_by_dimension


def mttr_extremes(spark: SparkSession, root: str) -> DataFrame:
    return S.mttr_extremes(_ws(spark, root, ["mttr_hours", *S.MTTR_DIMENSIONS[1:]]).mttr_by_dimension, K)


# Pareto and rankings ----------------------------------------------------------------
def pareto(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root, S.PARETO_DIMENSIONS[1:]).pareto


def pareto_vital_few(spark: SparkSession, root: str) -> DataFrame:
    return S.pareto_vital_few(_ws(spark, root, S.PARETO_DIMENSIONS[1:]).pareto, K)


def pain_ranking(spark: SparkSession, root: str) -> DataFrame:
    return S.pain_ranking(_ws(spark, root, ["mttr_hours", "application"]).classified, K)


def friction_points(spark: SparkSession, root: str) -> DataFrame:
    return S.friction_points(S.pain_ranking(_ws(spark, root, ["mttr_hours", "application"]).classified, K), K)


def application_landscape(spark: SparkSession, root: str) -> DataFrame:
    return S.application_landscape(_ws(spark, root).normalized, K)


def observed_values(spark: SparkSession, root: str) -> DataFrame:
    return S.observed_values(_ws(spark, root).normalized, K)


# Data quality -------------------------------------------------------------------------
def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_count(_ws(spark, root).mapped)


def date_range(spark: SparkSession, root: str) -> DataFrame:
    return Q.date_range(_ws(spark, root).normalized)


def mttr_availability(spark: SparkSession, root: str) -> DataFrame:
    return Q.mttr_availability(_ws(spark, root).normalized)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return Q.distinct_counts(ws.mapped, ws.mappings)


def completeness(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return Q.completeness(ws.mapped, ws.mappings)


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root).quality


def feedback_quality(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, root)
    return Q.feedback_quality(ws.mapped, ws.mappings)


# Opportunities -------------------------------------------------------------------------
def opportunity_backlog(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root, ["short_description"]).backlog.select(*K, *opp.BACKLOG_COLUMNS)


def opportunity_confidence(spark: SparkSession, root: str) -> DataFrame:
    return opp.opportunity_confidence(_ws(spark, root, THEME_COLUMNS).enriched_themes, K)


def solution_map(spark: SparkSession, root: str) -> DataFrame:
    return opp.solution_map(_ws(spark, root, THEME_COLUMNS).enriched_themes, K)


def agentic_backlog(spark: SparkSession, root: str) -> DataFrame:
    return opp.agentic_backlog(_ws(spark, root, THEME_COLUMNS).enriched_themes, K)


def roi_summary(spark: SparkSession, root: str) -> DataFrame:
    return _ws(spark, root, THEME_COLUMNS).roi


def recommend_pilot(spark: SparkSession, root: str) -> DataFrame:
    return opp.recommend_pilot(_ws(spark, root, THEME_COLUMNS).backlog, K)


def quick_wins(spark: SparkSession, root: str) -> DataFrame:
    return FD.quick_wins(_ws(spark, root, ["short_description"]).backlog)


def roadmap(spark: SparkSession, root: str) -> DataFrame:
    return FD.roadmap(_ws(spark, root, THEME_COLUMNS).backlog)


# Findings and rollout ----------------------------------------------------------------
# What each rule table rests on: results of ``export_facts``, and columns of the classified lines that these read.
OBSERVED_COLUMNS = ["assignment_group", "priority", "type", "status"]
TIME_COLUMNS = ["mttr_hours", "mttr_source"]
SUMMARY_FACTS = ["themes", "quality", "date_rng", "mttr", "roi"]
ACTION_FACTS = ["themes", "backlog", "agentic", "quick", "missing_core"]
CASE_FACTS = ["themes", "duplicates", "observed", "extremes", "missing_core"]
CASE_COLUMNS = ["mttr_hours", "short_description", *OBSERVED_COLUMNS]
GATE_FACTS = ["themes", "availability", "duplicates", "observed"]


def export_facts(ws: Workspace, names: list[str] | None = None) -> DataFrame:
    """The small per-export facts the rule tables read, one row per export: all, or those of the named results."""
    def missing_core() -> DataFrame:
        return ws.mapped.select("export_id", "source_table").distinct().select("export_id", ws.missing_core_expr().alias("missing_core"))

    results = {
        "themes": lambda: ws.theme_stats, "backlog": lambda: ws.backlog, "agentic": lambda: opp.agentic_backlog(ws.enriched_themes, K),
        "quick": lambda: FD.quick_wins(ws.backlog), "quality": lambda: ws.quality, "availability": lambda: Q.mttr_availability(ws.classified),
        "duplicates": lambda: Q.duplicate_count(ws.mapped), "observed": lambda: ws.observed,
        "extremes": lambda: S.mttr_extremes(ws.mttr_by_dimension if names is None else S.mttr_by_dimension(ws.classified, K, dims=["theme"]), K),
        "vital": lambda: S.pareto_vital_few(ws.pareto, K), "pareto_rows": lambda: ws.pareto, "date_rng": lambda: Q.date_range(ws.classified),
        "mttr": lambda: S.mttr_overall(ws.classified, K), "roi": lambda: ws.roi, "missing_core": missing_core,
    }
    return FD.export_facts(ws.lines, **{name: results[name]() for name in (results if names is None else names)})


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return FD.executive_summary(export_facts(_ws(spark, root, ["short_description", "created", *TIME_COLUMNS]), SUMMARY_FACTS))


def top_findings(spark: SparkSession, root: str) -> DataFrame:
    return FD.top_findings(export_facts(_ws(spark, root)))


def follow_up_actions(spark: SparkSession, root: str) -> DataFrame:
    facts = export_facts(_ws(spark, root, ["short_description"]), ACTION_FACTS)
    missing = F.col("missing_core")
    stamps = F.array_contains(missing, "created") | F.array_contains(missing, "resolved")
    return FD.follow_up_actions(facts, F.coalesce(stamps, F.lit(False)))


def uat_cases(spark: SparkSession, root: str) -> DataFrame:
    return FD.uat_cases(export_facts(_ws(spark, root, CASE_COLUMNS), CASE_FACTS))


def role_matrix(spark: SparkSession, root: str) -> DataFrame:
    return FD.role_matrix(export_facts(_ws(spark, root, OBSERVED_COLUMNS), ["observed"]))


def readiness_gates(spark: SparkSession, root: str) -> DataFrame:
    return FD.readiness_gates(export_facts(_ws(spark, root, ["short_description", *TIME_COLUMNS, *OBSERVED_COLUMNS]), GATE_FACTS))


def phase_scope(spark: SparkSession, root: str) -> DataFrame:
    return FD.phase_scope(export_facts(_ws(spark, root, ["short_description", *OBSERVED_COLUMNS]), ["themes", "observed"]))


def evidence_packet(spark: SparkSession, root: str) -> DataFrame:
    """Allowlisted aggregates per export for drafting prose elsewhere; never
    ticket text, ids, requesters, groups or agents."""
    ws = _ws(spark, root)
    facts = export_facts(ws)
    detected = F.lit(0)
    for name, m in ws.mappings.items():
        detected = F.when(F.col("source_table") == name, F.lit(len(m.present))).otherwise(detected)
    fields = ws.mapped.select("export_id", "source_table").distinct() \
        .select("export_id", detected.cast("long").alias("fields_detected"))
    backlog5 = FD.ordered_list(ws.backlog, "position", "theme", 5, "top_backlog")
    roi = ws.roi.select(*K, "addressable_tickets", "deflectable_low", "deflectable_high")
    return facts.join(fields, K, "left").join(backlog5, K, "left").join(roi, K, "left").select(
        *K, F.col("score").alias("quality_score"), F.col("grade").alias("quality_grade"), "fields_detected",
        F.col("median_hours").alias("median_mttr_hours"), "addressable_tickets", "deflectable_low",
        "deflectable_high", F.coalesce(F.col("top_themes5"), F.array().cast("array<string>")).alias("top_themes"),
        F.coalesce(F.col("top_backlog"), F.array().cast("array<string>")).alias("top_backlog"))
