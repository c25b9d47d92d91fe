"""Whole-export analysis and its outputs: result tables, safe tabular exports
and one JSON document per export.

The classified lines are computed once (materialized by the workspace) and
every result table reads them. Nothing written here contains ticket text,
ticket ids or requesters: only aggregates keyed by ``export_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.functions.text import safe_cell, safe_list
from servicelens.operators import findings as FD
from servicelens.operators import opportunities as opp
from servicelens.operators import quality as Q
from servicelens.operators import summaries as S
from servicelens.plans import analysis as A
from servicelens.plans.lines import pack_fingerprints, rule_pack_fingerprint
from servicelens.plans.pilots import EVIDENCE_NOTE, Comparison
from servicelens.plans.workspace import BY_EXPORT, Workspace
from servicelens.session import scratch_path

K = BY_EXPORT
TRACKING_COLUMNS = ["owner", "status", "notes"]
TRACKED_TABLES = {"opportunity_backlog", "agentic_backlog", "uat_cases"}


def result_tables(ws: Workspace) -> dict[str, Callable[[], DataFrame]]:
    """Every per-export result of the analysis, built on one workspace."""
    c = ws.classified
    facts = A.export_facts(ws)
    return {
        "quality_score": lambda: ws.quality,
        "theme_summary": lambda: S.theme_summary(c, K),
        "pareto": lambda: ws.pareto,
        "mttr_by_dimension": lambda: ws.mttr_by_dimension,
        "opportunity_backlog": lambda: ws.backlog.select(*K, *opp.BACKLOG_COLUMNS),
        "agentic_backlog": lambda: opp.agentic_backlog(ws.enriched_themes, K),
        "roi_summary": lambda: ws.roi,
        "volume_by_month": lambda: S.volume_by_month(c, K),
        "readiness_gates": lambda: FD.readiness_gates(facts),
        "uat_cases": lambda: FD.uat_cases(facts),
    }


def safe_table(df: DataFrame, tracked: bool) -> DataFrame:
    """Text cells made spreadsheet-safe, lists joined with ', ', and blank
    tracking columns added to tables people follow up on."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(safe_cell(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(safe_list(F.col(f.name).cast("array<string>")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    if tracked:
        for c in TRACKING_COLUMNS:
            out = out.withColumn(f"tracking_{c}" if c in df.columns else c, F.lit(""))
    return out


def write_result_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write each result as its own Parquet dataset under ``out_dir``; returns
    the row count of every table per export."""
    ws = Workspace(spark, root)
    counts = []
    for name, build in result_tables(ws).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        safe_table(build(), name in TRACKED_TABLES).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).groupBy("export_id").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "export_id", "row_count"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def export_result_tables(spark: SparkSession, root: str) -> DataFrame:
    return write_result_tables(spark, root, scratch_path(spark, "results"))


def scorecard_rows(c: Comparison) -> DataFrame:
    """One row per compared pilot and metric: values, change, sample sizes and decision."""
    n = lambda period, name: c.metrics.filter(F.col("period") == period).select("pilot_id", "metric", F.col("denominator").alias(name))
    key = ["pilot_id", "metric"]
    rows = c.changes.join(n("baseline", "baseline_n"), key, "left").join(n("follow_up", "follow_up_n"), key, "left")
    rows = rows.join(c.charters.select("pilot_id", "primary_metric"), "pilot_id").join(
        c.decisions.select("pilot_id", "comparability", "decision"), "pilot_id")
    return rows.select(
        *key, (F.col("metric") == F.col("primary_metric")).alias("is_primary"), F.col("before").alias("baseline_value"),
        F.col("after").alias("follow_up_value"), "status", F.col("absolute").alias("absolute_change"), "improvement_pct",
        F.coalesce("baseline_n", F.lit(0)).alias("baseline_n"), F.coalesce("follow_up_n", F.lit(0)).alias("follow_up_n"),
        "comparability", "decision")


def write_comparison_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the pilot comparison and the rollout plan as datasets for review;
    returns the scorecard.

    Decisions carry their reasons and the note that changes are associations."""
    ws = Workspace(spark, root)
    c, facts = Comparison(ws), A.export_facts(ws)
    reasons = c.comparability.select("pilot_id", "blockers", "warnings")
    tables = {
        "scorecard": scorecard_rows(c),
        "decisions": c.decisions.join(reasons, "pilot_id").withColumn("evidence", F.lit(EVIDENCE_NOTE)),
        "guardrails": c.guardrails,
        "roles": FD.role_matrix(facts).withColumn("verified", F.lit("")),
        "phase_scope": FD.phase_scope(facts),
    }
    for name, table in tables.items():
        safe_table(table, False).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/scorecard")


def export_comparison_tables(spark: SparkSession, root: str) -> DataFrame:
    return write_comparison_tables(spark, root, scratch_path(spark, "comparison"))


def analyze(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The whole single-export analysis for every export of the tables."""
    ws = Workspace(spark, root)
    headline = write_analysis(ws, out_dir).join(ws.tables.exports.select("export_id", "desk_id"), K, "left")
    return headline.select(*K, "desk_id", *[c for c in headline.columns if c not in ("desk_id", *K)])


def write_analysis(ws: Workspace, out_dir: str) -> DataFrame:
    """Write every result table and the run metadata; returns one headline row per export."""
    for name, build in result_tables(ws).items():
        build().write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    meta = pack_fingerprints(ws.tables.theme_rules).filter(F.col("pack_id") == ws.pack_id).select(
        "pack_id", "fingerprint", F.current_timestamp().cast("timestamp_ntz").alias("run_at"))
    meta.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/metadata")
    themes_seen = ws.classified.groupBy("export_id").agg(F.countDistinct("theme").alias("themes_seen"))
    mttr = S.mttr_overall(ws.classified, K)
    pick = opp.recommend_pilot(ws.backlog, K).select(*K, F.col("theme").alias("recommended_theme"))
    return (ws.lines.join(ws.quality, K, "left").join(themes_seen, K, "left")
            .join(mttr, K, "left").join(ws.roi, K, "left").join(pick, K, "left")
            .select(*K, F.col("lines").alias("ticket_count"), F.col("score").alias("quality_score"),
                    F.col("grade").alias("quality_grade"), "themes_seen",
                    F.col("median_hours").alias("median_mttr_hours"), F.col("p90_hours").alias("p90_mttr_hours"),
                    "deflectable_low", "deflectable_high", "recommended_theme"))


def analyze_export(spark: SparkSession, root: str) -> DataFrame:
    return analyze(spark, root, scratch_path(spark, "analysis"))


def _rows(df: DataFrame, name: str, order: str | None = None) -> DataFrame:
    """Per export, the result's rows as an ordered array of structs."""
    value_cols = [c for c in df.columns if c not in (*K, "_o")]
    key = F.col(order) if order else F.lit(0)
    agg = df.groupBy(*K).agg(F.array_sort(F.collect_list(F.struct(key.alias("_o"), F.struct(*value_cols).alias("_v"))))
                             .alias("_l"))
    return agg.select(*K, F.transform("_l", lambda x: x["_v"]).alias(name))


def analysis_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per export holding its whole analysis."""
    ws = Workspace(spark, root)
    c = ws.classified
    quality = ws.quality.select(*K, F.struct("score", "grade", "reasons").alias("quality"))
    themes = _rows(S.theme_summary(c, K), "themes", "position")
    pareto = _rows(ws.pareto.withColumn("_o", F.concat_ws("|", "dimension", F.lpad(F.col("rank").cast("string"), 9, "0"))),
                   "pareto", "_o")
    mttr = S.mttr_overall(c, K).select(*K, F.struct("available", "n", "median_hours", "mean_hours", "p90_hours")
                                       .alias("overall"))
    by_dim = _rows(ws.mttr_by_dimension.withColumn("_o", F.concat_ws("|", "dimension", F.lpad(
        F.col("position").cast("string"), 9, "0"))), "by_dimension", "_o")
    backlog = _rows(ws.backlog.select(*K, *opp.BACKLOG_COLUMNS), "backlog", "position")
    roi = ws.roi.select(*K, F.struct("total_tickets", "addressable_tickets", "deflectable_low", "deflectable_high",
                                     "low_pct", "high_pct").alias("roi"))
    volume = _rows(S.volume_by_month(c, K), "by_month", "month")
    pilot = opp.recommend_pilot(ws.backlog, K)
    pilot = pilot.select(*K, F.struct(*[x for x in pilot.columns if x not in K]).alias("pilot"))
    fp = rule_pack_fingerprint(spark, root).filter(F.col("pack_id") == ws.pack_id).first()
    j = (ws.lines.join(quality, K, "left").join(themes, K, "left").join(pareto, K, "left").join(mttr, K, "left")
         .join(by_dim, K, "left").join(backlog, K, "left").join(roi, K, "left").join(volume, K, "left")
         .join(pilot, K, "left"))
    doc = F.to_json(F.struct(
        F.col("quality"), F.col("themes"), F.col("pareto"),
        F.struct(F.col("overall"), F.col("by_dimension")).alias("mttr"),
        F.coalesce("backlog", F.array()).alias("opportunities"), F.col("roi"),
        F.struct(F.col("lines").alias("tickets"), F.col("by_month")).alias("volume"),
        F.col("pilot"),
        F.struct(F.lit(ws.pack_id).alias("rule_pack"), F.lit(fp["fingerprint"] if fp else None).alias("fingerprint"),
                 F.current_timestamp().cast("string").alias("run_at"),
                 F.lit("planning estimates, not commitments").alias("note")).alias("metadata")), {"ignoreNullFields": "false"})
    return j.select(*K, doc.alias("document"))


def write_analysis_json(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write one JSON document per export (one line each) under ``out_dir``."""
    docs = analysis_documents(spark, root)
    docs.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/documents")
    written = spark.read.parquet(f"{out_dir.rstrip('/')}/documents")
    written.select("document").write.mode("overwrite").text(f"{out_dir.rstrip('/')}/json")
    return written


def export_analysis_json(spark: SparkSession, root: str) -> DataFrame:
    return write_analysis_json(spark, root, scratch_path(spark, "json"))
