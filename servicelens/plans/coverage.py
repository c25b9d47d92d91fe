"""What exports cover: repeated old tickets, uncovered periods, plan sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.functions.numbers import round_half_even
from servicelens.operators import findings
from servicelens.plans.analysis import CASE_COLUMNS, CASE_FACTS, export_facts
from servicelens.plans.workspace import BY_EXPORT, Workspace


def late_rows(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export, the share of dated lines opened before its window starts."""
    # Lines per opening time first, so that a large export is summed before the join.
    times = lines.groupBy("export_id", "created").agg(F.count(F.lit(1)).alias("n"))
    joined = exports.select("export_id", "desk_id", "window_start").join(times, "export_id", "left")
    n = F.coalesce("n", F.lit(0))
    out = joined.groupBy("export_id", "desk_id").agg(
        F.sum(n).alias("lines"), F.sum(F.when(F.col("created").isNotNull(), n).otherwise(0)).alias("dated_lines"),
        F.sum(F.when(F.col("created") < F.col("window_start"), n).otherwise(0)).alias("late_lines"))
    share = F.when(F.col("dated_lines") > 0, round_half_even(100.0 * F.col("late_lines") / F.col("dated_lines"), 1))
    return out.withColumn("late_pct", share)


def coverage_gaps(exports: DataFrame) -> DataFrame:
    """Stretches per desk, up to the latest export of all desks, that no export window covers."""
    windows = exports.filter("window_start < exported_at").select("desk_id", "window_start", "exported_at").distinct()
    latest = windows.agg(F.max("exported_at").alias("latest"))
    by_start = Window.partitionBy("desk_id").orderBy("window_start", "exported_at")
    reached = F.max("exported_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    between = windows.withColumn("gap_start", reached).filter("gap_start < window_start").select(
        "desk_id", "gap_start", F.col("window_start").alias("gap_end"), F.lit(False).alias("open_ended"))
    ends = windows.groupBy("desk_id").agg(F.max("exported_at").alias("gap_start"))
    after = ends.crossJoin(F.broadcast(latest)).filter("gap_start < latest").select(
        "desk_id", "gap_start", F.col("latest").alias("gap_end"), F.lit(True).alias("open_ended"))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return between.unionByName(after).select(
        "desk_id", "gap_start", "gap_end", ((micros("gap_end") - micros("gap_start")) / 86_400_000_000.0).alias("gap_days"), "open_ended")


def late_rows_by_export(spark: SparkSession, root: str) -> DataFrame:
    """Exports that list old tickets again show a high share of late lines."""
    ws = Workspace(spark, root)
    return late_rows(ws.normalized.select("export_id", "created"), ws.tables.exports)


def export_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods for which a desk's exports are missing."""
    return coverage_gaps(Workspace(spark, root).tables.exports)


def uat_plan_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cases per gate of each export's acceptance plan, and what the plan rests on."""
    ws = Workspace(spark, root, columns=CASE_COLUMNS)
    facts = export_facts(ws, CASE_FACTS)
    gate = lambda name: F.count_if(F.col("gate") == name)
    cases = findings.uat_cases(facts).groupBy(*BY_EXPORT).agg(
        F.count(F.lit(1)).alias("total_cases"), gate("Must").alias("must_count"), gate("Should").alias("should_count"), gate("Could").alias("could_count"))
    seen = ws.observed.groupBy(*BY_EXPORT).agg(
        F.count_if(F.col("kind") == "assignment_group").alias("groups"), F.count_if(F.col("kind") == "priority").alias("priorities"))
    themes = facts.select(*BY_EXPORT, F.coalesce(F.size("eligible_all"), F.lit(0)).cast("long").alias("themes"))
    themes = themes.withColumn("themes", F.greatest("themes", F.lit(0)))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return cases.join(themes, BY_EXPORT).join(seen, BY_EXPORT, "left").select(
        *BY_EXPORT, "total_cases", "must_count", "should_count", "could_count", "themes", zero("groups"), zero("priorities"))
