"""Per-group summaries of classified ticket lines: volume, themes, resolution
time, Pareto tables and rankings.

Every function takes the canonical (classified) ticket lines and a list of
grouping keys ``by`` (default: one export), so the same logic summarises one
export, every export, or every desk in one job. Aggregations are partial on the
map side; rankings run over already-aggregated rows only, never over ticket
lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.numbers import pct, round_half_even
from servicelens.functions.vocab import CLOSED_STATUSES, STATUS_FLOW
from servicelens.operators.ranking import global_position, running_sums
from servicelens.operators.themes import OTHER_THEME

BY_EXPORT = ["export_id"]
# Dimensions of the resolution-time breakdown, in report order.
MTTR_DIMENSIONS = ["theme", "category", "subcategory", "application", "priority", "assignment_group"]
# Dimensions of the Pareto tables, in report order.
PARETO_DIMENSIONS = ["theme", "category", "application", "assignment_group"]
# Share of tickets that defines the vital few.
PARETO_SHARE = 80.0


def _keys(by: list[str] | None) -> list[str]:
    return list(by) if by else list(BY_EXPORT)


def median(c: Column) -> Column:
    """Exact median with linear interpolation between order statistics."""
    return F.percentile(c, 0.5)


def p90(c: Column) -> Column:
    """Exact 90th percentile with linear interpolation."""
    return F.percentile(c, 0.9)


def unpivot_values(df: DataFrame, keys: list[str], dims: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per line and dimension: (dimension, value), non-null values only."""
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    out = df.select(*keys, *keep, F.inline(pairs))
    return out.filter(F.col("value").isNotNull())


def line_counts(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = _keys(by)
    return tickets.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))


def volume_by_month(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Lines per creation month 'yyyy-MM'; lines without a created time are left out."""
    keys = _keys(by)
    return (tickets.filter(F.col("created").isNotNull())
            .groupBy(*keys, F.date_format("created", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("count")))


def volume_mix(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts and shares of all lines by type, status and priority."""
    keys = _keys(by)
    counts = unpivot_values(tickets, keys, ["type", "status", "priority"]) \
        .groupBy(*keys, "dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(line_counts(tickets, keys), keys) \
        .select(*keys, "dimension", "value", "count", pct(F.col("count"), F.col("lines")).alias("pct"))


def open_backlog(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Resolved (Resolved or Cancelled) and open lines; null status counts as open.
    Groups without any status are left out."""
    keys = _keys(by)
    agg = tickets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status").isin(CLOSED_STATUSES)).alias("resolved"),
        F.count("status").alias("_with_status"),
    )
    return agg.filter(F.col("_with_status") > 0).select(
        *keys, "total", "resolved", (F.col("total") - F.col("resolved")).alias("open_backlog"))


def confidence_label(theme: Column, count: Column, mean_score: Column, coverage: Column) -> Column:
    """How far a theme's figures can be trusted, from size, score and coverage."""
    return (F.when((theme == OTHER_THEME) | (count < 15), F.lit("Low"))
            .when((mean_score >= 2) & (coverage >= 70) & (count >= 40), F.lit("High"))
            .when((mean_score >= 1) & (coverage >= 40), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def theme_stats(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group and theme: count, share, resolution-time median and p90, scores,
    description coverage and confidence, with its position (count descending).
    Times are null for tickets without ``mttr_hours``."""
    keys = _keys(by)
    hours = F.col("mttr_hours") if "mttr_hours" in tickets.columns else F.lit(None).cast("double")
    agg = tickets.groupBy(*keys, "theme").agg(
        F.count(F.lit(1)).alias("count"),
        median(hours).alias("_median"),
        p90(hours).alias("_p90"),
        F.avg("theme_score").alias("mean_score"),
        F.count("short_description").alias("_with_desc"),
    )
    lines = line_counts(tickets, keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc("theme"))
    out = agg.join(lines, keys).select(
        *keys, "theme", "count",
        pct(F.col("count"), F.col("lines")).alias("pct"),
        round_half_even(F.col("_median"), 1).alias("median_mttr_hours"),
        round_half_even(F.col("_p90"), 1).alias("p90_mttr_hours"),
        F.col("mean_score"),
        round_half_even(F.col("mean_score"), 2).alias("avg_score"),
        pct(F.col("_with_desc"), F.col("count")).alias("description_coverage_pct"),
        F.col("lines"),
    )
    out = out.withColumn("confidence", confidence_label(
        F.col("theme"), F.col("count"), F.col("mean_score"), F.col("description_coverage_pct")))
    return out.withColumn("position", F.row_number().over(w))


def theme_summary(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = _keys(by)
    return theme_stats(tickets, keys).select(
        *keys, "theme", "position", "count", "pct", "median_mttr_hours", "p90_mttr_hours",
        "avg_score", "description_coverage_pct", "confidence")


def theme_confidence(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = _keys(by)
    return theme_stats(tickets, keys).select(
        *keys, "theme", "count", "mean_score", "description_coverage_pct", "confidence")


def top_values(counts: DataFrame, part: list[str], n: int, order_col: str = "count",
               value_col: str = "value", position: str = "position") -> DataFrame:
    """Keep the first ``n`` rows per ``part`` by ``order_col`` descending, then
    value ascending, numbered from 1."""
    w = Window.partitionBy(*part).orderBy(F.desc(order_col), F.asc(value_col))
    return counts.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def theme_top_values(tickets: DataFrame, by: list[str] | None = None, n: int = 3) -> DataFrame:
    """The most frequent types and applications within each theme."""
    keys = _keys(by)
    vals = unpivot_values(tickets, keys + ["theme"], ["type", "application"]).withColumnRenamed("dimension", "kind")
    counts = vals.groupBy(*keys, "theme", "kind", "value").agg(F.count(F.lit(1)).alias("count"))
    return top_values(counts, keys + ["theme", "kind"], n).select(
        *keys, "theme", "kind", "position", "value", "count")


def mttr_overall(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Count, median, mean and p90 of valid resolution hours."""
    keys = _keys(by)
    h = F.col("mttr_hours")
    agg = tickets.groupBy(*keys).agg(
        F.count(h).alias("n"), median(h).alias("_m"), F.avg(h).alias("_mean"), p90(h).alias("_p90"))
    return agg.select(
        *keys, (F.col("n") > 0).alias("available"), "n",
        round_half_even(F.col("_m"), 1).alias("median_hours"),
        round_half_even(F.col("_mean"), 1).alias("mean_hours"),
        round_half_even(F.col("_p90"), 1).alias("p90_hours"))


def mttr_by_dimension(tickets: DataFrame, by: list[str] | None = None, min_n: int = 5,
                      dims: list[str] | None = None) -> DataFrame:
    """Resolution-time statistics per value of each dimension (n >= ``min_n``),
    positioned by rounded median descending."""
    keys = _keys(by)
    dims = dims or MTTR_DIMENSIONS
    vals = unpivot_values(tickets.filter(F.col("mttr_hours").isNotNull()), keys, dims, keep=["mttr_hours"])
    h = F.col("mttr_hours")
    agg = vals.groupBy(*keys, "dimension", "value").agg(
        F.count(h).alias("n"), median(h).alias("_m"), F.avg(h).alias("_mean"), p90(h).alias("_p90"))
    agg = agg.filter(F.col("n") >= min_n).select(
        *keys, "dimension", "value", "n",
        round_half_even(F.col("_m"), 1).alias("median_hours"),
        round_half_even(F.col("_mean"), 1).alias("mean_hours"),
        round_half_even(F.col("_p90"), 1).alias("p90_hours"))
    w = Window.partitionBy(*keys, "dimension").orderBy(F.desc("median_hours"), F.asc("value"))
    return agg.withColumn("position", F.row_number().over(w)).select(
        *keys, "dimension", "value", "position", "n", "median_hours", "mean_hours", "p90_hours")


def mttr_extremes(by_dimension: DataFrame, by: list[str] | None = None, n: int = 5) -> DataFrame:
    """The slowest and fastest themes by rounded median (lists may overlap)."""
    keys = _keys(by)
    themes = by_dimension.filter(F.col("dimension") == "theme").select(*keys, F.col("value").alias("theme"),
                                                                       "median_hours", "n", "position")
    slow = themes.filter(F.col("position") <= n).select(*keys, F.lit("slowest").alias("list"), "position",
                                                        "theme", "median_hours", "n")
    w = Window.partitionBy(*keys).orderBy(F.asc("median_hours"), F.asc("theme"))
    fast = themes.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n) \
        .select(*keys, F.lit("fastest").alias("list"), "position", "theme", "median_hours", "n")
    return slow.unionByName(fast)


def pareto(tickets: DataFrame, by: list[str] | None = None, dims: list[str] | None = None) -> DataFrame:
    """Rank, count, share and cumulative share of non-null values per dimension."""
    keys = _keys(by)
    dims = dims or PARETO_DIMENSIONS
    counts = unpivot_values(tickets, keys, dims).groupBy(*keys, "dimension", "value") \
        .agg(F.count(F.lit(1)).alias("count"))
    part = keys + ["dimension"]
    ordered = Window.partitionBy(*part).orderBy(F.desc("count"), F.asc("value"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part)
    out = counts.select(
        *part, "value", "count",
        F.row_number().over(ordered).alias("rank"),
        F.sum("count").over(running).alias("_cum"),
        F.sum("count").over(whole).alias("_total"),
    )
    return out.select(*part, "value", "rank", "count",
                      pct(F.col("count"), F.col("_total")).alias("pct"),
                      pct(F.col("_cum"), F.col("_total")).alias("cumulative_pct"))


def pareto_of_many_values(tickets: DataFrame, by: list[str] | None = None, dims: list[str] | None = None) -> DataFrame:
    """``pareto`` for dimensions with more values than one task can rank, as over all desks."""
    keys = _keys(by) if by != [] else []
    part = [*keys, "dimension"]
    counts = unpivot_values(tickets, keys, dims or PARETO_DIMENSIONS).groupBy(*part, "value").agg(F.count(F.lit(1)).alias("count"))
    summed = running_sums(counts, part, [F.desc("count"), F.asc("value")], {"rank": F.lit(1), "_cum": F.col("count")})
    totals = summed.groupBy(*part).agg(F.sum("count").alias("_total"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in part]
    return summed.alias("s").join(totals.alias("t"), same).select(
        *[f"s.{c}" for c in part], "value", F.col("rank").cast("long").alias("rank"), "count",
        pct(F.col("count"), F.col("_total")).alias("pct"), pct(F.col("_cum"), F.col("_total")).alias("cumulative_pct"))


def pareto_vital_few(pareto_rows: DataFrame, by: list[str] | None = None, share: float = PARETO_SHARE) -> DataFrame:
    """How many top values make up ``share`` percent of lines, per dimension."""
    keys = _keys(by)
    agg = pareto_rows.groupBy(*keys, "dimension").agg(
        F.sum("count").alias("total"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.when(F.col("cumulative_pct") >= share, F.col("rank"))).alias("_first"),
    )
    vital = F.coalesce(F.col("_first"), F.col("distinct")).cast("long")
    return agg.select(*keys, "dimension", F.col("total").cast("long").alias("total"),
                      F.col("distinct").cast("long").alias("distinct"), vital.alias("vital_count"),
                      pct(vital, F.col("distinct")).alias("vital_share_pct"))


def pain_ranking(tickets: DataFrame, by: list[str] | None = None, n: int = 10) -> DataFrame:
    """Top themes and applications by effort: all lines of the group times the
    unrounded median resolution time. Groups without a valid duration drop out."""
    keys = _keys(by)
    vals = unpivot_values(tickets, keys, ["theme", "application"], keep=["mttr_hours"])
    agg = vals.groupBy(*keys, "dimension", "value").agg(
        F.count(F.lit(1)).alias("count"), median(F.col("mttr_hours")).alias("_m"))
    agg = agg.filter(F.col("_m").isNotNull()).select(
        *keys, "dimension", "value", "count",
        round_half_even(F.col("_m"), 1).alias("median_hours"),
        round_half_even(F.col("count") * F.col("_m"), 1).alias("effort_hours"))
    ranked = top_values(agg, keys + ["dimension"], n, order_col="effort_hours", position="rank")
    return ranked.select(*keys, "dimension", "rank", "value", "count", "median_hours", "effort_hours")


def friction_points(pain: DataFrame, by: list[str] | None = None, n: int = 5) -> DataFrame:
    keys = _keys(by)
    return pain.filter((F.col("dimension") == "theme") & (F.col("rank") <= n)).select(
        *keys, "rank", F.col("value").alias("theme"), "count", "median_hours", "effort_hours")


def application_landscape(tickets: DataFrame, by: list[str] | None = None, n: int = 15) -> DataFrame:
    """Distinct applications and the most frequent ones with their share of all lines."""
    keys = _keys(by)
    counts = tickets.filter(F.col("application").isNotNull()).groupBy(*keys, "application") \
        .agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_applications"))
    top = top_values(counts, keys, n, value_col="application")
    return top.join(line_counts(tickets, keys), keys).join(distinct, keys).select(
        *keys, "position", "application", "count", pct(F.col("count"), F.col("lines")).alias("pct"),
        "distinct_applications")


def observed_values(tickets: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Most frequent groups (6), priorities (5) and types (5), plus the standard
    statuses present, in flow order."""
    keys = _keys(by)
    limits = {"assignment_group": 6, "priority": 5, "type": 5}
    vals = unpivot_values(tickets, keys, list(limits)).withColumnRenamed("dimension", "kind")
    counts = vals.groupBy(*keys, "kind", "value").agg(F.count(F.lit(1)).alias("count"))
    limit = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy(*keys, "kind").orderBy(F.desc("count"), F.asc("value"))
    tops = counts.withColumn("position", F.row_number().over(w)) \
        .filter(F.col("position") <= limit[F.col("kind")]).select(*keys, "kind", "position", "value")
    flow = F.array(*[F.lit(s) for s in STATUS_FLOW])
    present = tickets.filter(F.col("status").isin(STATUS_FLOW)).groupBy(*keys) \
        .agg(F.collect_set("status").alias("_present"))
    statuses = present.select(*keys, F.posexplode(F.filter(flow, lambda s: F.array_contains(F.col("_present"), s)))
                              .alias("_pos", "value"))
    statuses = statuses.select(*keys, F.lit("status").alias("kind"), (F.col("_pos") + 1).alias("position"), "value")
    return tops.unionByName(statuses)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order, distributed (see ``global_position``)."""
    return global_position(df, order, name)
