"""Automation opportunities: catalog lookup, deflectable ranges and pilot pick.

The solution catalog is a fixed-size dimension (one row per theme), so it is
joined with an explicit broadcast after its size is checked. Everything else
runs on per-theme summary rows, never on ticket lines.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.numbers import pct, round_half_even

# Automation type codes and their labels.
TYPE_LABELS = {
    "A": "Knowledge AI",
    "B": "Workflow Automation",
    "C": "Integration Automation",
    "D": "Agentic AI",
    "E": "Human-in-the-loop AI",
    "F": "No Automation Recommended",
}
# Catalog values for a theme the catalog does not list.
DEFAULT_ENTRY = {"automation_types": ["F"], "band_low_pct": 10, "band_high_pct": 30,
                 "mttr_gain": "Low", "risk": "Medium", "complexity": "Medium"}
# Types whose automation is deterministic enough for a High opportunity.
DETERMINISTIC_TYPES = ["A", "B"]
# Pilot weights by label; any other label takes the last value.
CONFIDENCE_WEIGHTS = {"High": 1.0, "Medium": 0.65}
CONFIDENCE_OTHER = 0.25
FEASIBILITY_WEIGHTS = {"Low": 1.0, "Medium": 0.7}
FEASIBILITY_OTHER = 0.35
SAFETY_WEIGHTS = {"Low": 1.0, "Medium": 0.7}
SAFETY_OTHER = 0.25
# Upper bound on catalog rows for the broadcast join.
MAX_CATALOG_ROWS = 100_000
# Smallest theme volume for an agentic use case.
AGENTIC_MIN_COUNT = 10
USE_CASE_FIELDS = ["trigger", "target_system", "permissions", "steps", "feasibility",
                   "fallback", "approval", "impact"]


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def type_label(code: Column) -> Column:
    return _literal_map(TYPE_LABELS)[code]


def checked_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog marked for broadcast after confirming it is small."""
    n = catalog.limit(MAX_CATALOG_ROWS + 1).count()
    if n > MAX_CATALOG_ROWS:
        raise ValueError(f"solution catalog has more than {MAX_CATALOG_ROWS} rows")
    return F.broadcast(catalog)


def with_catalog(themes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog columns by exact theme; unlisted themes get the defaults."""
    cat = checked_catalog(catalog).select(
        F.col("theme").alias("_cat_theme"), *[F.col(c).alias(f"_cat_{c}") for c in
                                              ["automation_types", "band_low_pct", "band_high_pct",
                                               "mttr_gain", "risk", "complexity", "use_case"]])
    j = themes.join(cat, themes["theme"] == cat["_cat_theme"], "left")
    listed = F.col("_cat_theme").isNotNull()
    d = DEFAULT_ENTRY
    return j.select(
        *themes.columns,
        F.when(listed, F.col("_cat_automation_types"))
        .otherwise(F.array(*[F.lit(x) for x in d["automation_types"]])).alias("automation_types"),
        F.when(listed, F.col("_cat_band_low_pct")).otherwise(F.lit(d["band_low_pct"])).cast("int").alias("band_low_pct"),
        F.when(listed, F.col("_cat_band_high_pct")).otherwise(F.lit(d["band_high_pct"])).cast("int").alias("band_high_pct"),
        F.when(listed, F.col("_cat_mttr_gain")).otherwise(F.lit(d["mttr_gain"])).alias("mttr_gain"),
        F.when(listed, F.col("_cat_risk")).otherwise(F.lit(d["risk"])).alias("risk"),
        F.when(listed, F.col("_cat_complexity")).otherwise(F.lit(d["complexity"])).alias("complexity"),
        F.col("_cat_use_case").alias("use_case"),
    )


def opportunity_confidence_expr(theme_conf: Column, types: Column) -> Column:
    deterministic = F.arrays_overlap(types, F.array(*[F.lit(t) for t in DETERMINISTIC_TYPES]))
    return (F.when((theme_conf == "High") & F.coalesce(deterministic, F.lit(False)), F.lit("High"))
            .when(theme_conf == "Low", F.lit("Low")).otherwise(F.lit("Medium")))


def enriched_themes(theme_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Theme summary rows with catalog columns, primary type and opportunity
    confidence."""
    j = with_catalog(theme_rows, catalog)
    return j.withColumn("primary_type", type_label(F.col("automation_types")[0])) \
        .withColumn("opportunity_confidence", opportunity_confidence_expr(F.col("confidence"), F.col("automation_types")))


def opportunity_confidence(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return enriched.select(*keys, "theme", F.col("confidence").alias("theme_confidence"), "opportunity_confidence")


def solution_map(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return enriched.select(*keys, "theme", "count", "automation_types", "primary_type")


def _rounded_bound(count: Column, band: Column) -> Column:
    return F.rint(count.cast("double") * band / F.lit(100.0)).cast("long")


def opportunity_backlog(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Deflectable range per theme from its catalog band; themes typed only 'F'
    are left out. Ordered by upside (high bound), then count, then theme."""
    only_f = (F.size("automation_types") == 1) & (F.col("automation_types")[0] == "F")
    rows = enriched.filter(~only_f).select(
        *keys, "theme", "count", "pct", "primary_type", "automation_types",
        _rounded_bound(F.col("count"), F.col("band_low_pct")).alias("deflectable_low"),
        _rounded_bound(F.col("count"), F.col("band_high_pct")).alias("deflectable_high"),
        "band_low_pct", "band_high_pct", "complexity", "risk",
        F.col("opportunity_confidence").alias("confidence"), "use_case")
    w = Window.partitionBy(*keys).orderBy(F.desc("deflectable_high"), F.desc("count"), F.asc("theme"))
    return rows.withColumn("position", F.row_number().over(w))


BACKLOG_COLUMNS = ["theme", "position", "count", "pct", "primary_type", "deflectable_low",
                   "deflectable_high", "complexity", "risk", "confidence"]


def agentic_backlog(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Themes whose catalog entry has a use case and that have enough tickets."""
    rows = enriched.filter(F.col("use_case").isNotNull() & (F.col("count") >= AGENTIC_MIN_COUNT))
    w = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc("theme"))
    return rows.withColumn("position", F.row_number().over(w)).select(
        *keys, "theme", "position", "count", *[F.col(f"use_case.{f}").alias(f) for f in USE_CASE_FIELDS],
        F.col("opportunity_confidence").alias("confidence"))


def roi_summary(backlog: DataFrame, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Addressable and deflectable tickets summed from the backlog's rounded
    bounds; a planning range, not a commitment."""
    sums = backlog.groupBy(*keys).agg(
        F.sum("count").alias("addressable_tickets"), F.sum("deflectable_low").alias("deflectable_low"),
        F.sum("deflectable_high").alias("deflectable_high"))
    j = lines.join(sums, keys, "left")
    low = F.coalesce(F.col("deflectable_low"), F.lit(0)).cast("long")
    high = F.coalesce(F.col("deflectable_high"), F.lit(0)).cast("long")
    return j.select(
        *keys, F.col("lines").alias("total_tickets"),
        F.coalesce(F.col("addressable_tickets"), F.lit(0)).cast("long").alias("addressable_tickets"),
        low.alias("deflectable_low"), high.alias("deflectable_high"),
        pct(low, F.col("lines")).alias("low_pct"), pct(high, F.col("lines")).alias("high_pct"))


def _weight(label: Column, weights: dict[str, float], other: float) -> Column:
    return F.coalesce(_literal_map(weights)[label], F.lit(other))


def recommend_pilot(backlog: DataFrame, keys: list[str]) -> DataFrame:
    """The backlog theme with the highest product of volume share, confidence,
    feasibility and safety; ties go to the earlier backlog position."""
    vol = F.col("pct") / F.lit(100.0)
    conf = _weight(F.col("confidence"), CONFIDENCE_WEIGHTS, CONFIDENCE_OTHER)
    feas = _weight(F.col("complexity"), FEASIBILITY_WEIGHTS, FEASIBILITY_OTHER)
    safe = _weight(F.col("risk"), SAFETY_WEIGHTS, SAFETY_OTHER)
    scored = backlog.select(*keys, "theme", "position", "primary_type", "count", "confidence", "risk",
                            vol.alias("_vol"), conf.alias("_conf"), feas.alias("_feas"), safe.alias("_safe"))
    scored = scored.withColumn("_score", F.col("_vol") * F.col("_conf") * F.col("_feas") * F.col("_safe"))
    w = Window.partitionBy(*keys).orderBy(F.desc("_score"), F.asc("position"))
    best = scored.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)

    def r2(c: str) -> Column:
        return round_half_even(F.col(c) * 100, 2)

    return best.select(*keys, "theme", "primary_type", r2("_score").alias("score"),
                       r2("_vol").alias("volume_share"), r2("_conf").alias("confidence_weight"),
                       r2("_feas").alias("feasibility"), r2("_safe").alias("safety"),
                       F.col("count").alias("addressable_tickets"), "confidence", "risk")
