"""Bootstrap intervals for the improvements of compared cohorts.

A cohort is drawn again with replacement many times, but its lines aren't: a drawn
rate depends on three counts only, and a drawn percentile is one of the cohort's
own values, whose rank follows a beta distribution around the middle. So only the
values near that rank leave the cluster's range-wise sort, a number that grows
with the square root of a cohort.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.operators.pilots import HIGHER_IS_BETTER, RATE_METRICS
from servicelens.operators.ranking import running_sums

DRAWS = 4_000
LEAST_KNOWN = 20
PERCENTILES = {"median_mttr_hours": 0.5, "p90_mttr_hours": 0.9}


def drawn_rates(rng: np.random.Generator, lines: int, known: int, hits: int) -> np.ndarray:
    """Share of hits among known values, in percent, of each draw of as many lines."""
    drawn = rng.binomial(lines, hits / lines, DRAWS)
    others = rng.binomial(lines - drawn, (known - hits) / (lines - hits) if lines > hits else 0.0)
    with np.errstate(invalid="ignore"):
        return 100.0 * drawn / (drawn + others)


def drawn_percentiles(rng: np.random.Generator, lines: int, known: int, share: float, values: np.ndarray, up_to: np.ndarray) -> np.ndarray:
    """The interpolated percentile of each draw; ``up_to`` counts the cohort's values up to each of ``values``."""
    size = rng.binomial(lines, known / lines, DRAWS)
    place = np.maximum(size - 1, 0) * share
    below = np.floor(place).astype(np.int64)
    # Places of two neighbouring values of the draw, as shares of the cohort's ranks.
    low = rng.beta(below + 1, np.maximum(size - below, 1))
    high = 1 - (1 - low) * rng.random(DRAWS) ** (1 / np.maximum(size - below - 1, 1))
    at = lambda u: values[np.minimum(np.searchsorted(up_to, np.floor(u * known), "right"), len(values) - 1)]
    out = at(low) + (place - below) * (at(high) - at(low))
    return np.where(size > 0, out, np.nan)


def bounds(key: str, metric: str, sides: dict[str, dict]) -> tuple[float | None, float | None]:
    """2.5 and 97.5 percent quantiles of the improvement over all draws; the same for the same counts."""
    if min(s["known"] for s in sides.values()) < LEAST_KNOWN:
        return None, None
    rng = np.random.default_rng(zlib.crc32(f"{key}/{metric}".encode()))
    drawn = {}
    for period in ("baseline", "follow_up"):
        s = sides[period]
        if metric in PERCENTILES:
            drawn[period] = drawn_percentiles(rng, s["lines"], s["known"], PERCENTILES[metric], s["values"], s["up_to"])
        else:
            drawn[period] = drawn_rates(rng, s["lines"], s["known"], s["hits"])
    before, after = drawn["baseline"], drawn["follow_up"]
    usable = np.isfinite(before) & np.isfinite(after) & (before != 0)
    if not usable.any():
        return None, None
    change = (after - before)[usable] / np.abs(before[usable]) * 100
    low, high = np.quantile(change if metric in HIGHER_IS_BETTER else -change, [0.025, 0.975])
    return float(low), float(high)


def improvement_intervals(cohort: DataFrame, aggregates: DataFrame, changes: DataFrame) -> DataFrame:
    """``pilot_id, metric, improvement_pct, low, high`` for every measured change.

    Low and high are null where a cohort has fewer than ``LEAST_KNOWN`` known values."""
    side = ["pilot_id", "period"]
    struct = lambda metric, known, hits: F.struct(F.lit(metric).alias("metric"), known.alias("known"), hits.cast("long").alias("hits"))
    counts = aggregates.select(*side, F.col("n").alias("lines"), F.inline(F.array(
        *[struct(m, F.col("valid_mttr"), F.lit(None)) for m in PERCENTILES],
        *[struct(m, F.col(f"_d_{m}"), F.col(f"_n_{m}")) for m in RATE_METRICS])))
    measured = changes.filter("status = 'measured'").select("pilot_id", "metric", "improvement_pct")
    counts = counts.join(measured, ["pilot_id", "metric"])

    values = cohort.filter("mttr_hours is not null").groupBy(*side, F.col("mttr_hours").alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_sums(values, side, [F.asc("value")], {"up_to": F.col("_n")})
    shares = F.create_map(*[F.lit(x) for pair in PERCENTILES.items() for x in pair])
    middle, reach = F.col("known") * shares[F.col("metric")], 5 * F.sqrt("known") + 5
    near = counts.filter(F.col("metric").isin(list(PERCENTILES))).join(ranked, side).filter(
        (F.col("up_to") >= middle - reach) & (F.col("up_to") - F.col("_n") <= middle + reach)).drop("_n")
    rates = counts.filter(~F.col("metric").isin(list(PERCENTILES))).withColumns({"value": F.lit(None).cast("double"), "up_to": F.lit(None).cast("long")})

    def interval(table: pa.Table) -> pa.Table:
        first = {c: table[c][0].as_py() for c in ("pilot_id", "metric", "improvement_pct")}
        sides = {}
        for period in ("baseline", "follow_up"):
            own = table.filter(pa.compute.equal(table["period"], period)).sort_by("up_to")
            sides[period] = {c: own[c][0].as_py() for c in ("lines", "known", "hits")} | {"values": own["value"].to_numpy(), "up_to": own["up_to"].to_numpy()}
        low, high = bounds(first["pilot_id"], first["metric"], sides)
        return pa.table({**{c: [v] for c, v in first.items()}, "low": pa.array([low], pa.float64()), "high": pa.array([high], pa.float64())})

    return near.unionByName(rates).groupBy("pilot_id", "metric").applyInArrow(interval, "pilot_id string, metric string, improvement_pct double, low double, high double")
