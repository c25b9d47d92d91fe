"""Intervals of made-up cohorts with known distributions."""
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from servicelens.operators import intervals as I
from servicelens.operators import pilots as P
from servicelens.plans import pilots


def test_drawn_percentiles_and_rates_follow_plain_resampling():
    rng = np.random.default_rng(1)
    values = np.round(rng.exponential(10, 90), 0)
    lines = np.concatenate([values, np.full(30, np.nan)])
    plain = rng.choice(lines, (20_000, len(lines)))
    distinct, counts = np.unique(values, return_counts=True)
    for share in (0.5, 0.9):
        got = I.drawn_percentiles(rng, len(lines), len(values), share, distinct, np.cumsum(counts))
        want = np.nanquantile(plain, share, axis=1)
        for q in (0.05, 0.25, 0.5, 0.75, 0.95):
            assert (want <= np.quantile(got, q)).mean() >= q - 0.03 and (want < np.quantile(got, q)).mean() <= q + 0.03
    got, want = I.drawn_rates(rng, 120, 90, 30), 100 * (np.nan_to_num(plain) > 12).sum(1) / (~np.isnan(plain)).sum(1)
    assert abs(got.std() - 100 * np.sqrt(1 / 3 * 2 / 3 / 90)) < 0.4 and len(want) == 20_000


def test_intervals_cover_the_true_change(spark):
    rng = np.random.default_rng(2)
    parts = []
    for pilot in range(150):
        for period, scale, rate in (("baseline", 10.0, 0.5), ("follow_up", 8.0, 0.4)):
            parts.append(pd.DataFrame({"pilot_id": str(pilot), "period": period, "mttr_hours": rng.exponential(scale, 200), "sla_breached": rng.random(200) < rate}))
    schema = "pilot_id string, period string, mttr_hours double, sla_breached boolean"
    cohort = spark.createDataFrame(pd.concat(parts), schema).withColumns({
        c: F.lit(None).cast("long" if c == "reopen_count" else "string" if c == "status" else "boolean") for c, _ in P.RATE_METRICS.values() if c != "sla_breached"})
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(None).cast("double").alias("max_worsening_pct"), F.lit(True).alias("required"))
                        for m in ("p90_mttr_hours", "sla_breach_rate", "reopen_rate")])
    compared = cohort.select("pilot_id").distinct().withColumns({"primary_metric": F.lit("median_mttr_hours"), "guardrails": metrics})
    aggregates = P.cohort_aggregates(cohort, compared)
    got = I.improvement_intervals(cohort, aggregates, P.metric_change(P.outcome_metrics(aggregates), compared)).toPandas()
    assert set(got.groupby("metric").size().items()) == {("median_mttr_hours", 150), ("p90_mttr_hours", 150), ("sla_breach_rate", 150)}
    assert ((got.low <= 20) & (20 <= got.high)).groupby(got.metric).mean().between(0.88, 0.99).all()
    few = cohort.filter("pilot_id = '1'").limit(30)
    aggregates = P.cohort_aggregates(few, compared)
    assert all(r.low is None for r in I.improvement_intervals(few, aggregates, P.metric_change(P.outcome_metrics(aggregates), compared)).collect())


def test_measured_changes_have_an_interval(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = pilots.improvement_intervals(spark, root).collect()
    assert len(got) == pilots.metric_change(spark, root).filter("status = 'measured'").count()
    assert all(r.low is None or r.low <= r.high for r in got)
