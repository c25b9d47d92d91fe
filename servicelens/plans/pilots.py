"""Pilot comparison jobs over all charters at once.

Only the lines of compared exports are classified; charters are joined on
``export_id`` (two rows per charter, one per period), so every compared
charter is evaluated in the same grouped aggregates. Comparison results are
labelled as association, not causation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import current as C
from servicelens.operators import history as HI
from servicelens.operators import pilots as P
from servicelens.operators.intervals import improvement_intervals as find_intervals
from servicelens.plans.workspace import Workspace
from servicelens.session import materialize, scratch_path

# Wording attached to every decision: before/after is not a controlled trial.
EVIDENCE_NOTE = "association, not causation"


@dataclass
class Comparison:
    """Lazy frames of one comparison run."""

    ws: Workspace

    @cached_property
    def charters(self) -> DataFrame:
        return self.ws.tables.pilot_charters

    @cached_property
    def compared(self) -> DataFrame:
        return P.compared_charters(self.charters)

    @cached_property
    def lines(self) -> DataFrame:
        exports = P.cohort_periods(self.compared).select("export_id").distinct()
        return Workspace(self.ws.spark, self.ws.root, self.ws.pack_id, exports).classified

    @cached_property
    def cohort(self) -> DataFrame:
        return P.filter_cohort(self.lines, self.compared)

    @cached_property
    def aggregates(self) -> DataFrame:
        return P.cohort_aggregates(self.cohort, self.compared)

    @cached_property
    def metrics(self) -> DataFrame:
        return P.outcome_metrics(self.aggregates)

    @cached_property
    def changes(self) -> DataFrame:
        return P.metric_change(self.metrics, self.compared)

    @cached_property
    def overlap(self) -> DataFrame:
        return P.id_overlap(self.cohort, self.compared)

    @cached_property
    def mix(self) -> DataFrame:
        return P.priority_mix_distance(self.cohort, self.compared)

    @cached_property
    def comparability(self) -> DataFrame:
        return P.comparability(self.aggregates, self.compared, self.overlap, self.mix)

    @cached_property
    def guardrails(self) -> DataFrame:
        return P.guardrail_results(self.compared, self.changes, self.comparability)

    @cached_property
    def decisions(self) -> DataFrame:
        return P.decide(self.compared, self.comparability, self.changes, self.guardrails)


def _cmp(spark: SparkSession, root: str) -> Comparison:
    return Comparison(Workspace(spark, root))


def validate_charters(spark: SparkSession, root: str) -> DataFrame:
    """First reason each charter is invalid; invalid charters are set aside in a table."""
    quarantine_invalid_charters(spark, root, scratch_path(spark, "invalid-charters"))
    return P.validate_charters(Workspace(spark, root).tables.pilot_charters)


def quarantine_invalid_charters(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write invalid charters with their reason to ``path`` and return them."""
    ws = Workspace(spark, root)
    charters = ws.tables.pilot_charters
    bad = P.validate_charters(charters).filter(~F.col("valid")).select("pilot_id", "reason")
    out = charters.join(bad, "pilot_id")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def filter_cohort(spark: SparkSession, root: str) -> DataFrame:
    return _cmp(spark, root).cohort.select("pilot_id", "period", "export_id", "line_no")


def outcome_durations(spark: SparkSession, root: str) -> DataFrame:
    m = _cmp(spark, root).metrics
    return m.filter(F.col("metric").isin(P.DURATION_METRICS))


def outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    m = _cmp(spark, root).metrics
    return m.filter(F.col("metric").isin(list(P.RATE_METRICS)))


def metric_change(spark: SparkSession, root: str) -> DataFrame:
    return _cmp(spark, root).changes


def id_overlap(spark: SparkSession, root: str) -> DataFrame:
    return _cmp(spark, root).overlap


def priority_mix_distance(spark: SparkSession, root: str) -> DataFrame:
    return _cmp(spark, root).mix


def comparability(spark: SparkSession, root: str) -> DataFrame:
    return _cmp(spark, root).comparability.select(
        "pilot_id", "status", "blockers", "warnings", "priority_mix_distance", "mttr_coverage_delta")


def guardrail_results(spark: SparkSession, root: str) -> DataFrame:
    return _cmp(spark, root).guardrails


def compare_treatment_groups(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of treated and control tickets of each pilot, at the latest
    snapshot of every ticket; needs no charter."""
    ws = Workspace(spark, root)
    marked = ws.normalized.filter("source_table = 'ticket_rows' and pilot_id is not null and treatment_group is not null")
    payload = ["treatment_group", "status", "mttr_hours", *[column for column, _ in P.RATE_METRICS.values() if column != "status"]]
    return P.treatment_changes(C.latest_snapshots(C.snapshot_rows(marked, ws.tables.exports), payload, ("desk_id", "pilot_id", "ticket_id")))


def working_copy(spark: SparkSession, history: DataFrame) -> str:
    """Copy the history under the checkpoint folder; returns the copy's path."""
    path = scratch_path(spark, "history")
    history.select(*HI.HISTORY_SCHEMA.fieldNames()).write.parquet(path)
    return path


def record_comparisons(spark: SparkSession, root: str, history_path: str) -> DataFrame:
    """Compare every valid charter that has a follow-up export and append one
    scorecard each to the history at ``history_path``; returns the decisions."""
    cards = materialize(scorecards(_cmp(spark, root)))
    run_time = F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")
    HI.append_history(history_path, HI.new_history_rows(spark.read.parquet(history_path), cards, run_time))
    return cards.drop("scorecard_json")


def compare_pilots(spark: SparkSession, root: str) -> DataFrame:
    """Decision per valid charter with a follow-up export.

    Invalid charters are set aside with their reason, and the scorecards are
    appended to a working copy of the history."""
    quarantine_invalid_charters(spark, root, scratch_path(spark, "invalid-charters"))
    return record_comparisons(spark, root, working_copy(spark, Workspace(spark, root).tables.scorecard_history))


def scorecards(c: Comparison) -> DataFrame:
    """The decisions with one JSON scorecard each: aggregates only, no ticket ids
    or text."""
    charters = c.compared.select("pilot_id", "name", "intervention", "primary_metric", "min_improvement_pct")
    changes = c.changes.groupBy("pilot_id").agg(F.collect_list(F.struct(
        "metric", "before", "after", "status", "absolute", "improvement_pct")).alias("metrics"))
    guards = c.guardrails.groupBy("pilot_id").agg(F.collect_list(F.struct(
        "position", "metric", "required", "limit_pct", "status")).alias("guardrails"))
    comp = c.comparability.select("pilot_id", F.struct("status", "blockers", "warnings", "priority_mix_distance",
                                                       "mttr_coverage_delta").alias("_comparability"))
    j = c.decisions.join(charters, "pilot_id").join(comp, "pilot_id").join(changes, "pilot_id", "left") \
        .join(guards, "pilot_id", "left")
    doc = F.to_json(F.struct(
        F.lit("1.0").alias("schema_version"),
        F.struct(F.col("pilot_id"), F.col("name"), F.col("intervention")).alias("pilot"),
        F.struct(F.col("baseline_cohort_size").alias("cohort_size")).alias("baseline"),
        F.struct(F.col("follow_up_cohort_size").alias("cohort_size")).alias("follow_up"),
        F.col("_comparability").alias("comparability"),
        F.struct(F.col("primary_metric").alias("metric"), F.col("min_improvement_pct").alias("threshold_pct"),
                 F.col("primary_improvement_pct").alias("improvement_pct")).alias("primary"),
        F.coalesce(F.col("metrics"), F.array()).alias("metrics"),
        F.coalesce(F.col("guardrails"), F.array()).alias("guardrails"),
        F.struct(F.col("decision").alias("code"), F.lit(EVIDENCE_NOTE).alias("evidence")).alias("decision"),
    ))
    return j.select(*c.decisions.columns, doc.alias("scorecard_json"))


def improvement_intervals(spark: SparkSession, root: str) -> DataFrame:
    """A 95 percent interval for each measured change, so that chance isn't taken for improvement."""
    c = _cmp(spark, root)
    return find_intervals(c.cohort, c.aggregates, c.changes)
