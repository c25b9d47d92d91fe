"""Scorecard history jobs.

The history is an append-only Parquet table: appends add files, reads filter
and order, and a purge overwrites it with an empty table of the same schema.
Jobs that change the history work on a copy under the session's checkpoint
folder, so the source table is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators import history as HI
from servicelens.plans.pilots import record_comparisons, working_copy
from servicelens.plans.workspace import Workspace


def history_query(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs newest first."""
    return HI.history_query(Workspace(spark, root).tables.scorecard_history)


def history_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Stored scorecards with their main fields; filter on pilot_id for one pilot."""
    return HI.history_scorecards(Workspace(spark, root).tables.scorecard_history)


def history_latest_decision(spark: SparkSession, root: str) -> DataFrame:
    t = Workspace(spark, root).tables
    return HI.history_latest_decision(t.scorecard_history, t.pilot_charters)


def history_append(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with this run's scorecards appended (on a working copy)."""
    path = working_copy(spark, Workspace(spark, root).tables.scorecard_history)
    record_comparisons(spark, root, path)
    return spark.read.parquet(path)


def history_purge(spark: SparkSession, root: str) -> DataFrame:
    """The history after removing every scorecard (on a working copy)."""
    history = Workspace(spark, root).tables.scorecard_history
    return HI.purge_history(spark, working_copy(spark, history))
