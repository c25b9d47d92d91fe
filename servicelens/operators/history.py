"""Scorecard history: an append-only table of comparison runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.operators.ranking import global_position

HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pilot_id", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("decision", T.StringType()),
    T.StructField("scorecard_json", T.StringType()),
])


def history_query(history: DataFrame) -> DataFrame:
    """Runs newest first; ties in time go to the newer run id."""
    order = [F.col("recorded_at").desc(), F.col("run_id").desc()]
    numbered = global_position(history.select("run_id", "pilot_id", "recorded_at", "decision"), order)
    return numbered.select("position", "run_id", "pilot_id", "recorded_at", "decision")


def _json_field(doc: Column, path: str) -> Column:
    return F.get_json_object(doc, path)


def history_scorecards(history: DataFrame) -> DataFrame:
    """Stored scorecards with their main members unpacked; a missing member,
    JSON null or unparseable document gives null."""
    doc = F.col("scorecard_json")
    return history.select(
        "run_id", "pilot_id", "recorded_at", "decision",
        _json_field(doc, "$.schema_version").alias("schema_version"),
        _json_field(doc, "$.baseline.cohort_size").try_cast("bigint").alias("baseline_cohort_size"),
        _json_field(doc, "$.follow_up.cohort_size").try_cast("bigint").alias("follow_up_cohort_size"),
        _json_field(doc, "$.comparability.status").alias("comparability_status"))


def history_latest_decision(history: DataFrame, charters: DataFrame) -> DataFrame:
    """Latest run per pilot (greatest time, then run id), run count and whether
    the pilot still has a charter."""
    agg = history.groupBy("pilot_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct("recorded_at", "run_id", "decision")).alias("_l"))
    known = charters.select("pilot_id").distinct().withColumn("_exists", F.lit(True))
    return agg.join(known, "pilot_id", "left").select(
        "pilot_id", "runs", F.col("_l.run_id").alias("latest_run_id"), F.col("_l.decision").alias("latest_decision"),
        F.col("_l.recorded_at").alias("latest_recorded_at"),
        F.coalesce(F.col("_exists"), F.lit(False)).alias("charter_exists"))


def new_history_rows(history: DataFrame, scorecards: DataFrame, recorded_at: Column) -> DataFrame:
    """History rows for new scorecards: run ids above every stored one."""
    base = history.agg(F.max("run_id")).first()[0] or 0
    rows = global_position(scorecards, [F.col("pilot_id").asc()], "_i")
    return rows.select(
        (F.lit(base) + F.col("_i")).cast("long").alias("run_id"), "pilot_id",
        recorded_at.alias("recorded_at"), "decision", "scorecard_json")


def append_history(path: str, rows: DataFrame) -> None:
    """Append rows to the history at ``path``; earlier rows are never touched."""
    rows.select(*HISTORY_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def purge_history(spark: SparkSession, path: str) -> DataFrame:
    """Remove every stored scorecard, keeping the table and its schema."""
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    empty.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Latest stored decision per pilot, written as plain SQL over the history and
# charter tables (a check of history_latest_decision).
LATEST_DECISION_SQL = """
SELECT h.pilot_id,
       count(*) AS runs,
       arg_max(h.run_id, struct_pack(t := h.recorded_at, r := h.run_id)) AS latest_run_id,
       arg_max(h.decision, struct_pack(t := h.recorded_at, r := h.run_id)) AS latest_decision,
       max(h.recorded_at) AS latest_recorded_at,
       bool_or(c.pilot_id IS NOT NULL) AS charter_exists
FROM scorecard_history h
LEFT JOIN (SELECT DISTINCT pilot_id FROM pilot_charters) c ON c.pilot_id = h.pilot_id
GROUP BY h.pilot_id
"""
