"""How each arriving export changes its desk's open backlog.

Every ticket's snapshots, a few numbers each, are kept in RocksDB state, so a
micro-batch reads nothing but its own lines. It emits what each export changed;
these rows are written once per batch and never touched again. A desk's totals after an export
are the sums of its changes so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from servicelens.functions.vocab import CLOSED_STATUSES, normalize_status
from servicelens.operators.tickets import mapped_lines, raw
from servicelens.streaming.ingest import SOURCE_TABLE, _batch_path, _run

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SNAPSHOT = ("exported", "export_id", "line_no", "is_open")


def export_changes(tickets: DataFrame) -> DataFrame:
    """What each export that arrived last changes: tickets that are new, opened or closed.

    ``tickets`` has every snapshot of each ticket so far. Lines without a ticket id
    change nothing, but their export still has a row."""
    lines = tickets.select("desk_id", "ticket_id", "id_from", F.inline("snapshots"))
    ticket = ["desk_id", "ticket_id", "id_from"]
    latest = lines.groupBy(*ticket, "arrived", "export_id").agg(F.max(F.struct(*SNAPSHOT)).alias("snapshot"))
    earlier = Window.partitionBy(*ticket).orderBy("arrived", "export_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = latest.select("*", F.max("snapshot").over(earlier).alias("held"), F.max("arrived").over(Window.partitionBy(*ticket)).alias("last"))
    was_open = F.coalesce("held.is_open", F.lit(False))
    now_open = F.greatest("held", "snapshot")["is_open"]
    known = F.col("ticket_id").isNotNull()
    return steps.filter("arrived = last").groupBy("export_id", "desk_id").agg(
        F.count_if(known & F.col("held").isNull()).alias("tickets"), F.count_if(known & now_open & ~was_open).alias("opened"),
        F.count_if(known & was_open & ~now_open).alias("closed"))


def start_backlog_changes(lines: DataFrame, exports: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of raw lines whose exports arrive whole; lines of unknown exports are left out."""
    mapped = mapped_lines(lines, SOURCE_TABLE)
    is_open = F.coalesce(~normalize_status(F.col(raw("status"))).isin(CLOSED_STATUSES), F.lit(True))
    rows = mapped.select("export_id", "line_no", F.col(raw("ticket_id")).alias("ticket_id"), is_open.alias("is_open")).join(
        exports.select("export_id", "desk_id", F.unix_micros(F.col("exported_at").cast("timestamp")).alias("exported")), "export_id")
    # Lines without an id are told apart by export, and one stands for all of an export.
    known = F.col("ticket_id").isNotNull()
    rows = rows.withColumn("id_from", F.when(~known, F.col("export_id"))).withColumn("line_no", F.when(known, F.col("line_no"))) \
        .withColumn("is_open", known & F.col("is_open"))
    # Within a micro-batch the current time is one value, and the same when the batch is repeated.
    rows = rows.withColumn("arrived", F.current_timestamp())
    tickets = rows.groupBy("desk_id", "ticket_id", "id_from").agg(F.collect_set(F.struct(*SNAPSHOT, "arrived")).alias("snapshots"))

    def process(batch: DataFrame, batch_id: int) -> None:
        export_changes(batch).write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    spark = lines.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _run(tickets.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)
    finally:
        spark.conf.set(STATE_STORE, before)  # a started query keeps the settings it began with


def read_backlog_changes(spark: SparkSession, sink: str) -> DataFrame:
    """``export_id, desk_id, tickets, open, opened, closed`` after each export, in order of arrival."""
    so_far = Window.partitionBy("desk_id").orderBy("batch_id", "export_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spark.read.parquet(sink).select(
        "export_id", "desk_id", F.sum("tickets").over(so_far).alias("tickets"), F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open"), "opened", "closed")
