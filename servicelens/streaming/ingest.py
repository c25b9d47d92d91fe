"""Structured Streaming jobs over standard-layout export lines.

The source is a folder of Parquet files of raw export lines; each file holds
whole exports, so whole-export choices (timestamp format, duration source)
are made inside one micro-batch. Every sink is written with ``foreachBatch``
into ``<sink>/batch_id=<n>`` with overwrite: a batch replayed after a restart
rewrites the same folder, so no line is lost or written twice. Progress and
aggregation state live in the checkpoint folder.

* ``start_ticket_ingest``: normalize and classify each micro-batch and append
  the canonical rows.
* ``start_theme_counts``: running line counts per desk and theme, kept in
  streaming aggregation state; each batch emits the updated counts.
* ``start_open_backlog``: the latest snapshot per desk and ticket, kept in
  state as a ``max`` over (exported_at, export_id, line_no); each batch emits
  the changed tickets. Older snapshots arriving late never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from servicelens.functions.vocab import CLOSED_STATUSES, normalize_status
from servicelens.operators.current import ORDER_FIELDS
from servicelens.operators.themes import RulePack, classify
from servicelens.operators.tickets import TEXT_PARTS, classification_text_expr, mapped_lines, normalize_lines, raw, with_profile

SOURCE_TABLE = "ticket_rows"
INGEST_COLUMNS = ["desk_id", "export_id", "line_no", "ticket_id", "created", "resolved", "mttr_hours", "status",
                  "priority", "theme", "theme_score"]


def read_line_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                     files_per_batch: int = 1) -> DataFrame:
    """Raw export lines as a stream, ``files_per_batch`` source files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _batch_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_ticket_ingest(lines: DataFrame, exports: DataFrame, pack: RulePack, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Normalize and classify each micro-batch of lines into ``sink``."""
    desks = exports.select("export_id", "desk_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        mapped = mapped_lines(batch, SOURCE_TABLE)
        rows = classify(normalize_lines(with_profile(mapped), collapse=False), pack)
        out = rows.join(desks, "export_id", "left").select(*INGEST_COLUMNS)
        out.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return _run(lines.writeStream.foreachBatch(process), checkpoint, available_now)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*INGEST_COLUMNS)


def start_theme_counts(lines: DataFrame, exports: DataFrame, pack: RulePack, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running line counts per desk and theme in checkpointed state."""
    mapped = mapped_lines(lines, SOURCE_TABLE)
    text = classification_text_expr([F.col(raw(p)) for p in TEXT_PARTS], collapse=False).alias("text")
    themed = classify(mapped.select("export_id", text), pack)
    counts = themed.join(exports.select("export_id", "desk_id"), "export_id") \
        .groupBy("desk_id", "theme").agg(F.count(F.lit(1)).alias("lines"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return _run(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def read_theme_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Latest emitted count per desk and theme."""
    return spark.read.parquet(sink).groupBy("desk_id", "theme").agg(
        F.max_by("lines", "batch_id").alias("lines"))


def start_open_backlog(lines: DataFrame, exports: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Latest snapshot per desk and ticket in checkpointed state."""
    mapped = mapped_lines(lines, SOURCE_TABLE)
    rows = mapped.select("export_id", "line_no", F.col(raw("ticket_id")).alias("ticket_id"),
                         normalize_status(F.col(raw("status"))).alias("status"))
    rows = rows.filter(F.col("ticket_id").isNotNull()).join(
        exports.select("export_id", "desk_id", "exported_at"), "export_id")
    is_open = F.coalesce(~F.col("status").isin(CLOSED_STATUSES), F.lit(True)).alias("is_open")
    latest = rows.groupBy("desk_id", "ticket_id").agg(
        F.max(F.struct(*[F.col(c) for c in ORDER_FIELDS], is_open)).alias("snapshot"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return _run(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def read_open_backlog(spark: SparkSession, sink: str) -> DataFrame:
    """Tickets and open tickets per desk from the latest snapshots emitted."""
    latest = spark.read.parquet(sink).groupBy("desk_id", "ticket_id").agg(F.max("snapshot").alias("s"))
    return latest.groupBy("desk_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("s.is_open")).alias("open"))
