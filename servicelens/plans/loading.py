"""Loading jobs: the canonical classified ticket table and incremental loads.

The canonical table is Parquet partitioned by ``desk_id`` and ``export_id``.
Writes use dynamic partition overwrite, so loading an export replaces exactly
that export's partition: a retried load never leaves a partial or doubled
export behind, and other exports are untouched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.plans.workspace import Workspace
from servicelens.session import scratch_path
from servicelens.sources.tables import LAYOUT_TABLES

CANONICAL_COLUMNS = [
    "desk_id", "export_id", "line_no", "source_table", "ticket_id", "id_synthetic", "created", "resolved",
    "mttr_hours", "status", "priority", "type", "category", "assignment_group", "application", "department",
    "theme", "theme_score",
]
PARTITION_COLUMNS = ["desk_id", "export_id"]
LINE_COLUMNS = [c for c in CANONICAL_COLUMNS if c not in ("desk_id", "export_id", "theme", "theme_score")]
LOG_COLUMNS = ["export_id", "source_table", "rows_loaded"]


def canonical_lines(ws: Workspace) -> DataFrame:
    """Classified lines with desk_id; no description or classification text."""
    return ws.with_desk(ws.classified).select(*CANONICAL_COLUMNS)


def write_canonical(df: DataFrame, path: str) -> None:
    """Overwrite only the (desk, export) partitions present in ``df``.

    Lines are gathered by export first, so an export is written as few files;
    very large exports are split."""
    (df.hint("rebalance", F.col("export_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def read_canonical(spark: SparkSession, path: str) -> DataFrame:
    """The table's columns; ids come back as they were written, not as partition
    names suggest."""
    table = spark.read.parquet(path)
    return table.withColumns({c: F.col(c).cast("long") for c in PARTITION_COLUMNS}).select(*CANONICAL_COLUMNS)


def load_canonical(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Map, normalize and classify every line of both layouts into ``path``."""
    write_canonical(canonical_lines(Workspace(spark, root, columns=LINE_COLUMNS)), path)
    return read_canonical(spark, path)


def load_canonical_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The canonical classified ticket table, written under the checkpoint folder."""
    return load_canonical(spark, root, scratch_path(spark, "canonical"))


def load_next_exports(spark: SparkSession, root: str, table_path: str, log_path: str,
                      max_exports: int | None = None) -> int:
    """Load up to ``max_exports`` not-yet-loaded exports, lowest export_id first.

    Whole exports are loaded (their timestamp formats and duration source are
    chosen from all of their lines). The export's partition is written first
    and its log row appended after, so an interrupted run is simply repeated:
    exports without a log row are loaded again and their partition replaced.
    Returns the number of exports loaded.
    """
    exports = Workspace(spark, root).tables.exports.select("export_id", "layout")
    done = _read_log(spark, log_path)
    pending = exports.join(done.select("export_id"), "export_id", "left_anti").orderBy("export_id")
    if max_exports is not None:
        pending = pending.limit(max_exports)
    batch = [r["export_id"] for r in pending.select("export_id").collect()]
    if not batch:
        return 0
    chosen = spark.createDataFrame([(e,) for e in batch], "export_id bigint")
    write_canonical(canonical_lines(Workspace(spark, root, exports=chosen, columns=LINE_COLUMNS)), table_path)
    written = read_canonical(spark, table_path).join(chosen, "export_id", "left_semi")
    counts = written.groupBy("export_id", "source_table").agg(F.count(F.lit(1)).alias("rows_loaded"))
    layout_table = F.create_map(*[F.lit(x) for kv in LAYOUT_TABLES.items() for x in kv])
    log_rows = chosen.join(exports, "export_id").join(counts, "export_id", "left").select(
        "export_id", F.coalesce(F.col("source_table"), layout_table[F.col("layout")]).alias("source_table"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"))
    log_rows.write.mode("append").parquet(log_path)
    return len(batch)


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.parquet(log_path).select(*LOG_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "export_id bigint, source_table string, rows_loaded bigint")


def incremental_load(spark: SparkSession, root: str, table_path: str, log_path: str,
                     exports_per_run: int) -> DataFrame:
    """Run loads of ``exports_per_run`` exports until none is pending; returns the log."""
    while load_next_exports(spark, root, table_path, log_path, exports_per_run):
        pass
    return _read_log(spark, log_path)


def incremental_export_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every export in several runs into a fresh table; one log row per export."""
    n = Workspace(spark, root).tables.exports.count()
    per_run = max(1, -(-n // 3))
    return incremental_load(spark, root, scratch_path(spark, "canonical"), scratch_path(spark, "load-log"), per_run)
