"""Readers for the service-desk tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, by name; each is ``<root>/<name>.parquet``.
TABLES = [
    "desks", "exports", "ticket_rows", "tracker_issues", "pilot_charters",
    "theme_rules", "solution_catalog", "scorecard_history",
]

# The two export layouts and the raw table holding each one's lines.
LAYOUT_TABLES = {"standard": "ticket_rows", "tracker": "tracker_issues"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than there are cores.

    Large inputs split into many partitions on their own and pass through
    unchanged; a small file read as one split would otherwise run all of the
    per-line text work on one core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """Lazy accessor for the tables under ``root``: ``Tables(spark, root).ticket_rows``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def layouts(self) -> dict[str, DataFrame]:
        """Raw line tables keyed by source table name."""
        return {t: spread(read_table(self.spark, self.root, t)) for t in LAYOUT_TABLES.values()}
