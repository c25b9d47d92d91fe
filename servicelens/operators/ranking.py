"""Distributed total-order numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.session import materialize

# Row ids hold the partition above this many bits and the row within it below.
_ROW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without pulling them into one task.

    Rows are range-partitioned, sorted and written once; the written rows give
    both each row's place in its partition and the sizes of the partitions
    before it. Working both out from the plan would sample the range borders
    twice, and rows could then change partitions in between.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    out = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    within = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return out.withColumn(name, (F.col("_offset") + within + 1).cast("long")).drop("_part", "_row", "_offset")


def running_sums(df: DataFrame, keys: list[str], order: list[Column], weights: dict[str, Column]) -> DataFrame:
    """Add each weight's running sum within ``keys``, in an order without ties.

    A window would pull all rows of a key into one task. Here rows are cut into
    ranges, each range is summed by itself, and the totals of a key's earlier
    ranges are added; a task holds one range at most.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    key = F.struct(*keys)
    weighed = df.withColumns({f"_w_{name}": w for name, w in weights.items()}).withColumn("_key", key)
    ranged = weighed.repartitionByRange(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), F.col("_key"), *order)
    placed = materialize(ranged.sortWithinPartitions(F.col("_key"), *order).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    totals = placed.groupBy("_key", "_part").agg(*[F.sum(f"_w_{name}").alias(f"_t_{name}") for name in weights])
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_key", "_part", *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_b_{name}") for name in weights])
    within = Window.partitionBy("_key", "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = placed.select("_key", "_part", *df.columns, *[F.sum(f"_w_{name}").over(within).alias(f"_s_{name}") for name in weights])
    return sums.join(totals, ["_key", "_part"]).select(*df.columns, *[(F.col(f"_s_{name}") + F.col(f"_b_{name}")).alias(name) for name in weights])
