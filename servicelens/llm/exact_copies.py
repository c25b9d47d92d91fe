"""Texts that are equal but for white space.

Only a digest of each text travels. A few digests may belong to a large share of
all rows (boilerplate pages, empty texts), and would each land in one task of a
shuffle. Misra-Gries counters find these first: every task keeps a fixed number
of counters, so any digest above a known share of the rows is among them. Their
kept rows are worked out exactly and broadcast, and their copies are settled
where they are read. All other digests are shuffled as usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.files import free_name, stored

# Frequent digests that a task and the broadcast may hold.
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ").cast("binary"), 256))


def count_frequent(batches: Iterator[pa.RecordBatch], counters: int) -> pa.Table:
    """Misra-Gries counts ``digest, n`` of a stream of digests.

    At most ``counters`` rows are left. No count is too high, and none is too low
    by more than the rows read divided by ``counters + 1``.
    """
    held = pa.table({"digest": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
    for batch in batches:
        seen = pa.table({"digest": batch["digest"], "n": pa.array(np.ones(len(batch), np.int64))})
        held = pa.concat_tables([held, seen]).group_by("digest").aggregate([("n", "sum")]).rename_columns(["digest", "n"])
        if len(held) > counters:
            counts = held["n"].to_numpy()
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
            held = pa.table({"digest": held["digest"], "n": pa.array(counts)}).filter(pa.array(counts > 0))
    return held


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them all that more than ``2 / (counters + 1)`` of the rows have."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from count_frequent(batches, counters).to_batches()

    counted = digests.select("digest").mapInArrow(scan, "digest binary, n long")
    least = digests.count() / (counters + 1)
    return counted.groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") > least).select("digest")


def find_copies(documents: DataFrame, key: str = "doc_id", counters: int = COUNTERS) -> DataFrame:
    """``<key>, keep_id, group_size, kept, text_sha256`` for every row of ``documents``.

    Of equal texts the row with the smallest key stays; null keys come last, and
    of rows with the same key one stays. Null and empty texts equal each other.
    """
    rows = documents.select(F.col(key).alias("id"), text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("place"))
    rows = stored(rows.select("digest", F.struct(F.col("id").isNull().alias("none"), "id", "place").alias("rank")), "text-digests")
    frequent = F.broadcast(frequent_digests(rows, counters))
    group = F.min("rank").alias("first"), F.count(F.lit(1)).alias("group_size")
    winners = F.broadcast(stored(rows.join(frequent, "digest").groupBy("digest").agg(*group), "frequent-texts"))
    settled = rows.join(winners, "digest").select("digest", "rank", "first", "group_size")
    same = Window.partitionBy("digest")
    others = rows.join(winners, "digest", "left_anti").select("digest", "rank", F.min("rank").over(same).alias("first"), F.count(F.lit(1)).over(same).alias("group_size"))
    return settled.unionByName(others).select(
        F.col("rank.id").alias(key), F.col("first.id").alias("keep_id"), "group_size", (F.col("rank.place") == F.col("first.place")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row of each group of equal texts, the first in the table's order, with all its columns."""
    place = free_name(documents, "place")
    placed = stored(documents.withColumn(place, F.monotonically_increasing_id()), "placed-documents")
    copies = find_copies(placed, place, counters).filter("not kept").select(place)
    return placed.join(copies, place, "left_anti").select(documents.columns)
