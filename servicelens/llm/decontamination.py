"""Benchmark passages in training texts, found despite changed words.

Spaced seeds hash the words at fixed places of a short window and skip the
others, so a hit survives a substitution at a skipped place. Seeds of texts and
of benchmark items are joined, and each hit is verified: the two word sequences
are laid over each other and the best stretch that is long enough is measured.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import free_name, stored
from servicelens.llm.flag_sets import build_flags, may_hold
from servicelens.llm.textscan import chunks, find_words, mix

# Places of a window that count (1) or are skipped (0). The short one finds what
# the others miss: changes that are close together or at the end of a short item.
MASKS = ("1101011", "1110011", "1011101", "10111")
# Size of the filter that lets texts' seeds pass to the join, whatever the
# benchmark's size: 2**FILTER_BITS flags.
FILTER_BITS = 23
MISMATCH = 3
# Words of an item from which on some may be changed; shorter ones must occur word for word.
SHORTEST_CHANGED = 7


def _seeds(data: np.ndarray, offsets: np.ndarray, masks: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed hash, text and first word (counted in the text) of every masked window."""
    words = find_words(data, offsets, lower=True)
    rows, found = words.rows, []
    for mask in masks:
        count = max(0, len(rows) - len(mask) + 1)
        first = np.flatnonzero(rows[:count] == rows[len(mask) - 1:])
        total = np.full(len(first), int("1" + mask, 2), np.uint64)
        for place, used in enumerate(mask):
            if used == "1":
                total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[first + place])
        found.append((total, rows[first], first - words.bounds[rows[first]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def seed_table(texts: DataFrame, key: str, masks: Sequence[str], allowed: np.ndarray | None = None) -> DataFrame:
    """``seed, key, at`` for each masked window of ``text``, where the filter allows it."""
    sent = texts.sparkSession.sparkContext.broadcast(allowed) if allowed is not None else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch["text"]):
                seeds, rows, at = _seeds(data, offsets, masks)
                if sent is not None:
                    passing = may_hold(sent.value, seeds)
                    seeds, rows, at = seeds[passing], rows[passing], at[passing]
                yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), batch[key].take(pa.array(rows + first)), pa.array(at.astype(np.int32))],
                                                 names=["seed", key, "at"])

    return texts.select(key, "text").mapInArrow(scan, f"seed long, {key} long, at int")


def best_stretch(text: np.ndarray, item: np.ndarray, shift: int, min_equal: int) -> tuple[int, int, int]:
    """Best stretch with the item laid ``shift`` words into the text: first word in the text, length, equal words.

    Of all stretches with ``min_equal`` (1 or more) equal words, three or more
    to each changed one, it gains most; the length is 0 if there is none.
    """
    first, last = max(0, shift), min(len(text), shift + len(item))
    if last <= first:
        return first, 0, 0
    same = text[first:last] == item[first - shift:last - shift]
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH))])
    equal = np.concatenate([[0], np.cumsum(same)])
    # For each end, the latest start that leaves enough equal words.
    latest = np.searchsorted(equal, equal - min_equal, "right") - 1
    ends = np.flatnonzero(latest >= 0)
    if not len(ends):
        return first, 0, 0
    gains = sums[ends] - np.minimum.accumulate(sums)[latest[ends]]
    best = int(gains.argmax())
    if gains[best] < 0:
        return first, 0, 0
    end = int(ends[best])
    before = sums[:latest[end] + 1]
    start = int(np.flatnonzero(before == before.min())[-1])
    return first + start, end - start, int(same[start:end].sum())


def leaking_texts(documents: DataFrame, benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Benchmark items found in texts: hashes ``key`` and ``item`` of the two, and the best stretch.

    A stretch counts if it has ``min_words`` equal words, or all but one of the
    item's if that is less, and three or more equal words to each changed one.
    An item of fewer than ``SHORTEST_CHANGED`` words counts if all its words occur
    in a row. One row per distinct text and item; copies of a text are searched
    once. Null texts and texts without words match nothing.
    """
    spark = documents.sparkSession
    items = benchmark.filter("text is not null").select(F.xxhash64("text").alias("item"), "text").dropDuplicates(["item"])
    items = stored(items.withColumn("size", F.regexp_count("text", F.lit(r"[^ \t-\r]+"))), "benchmark")
    item_seeds = seed_table(items.filter(F.col("size") >= SHORTEST_CHANGED), "item", MASKS)
    # A short item is one seed: all its words.
    short = {"1" * r.size: r.size for r in items.filter(F.col("size").between(1, SHORTEST_CHANGED - 1)).select("size").distinct().collect()}
    for mask, size in short.items():
        item_seeds = item_seeds.unionByName(seed_table(items.filter(F.col("size") == size), "item", [mask]))
    item_seeds = stored(item_seeds.withColumnRenamed("at", "item_at").join(items.select("item", "size"), "item"), "benchmark-seeds")
    texts = documents.filter("text is not null").select("text", F.xxhash64("text").alias("key"))
    hits = seed_table(texts, "key", [*MASKS, *short], build_flags(item_seeds, "seed", FILTER_BITS)).join(item_seeds, "seed")
    # Where a short item occurs is all the same, so one place of it is enough.
    shift = F.col("at") - F.col("item_at")
    hits = hits.groupBy("key", "item", F.when(F.col("size") >= SHORTEST_CHANGED, shift).alias("_shift")).agg(F.max(shift).alias("shift"))
    hits = stored(hits.drop("_shift"), "seed-hits")

    @F.arrow_udf("first_word int, n_words int, n_equal int")
    def verify(text: pa.Array, item: pa.Array, shift: pa.Array) -> pa.Array:
        found = []
        words_of = lambda value: find_words(np.frombuffer(value.encode(), np.uint8), np.array([0, len(value.encode())]), lower=True).hashes
        known: dict[str, np.ndarray] = {}
        last, words = None, None
        for a, b, s in zip(text, item, shift.to_pylist()):
            a, b = a.as_py(), b.as_py()
            if a != last:
                last, words = a, words_of(a)
            if b not in known:
                known[b] = words_of(b)
            size = len(known[b])
            found.append(best_stretch(words, known[b], s, min(min_words, size - 1) if size >= SHORTEST_CHANGED else size))
        columns = np.array(found, np.int32).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["first_word", "n_words", "n_equal"])

    wanted = texts.join(hits.select("key").distinct(), "key", "left_semi")
    one = wanted.groupBy("key").agg(F.first("text").alias("text"))
    checked = one.join(hits, "key").join(items.withColumnRenamed("text", "item_text"), "item")
    checked = checked.select("key", "item", verify("text", "item_text", "shift").alias("v")).select("key", "item", "v.*")
    checked = checked.filter("n_words > 0")
    return stored(checked.groupBy("key", "item").agg(F.max(F.struct("n_equal", "n_words", "first_word")).alias("b")), "verified-leaks")


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, n_equal`` for every document and benchmark item it holds."""
    best = leaking_texts(documents, benchmark, min_words)
    ids = benchmark.filter("text is not null").select("item_id", F.xxhash64("text").alias("item"))
    return (documents.select("doc_id", F.xxhash64("text").alias("key")).join(best, "key").join(ids, "item")
            .select("doc_id", "item_id", "b.first_word", "b.n_words", "b.n_equal"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """The documents that hold no benchmark item; null texts stay."""
    key = free_name(documents, "key")
    found = leaking_texts(documents, benchmark, min_words).select(F.col("key").alias(key)).distinct()
    return documents.withColumn(key, F.xxhash64("text")).join(found, key, "left_anti").select(documents.columns)
