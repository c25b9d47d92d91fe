"""Texts whose word shingles overlap by a Jaccard similarity or more.

Equal texts form one class, and only one of a class is compared. MinHash bands
link classes that may be similar into candidate groups. Within a group, blocks
of texts are compared with each other: MinHash values are read a few at a time,
a pair is dropped as soon as the posterior probability that it reaches the
threshold falls below a tolerance, and the pairs left are verified on their
shingle sets. A block reports link counts and a spanning forest, so output
stays linear in texts however many pairs are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.components import components
from servicelens.llm.files import free_name, stored
from servicelens.llm.flag_sets import build_flags, may_hold
from servicelens.llm.textscan import DENSE_CHUNK_BYTES, chunks, find_words, mix, windows

SHINGLE = 5
BANDS, ROWS = 30, 5
STEP = 25  # MinHash values read at a time
TOLERANCE = 1e-6
# Texts, and shingles of all of them, per block: two blocks are compared at once.
BLOCK, BLOCK_SHINGLES = 400, 400_000
# Flags of the set that tells which rows to shingle again (16 MB).
FILTER_BITS = 27
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 5-word shingles of each text, end to end, and their bounds.

    A text of one to four words is a single shingle.
    """
    words = find_words(data, offsets)
    hashes, first = windows(words, SHINGLE)
    rows = words.rows[first]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        whole = []
        for row in short:
            total = np.zeros(1, np.uint64)
            for value in words.hashes[words.bounds[row]:words.bounds[row + 1]]:
                total = mix(total * np.uint64(31) + value)
            whole.append(total)
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, *whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(len(offsets)))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty set, one row per set."""
    filled = bounds[:-1][np.diff(bounds) > 0]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(filled), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        value = (short ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint32(1))
        out[:, k] = np.minimum.reduceat(value ^ (value >> np.uint32(15)), filled) if len(filled) else 0
    return out


def needed_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Least equal values among the first n that keep a pair, for each n read.

    With a uniform prior, the similarity after m of n equal values follows a
    beta distribution; its tail above the threshold is a binomial sum.
    """
    out = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        tail = np.cumsum([comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(n + 1)])
        out[n] = int(np.flatnonzero(tail >= tolerance)[0])
    return out


def similar_pairs(left: dict, right: dict, threshold: float, needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of the two blocks with a similarity of ``threshold`` or more."""
    found = [np.zeros((2, 0), np.int64)]
    _, codes = np.unique(np.concatenate([*left["sets"], *right["sets"]]), return_inverse=True)
    cuts = np.cumsum([len(s) for s in (*left["sets"], *right["sets"])])[:-1]
    sets = np.split(codes, cuts)
    ours, theirs = sets[:len(left["sets"])], sets[len(left["sets"]):]
    sizes, mark = np.array([len(s) for s in theirs]), np.zeros(len(codes) + 1, bool)
    for i, own in enumerate(ours):
        others = np.arange(i + 1 if left is right else 0, len(theirs))
        equal = np.zeros(len(others), np.int64)
        for n, least in needed.items():
            equal += (right["signs"][others, n - STEP:n] == left["signs"][i, n - STEP:n]).sum(1)
            passing = equal >= least
            others, equal = others[passing], equal[passing]
            if not len(others):
                break
        if len(others):
            mark[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
            common = np.add.reduceat(mark[np.concatenate([theirs[j] for j in others])].astype(np.int64), starts)
            mark[own] = False
            others = others[common >= threshold * (len(own) + sizes[others] - common) - 1e-9]
            found.append(np.stack([np.full(len(others), i), others]))
    return tuple(np.concatenate(found, 1))


def _compare(nodes: np.ndarray, sides: np.ndarray, same_block: bool, raw_sets: list[bytes], threshold: float, needed: dict[int, int]) -> np.ndarray:
    """Rows (text, links, linked text of lower rank) of one pair of blocks."""
    def block(side: int) -> dict:
        own = np.flatnonzero(sides == side)
        sets = [np.frombuffer(raw_sets[k], np.uint64) for k in own]
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
        return {"at": own, "sets": sets, "signs": signatures(np.concatenate(sets), bounds)}

    if not same_block and len(np.unique(sides)) < 2:
        return np.zeros((3, 0), np.int64)  # the other block has no texts
    left = block(0)
    right = left if same_block else block(1)
    a, b = similar_pairs(left, right, threshold, needed)
    a, b = left["at"][a], right["at"][b]
    links = np.bincount(a, minlength=len(nodes)) + np.bincount(b, minlength=len(nodes))
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = links > 0
    return np.stack([nodes[linked], links[linked], nodes[root[linked]]])


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of a sorted column, across batch borders."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        values = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[-1][key][-1].as_py() != values[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, text_id, n_links`` for every row of ``documents``.

    ``text_id`` is the smallest id with the same text, ``class_id`` the smallest
    id among texts linked directly or through others, ``n_links`` the number of
    different texts at ``threshold`` or more. Null and empty texts equal each
    other and link to nothing else; null ids rank last.
    """
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch["text"], DENSE_CHUNK_BYTES):
                hashes, bounds = shingles(data, offsets)
                signs = signatures(hashes, bounds)
                filled = np.flatnonzero(np.diff(bounds) > 0)
                keys = np.zeros((len(filled), BANDS), np.uint64)
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(31) + signs[:, k::ROWS])
                bands: list = [None] * (last - first)
                for row, values in zip(filled.tolist(), keys.view(np.int64)):
                    bands[row] = values
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), batch["node"].slice(first, last - first),
                                                  pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "node", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = keyed.select("doc_id", "node", "text").mapInArrow(scan, f"doc_id {kind}, node long, bands array<long>")
    texts = stored(scanned.groupBy("node").agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands")), "distinct-texts")

    banded = texts.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    groups = stored(components(banded.join(buckets, ["band", "value"]).select(F.col("node").alias("a"), F.col("low").alias("b"))), "candidate-groups")

    # Only the first row of each text that has a candidate is shingled again.
    first_rows = texts.join(groups.select("node"), "node", "left_semi").select(F.xxhash64("text_id").alias("row"))
    wanted = documents.sparkSession.sparkContext.broadcast(build_flags(first_rows, "row", FILTER_BITS))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch["row"].to_numpy().view(np.uint64))))
            for first, last, data, offsets in chunks(batch["text"], DENSE_CHUNK_BYTES):
                hashes, bounds = shingles(data, offsets)
                raw = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch["node"].slice(first, last - first), pa.array(raw, pa.binary())], names=["node", "shingles"])

    chosen = keyed.select(F.xxhash64("doc_id").alias("row"), "node", "text").mapInArrow(sets, "node long, shingles binary")
    chosen = stored(chosen.join(groups.select("node"), "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")
    sized = groups.join(chosen.select("node", (F.octet_length("shingles") / 8).alias("size")), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A text goes to every pair of blocks that its own block is part of.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(chosen, "node").withColumn("other", other).select(
        "node", "shingles", F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"), (F.col("own") == F.col("other")).alias("same_block"),
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("pair"))
    needed = needed_matches(threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "pair"):
            nodes, sides = group["node"].to_numpy(), group["side"].to_numpy()
            rows = _compare(nodes, sides, group["same_block"][0].as_py(), group["shingles"].to_pylist(), threshold, needed)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows.astype(np.int64)], names=["node", "links", "low"])

    compared = stored(dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "node long, links long, low long"), "links")
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = components(compared.select(F.col("node").alias("a"), F.col("low").alias("b")))
    classes = linked.join(texts, "node").groupBy("component").agg(F.min("text_id").alias("class_id"))
    by_text = texts.select("node", "text_id").join(linked, "node", "left").join(classes, "component", "left").join(links, "node", "left")
    by_text = by_text.select("node", "text_id", F.coalesce("class_id", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return keyed.select("doc_id", "node").join(by_text, "node").select("doc_id", "class_id", "text_id", "n_links")


def keep_one(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class of near duplicates: the first in the table's order.

    Rows are told apart by their place, so repeated and null ids do no harm. The
    places are stored with the rows: Spark numbers a table anew at each read, and
    differently once it has gained or lost an executor.
    """
    place = free_name(documents, "place")
    placed = stored(documents.withColumn(place, F.monotonically_increasing_id()), "placed-documents")
    found = near_duplicates(placed.select(F.col(place).alias("doc_id"), "text"), threshold)
    return placed.join(found.filter("doc_id = class_id").select(F.col("doc_id").alias(place)), place, "left_semi").select(documents.columns)
