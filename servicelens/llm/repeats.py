"""Removal of passages that occur more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it starts anywhere else
too. Every such string owns an anchor: the place of its smallest short hash,
which depends on the string alone. Strings are compared where anchors meet:

1. Anchors with equal surroundings are repeated as a whole.
2. Of the others, each different surrounding is cut into chunks from its anchor
   on. A suffix array over the chunks' names brings equal runs together, and
   the strings around equal runs are compared over their full length.

Only strings that share an anchor reach the suffix arrays, so their size follows
the repeated part of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import free_name, stored
from servicelens.llm.suffix_array import suffix_array
from servicelens.llm.textscan import DENSE_CHUNK_BYTES, chunks, mix, span_hashes

LENGTH = 200
ANCHOR = 32  # bytes hashed at an anchor
CHUNK = 32
RUN = (LENGTH - CHUNK + 1) // CHUNK  # whole chunks in any string of LENGTH bytes
# Surroundings that go into one suffix array.
SORTED_TOGETHER = 20_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``LENGTH`` bytes within the texts.

    Per anchor: its place, and the first and the last start of the strings that own it.
    """
    strings, reach = len(data) - LENGTH + 1, LENGTH - ANCHOR + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 3
    places = np.arange(len(data) - ANCHOR + 1)
    bits = np.uint64(max(20, len(data).bit_length()))
    low = np.uint64((1 << int(bits)) - 1)
    # The smallest hash wins, and of equal ones the first.
    least = (span_hashes(data, places, places + ANCHOR) & ~low) | places.astype(np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    inside = np.ones(strings, bool)
    for border in offsets[1:-1].tolist():
        inside[max(0, border - LENGTH + 1):border] = False
    starts = np.flatnonzero(inside)
    owned = (least[starts] & low).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (owned[1:] != owned[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return owned[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]


def _until_new(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows that never part the rows of a key (sorted)."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        values = table[key].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut or held and held[-1][key][-1].as_py() != values[0]:
            held.append(table.slice(0, cut))
            if sum(map(len, held)) >= least:
                yield pa.concat_tables(held)
                held = []
        held.append(table.slice(cut))
    if held:
        yield pa.concat_tables(held)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor: hash, hash of the surroundings, text, first string, place and extent."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for row, _, data, offsets in chunks(batch["text"], DENSE_CHUNK_BYTES):
            places, first, last = anchors(data, offsets)
            rows = np.searchsorted(offsets, first, "right") - 1
            around = mix(span_hashes(data, first, last + LENGTH) ^ mix((places - first).astype(np.uint64)))
            packed = (first - offsets[rows]) << 16 | (places - first) << 8 | last - first
            yield pa.RecordBatch.from_arrays([
                pa.array(span_hashes(data, places, places + ANCHOR).view(np.int64)), pa.array(around.view(np.int64)),
                pa.array(nodes[rows + row]), pa.array(packed)], names=["anchor", "around", "node", "place"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors whose surroundings recur (``whole``), and one of each kind to compare further (``partly``)."""
    for table in _until_new(batches, "anchor", 200_000):
        anchor, around = table["anchor"].to_numpy(), table["around"].to_numpy()
        order = np.lexsort((around, anchor))
        anchor, around = anchor[order], around[order]
        new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
        new_kind = new_anchor | (np.diff(around, prepend=~around[:1]) != 0)
        kinds = np.cumsum(new_kind) - 1
        whole = np.bincount(kinds)[kinds] > 1
        groups = np.cumsum(new_anchor) - 1
        partly = new_kind & (np.bincount(groups, new_kind)[groups] > 1)
        keep = whole | partly
        yield pa.RecordBatch.from_arrays([
            pa.array(anchor[keep]), *(pa.array(table[c].to_numpy()[order][keep]) for c in ("node", "place")),
            pa.array(whole[keep]), pa.array(partly[keep])], names=["anchor", "node", "place", "whole", "partly"])


def repeated_starts(texts: list[bytes], leads: np.ndarray) -> list[np.ndarray]:
    """For surroundings with their anchor at ``leads``: starts of strings that two of them share."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data, begins = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths
    back = leads // CHUNK
    number = back + (lengths - leads) // CHUNK  # whole chunks, counted from the anchor both ways
    owner = np.repeat(np.arange(len(texts)), number)
    within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    start = (begins + leads - back * CHUNK)[owner] + within * CHUNK
    _, names = np.unique(span_hashes(data, start, start + CHUNK), return_inverse=True)
    # A mark below all names ends each surrounding.
    at = np.arange(len(names)) + owner
    symbols = np.zeros(len(names) + len(texts), np.int64)
    symbols[at] = names + 1
    order = suffix_array(symbols)

    padded = np.append(symbols, np.zeros(RUN, np.int64))
    runs = padded[order[:, None] + np.arange(RUN)]
    full = (runs > 0).all(1)
    same = (runs[1:] == runs[:-1]).all(1) & full[1:]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    item = np.full(len(symbols), -1)
    item[at] = np.arange(len(names))
    item = item[order[shared]]

    # Every string begins less than a chunk before the first whole chunk in it.
    starts = (start[item][:, None] - np.arange(CHUNK)).ravel()
    owners = np.repeat(owner[item], CHUNK)
    fits = (starts >= begins[owners]) & (starts + LENGTH <= begins[owners] + lengths[owners]) & (starts <= begins[owners] + leads[owners])
    starts, owners = starts[fits], owners[fits]
    _, inverse, counts = np.unique(span_hashes(data, starts, starts + LENGTH), return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    starts, owners = starts[again] - begins[owners[again]], owners[again]
    order = np.lexsort((starts, owners))
    return np.split(starts[order], np.searchsorted(owners[order], np.arange(1, len(texts))))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that surroundings with the same anchor share in part."""
    for table in _until_new(batches, "anchor", SORTED_TOGETHER):
        place = table["place"].to_numpy()
        starts = repeated_starts(table["text"].to_pylist(), place >> 8 & 255)
        rows, first, last = [], [], []
        for row, own in enumerate(starts):
            if len(own):
                cuts = np.flatnonzero(np.diff(own) > LENGTH) + 1
                rows += [row] * (len(cuts) + 1)
                first += own[np.append(0, cuts)].tolist()
                last += own[np.append(cuts, len(own)) - 1].tolist()
        at = np.array(rows, np.int64)
        begin = (place >> 16)[at] + np.array(first, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(table["node"].to_numpy()[at]), pa.array(begin), pa.array((place >> 16)[at] + np.array(last, np.int64) + LENGTH)],
                                         names=["node", "first", "last"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``node, spans``: sorted byte spans of each distinct text (by ``node``) that occur elsewhere."""
    found = texts.mapInArrow(_scan, "anchor long, around long, node long, place long")
    found = found.repartition("anchor").sortWithinPartitions("anchor")
    found = stored(found.mapInArrow(_match, "anchor long, node long, place long, whole boolean, partly boolean"), "shared-anchors")

    wanted = found.filter("partly").groupBy("node").agg(F.collect_list(F.struct("anchor", "place")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, text, own in zip(*(batch[c].to_pylist() for c in ("node", "text", "wanted"))):
                raw = text.encode()
                for w in own:
                    first = w["place"] >> 16
                    rows.append((w["anchor"], node, w["place"], raw[first:first + (w["place"] & 255) + LENGTH]))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             names=["anchor", "node", "place", "text"])

    around = texts.join(wanted, "node").select("node", "text", "wanted").mapInArrow(cut, "anchor long, node long, place long, text binary")
    partly = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "node long, first long, last long")
    place = F.col("place")
    first = F.shiftright(place, 16)
    whole = found.filter("whole").select("node", first.alias("first"), (first + place.bitwiseAND(255) + LENGTH).alias("last"))
    return whole.unionByName(partly).groupBy("node").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))


def _joined(spans) -> list[tuple[int, int]]:
    """Touching and overlapping spans as one."""
    out: list[tuple[int, int]] = []
    for span in spans if spans is not None else ():
        if out and span["first"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["last"]))
        else:
            out.append((span["first"], span["last"]))
    return out


def _rest(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    raw, done, parts = (text or "").encode(), 0, []
    for first, last in spans:
        parts.append(raw[done:first])
        done = last
    return b"".join([*parts, raw[done:]])


def with_spans(documents: DataFrame) -> tuple[DataFrame, str]:
    """Every row with its repeated byte spans, null if it has none, and the name of their column."""
    node, spans = free_name(documents, "node"), free_name(documents, "spans")
    texts = documents.filter("text is not null").select(F.xxhash64("text").alias("node"), "text")
    found = repeated_spans(texts).select(F.col("node").alias(node), F.col("spans").alias(spans))
    return documents.withColumn(node, F.xxhash64("text")).join(found, node, "left").select(*documents.columns, spans), spans


def removal_report(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every row; null texts are empty."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for value, own in zip(text, spans):
            joined = _joined(own)
            rest, removed = _rest(value, joined), sum(b - a for a, b in joined)
            rows.append((len(rest) + removed, removed, len(joined), hashlib.sha256(rest).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    marked, spans = with_spans(documents.select("doc_id", "text"))
    return marked.select("doc_id", report("text", spans).alias("r")).select("doc_id", "r.*")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents with repeated passages cut out; other columns stay as they are.

    Bytes of a character cut in half are dropped with it. Null texts stay null.
    """

    @F.pandas_udf("string")
    def rest(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _rest(t, _joined(s)).decode("utf-8", "ignore") for t, s in zip(text, spans)], dtype=object)

    marked, spans = with_spans(documents)
    return marked.withColumn("text", rest("text", spans)).select(documents.columns)
