"""Packing tokenized documents into training sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
are dealt into groups by hash, and each group is packed by the sum-of-squares
rule: a piece goes where the squared counts of open sequences per remaining
gap become smallest, which keeps gaps of every size on hand for later pieces.
A new sequence is opened only when no open one has room.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import stored
from servicelens.llm.textscan import chunks
from servicelens.llm.units import encoder

# Pieces packed together by one task: bounds its memory and time.
GROUP_PIECES = 50_000
PIECE = "doc_id {}, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``capacity``: place in the document, length, checksum.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    """
    kind = documents.schema["doc_id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch["text"]):
                ids, bounds = encoder(tokenizer_file).expand(data, offsets)
                rows: list[tuple[int, int, int, int, int]] = []
                for row in range(last - first):
                    own = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(first + row, k, start, min(capacity, len(own) - start), zlib.crc32(own[start:start + capacity]))
                             for k, start in enumerate(range(0, len(own), capacity))]
                at, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE.format(kind.simpleString()))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, taken in the given order."""
    open_count = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Growth of the sum of squares when a sequence of gap g >= size takes the piece.
        growth = 2 * (open_count[:capacity + 1 - size] - open_count[size:] + 1)
        growth[0] = 1 - 2 * open_count[size]  # a full sequence is no longer open
        growth[open_count[size:] == 0] = 4 * len(lengths)
        gap = int(growth.argmin()) + size
        if open_count[gap]:
            chosen = open_bins[gap].pop()
            open_count[gap] -= 1
        else:
            chosen, gap, made = made, capacity, made + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > size:
            open_bins[gap - size].append(chosen)
            open_count[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences have no gaps between pieces. Pieces with equal ids are packed
    each by itself; an empty input gives an empty result.
    """
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    own = pieces.columns

    def fill(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.select(own).sort_by([("length", "descending"), *((c, "descending") for c in own if c != "length")])
        bins, offsets = place(group["length"].to_numpy(), capacity)
        return group.append_column("sequence_id", pa.array((key[0].as_py() << 40) + bins)).append_column("offset", pa.array(offsets))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*own), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(fill, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pack every document's tokens; one row per piece with its sequence and offset."""
    return pack(stored(token_pieces(documents, tokenizer_file, capacity), "token-pieces"), capacity)
