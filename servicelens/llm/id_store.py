"""Token ids on disk, with compact document boundaries.

A shard holds the ids of many documents end to end. The documents' end
positions form a rising sequence, stored in Elias-Fano form: the low bits of
each position side by side, the high bits as gaps in a bit string. With one
running count per block of that bit string, the n-th position is found without
reading the others, in about two bits a document plus the low bits.

File layout, little-endian: magic, a header of seven 64-bit numbers, then the
sections ``doc ids``, ``null flags``, ``low bits``, ``high bits``,
``block counts`` and ``token ids``, each at the size the header implies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import new_file, open_folder, resolve
from servicelens.llm.textscan import chunks
from servicelens.llm.units import encoder

MAGIC = b"IDSHARD1"
BLOCK_BITS = 512
# Tokens after which a task starts a new shard: bounds its memory.
SHARD_TOKENS = 8_000_000


class Boundaries:
    """Rising positions in Elias-Fano form."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, blocks: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.blocks = count, low_bits, low, high, blocks

    @staticmethod
    def sizes(count: int, last: int) -> tuple[int, int, int]:
        """Low bits per position, and bytes of the low and the high section."""
        low_bits = max(0, (last // max(count, 1)).bit_length() - 1)
        high = count + (last >> low_bits) + 1
        return low_bits, -(-count * low_bits // 8), -(-high // BLOCK_BITS) * BLOCK_BITS // 8

    @classmethod
    def encode(cls, positions: np.ndarray) -> Boundaries:
        positions = positions.astype(np.int64)
        last = int(positions[-1]) if len(positions) else 0
        low_bits, _, high_bytes = cls.sizes(len(positions), last)
        low = (positions[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(high_bytes * 8, np.uint8)
        high[(positions >> low_bits) + np.arange(len(positions))] = 1
        blocks = np.cumsum(high.reshape(-1, BLOCK_BITS).sum(1), dtype=np.uint32)
        return cls(len(positions), low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), blocks)

    def select(self, n: int) -> int:
        """The n-th position, from one block of the high bits."""
        block = int(np.searchsorted(self.blocks, n, "right"))
        before = int(self.blocks[block - 1]) if block else 0
        width = BLOCK_BITS // 8
        ones = np.flatnonzero(np.unpackbits(self.high[block * width:(block + 1) * width], bitorder="little"))
        high = block * BLOCK_BITS + int(ones[n - before]) - n
        first, last = n * self.low_bits, (n + 1) * self.low_bits
        low = int.from_bytes(self.low[first // 8:-(-last // 8)].tobytes(), "little") >> first % 8
        return high << self.low_bits | low & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        """Every position, in order."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (high << self.low_bits) + low


def write_shard(file, doc_ids: np.ndarray, nulls: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> None:
    """Write documents to an open file; ids take two bytes each where they fit."""
    bounds = Boundaries.encode(ends)
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    header = [len(doc_ids), len(ids), width, bounds.low_bits, len(bounds.low), len(bounds.high), len(bounds.blocks)]
    file.write(MAGIC + np.array(header, "<u8").tobytes())
    for part in (doc_ids.astype("<i8"), np.packbits(nulls), bounds.low, bounds.high, bounds.blocks.astype("<u4"), ids.astype(f"<u{width}")):
        file.write(part.tobytes())


def read_shard(file) -> tuple[np.ndarray, np.ndarray, Boundaries, np.ndarray]:
    """Document ids, null flags, boundaries and token ids of an open shard file."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token id shard")
    docs, tokens, width, low_bits, low, high, blocks = np.frombuffer(file.read(56), "<u8").astype(int).tolist()
    part = lambda kind, count: np.frombuffer(file.read(np.dtype(kind).itemsize * count), kind)
    doc_ids = part("<i8", docs)
    nulls = np.unpackbits(part("u1", -(-docs // 8)), count=docs).astype(bool)
    bounds = Boundaries(docs, low_bits, part("u1", low), part("u1", high), part("<u4", blocks))
    return doc_ids, nulls, bounds, part(f"<u{width}", tokens)


def write_ids(documents: DataFrame, tokenizer_file: str, end_id: int = 0, folder: str | None = None) -> list[dict]:
    """Tokenize documents into shards in ascending ``doc_id`` order.

    Every document ends with ``end_id``; null texts are empty, null ids come
    first, repeated ids stay side by side. Returns the manifest: one entry per
    shard, in order, with its path, first position, documents and tokens.
    """
    folder = folder or open_folder(documents.sparkSession, "token-ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        shard = 0

        def flush() -> pa.RecordBatch:
            doc_ids, nulls, lengths, ids = (np.concatenate(x) for x in zip(*held))
            path = new_file(folder, ".ids")
            system, local = resolve(path)
            with system.open_output_stream(local) as file:
                write_shard(file, doc_ids, nulls, np.cumsum(lengths), ids)
            held.clear()
            return pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "shard": shard, "path": path,
                                                "documents": len(doc_ids), "tokens": len(ids)}])

        for batch in batches:
            for first, last, data, offsets in chunks(batch["text"]):
                ids, bounds = encoder(tokenizer_file).expand(data, offsets)
                own = batch["doc_id"].slice(first, last - first)
                held.append((own.fill_null(0).to_numpy(), own.is_null().to_numpy(zero_copy_only=False),
                             np.diff(bounds) + 1, np.insert(ids, bounds[1:], end_id)))
                if sum(len(x[3]) for x in held) >= SHARD_TOKENS:
                    yield flush()
                    shard += 1
        if held:
            yield flush()

    ordered = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(write, "task long, shard long, path string, documents long, tokens long").collect()
    manifest, start = [], 0
    for row in sorted(shards, key=lambda r: (r.task, r.shard)):
        manifest.append({"path": row.path, "start": start, "documents": row.documents, "tokens": row.tokens})
        start += row.tokens
    return manifest


def read_ids(spark, manifest: list[dict], keep_ids: bool = True) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32`` and its ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                system, path = resolve(shard["path"])
                with system.open_input_stream(path) as file:
                    doc_ids, nulls, bounds, ids = read_shard(file)
                ends = bounds.all()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                columns = [pa.array(doc_ids, pa.int64(), mask=nulls), pa.array(starts + shard["start"]),
                           pa.array(ends - starts), pa.array(crcs, pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    shards = spark.createDataFrame([(x["path"], x["start"]) for x in manifest], "path string, start long")
    return shards.repartition(max(1, len(manifest))).mapInArrow(read, schema)
