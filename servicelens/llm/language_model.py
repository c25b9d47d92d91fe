"""A Kneser-Ney language model over the words of a corpus.

Tasks count word pairs and send them, packed, to the shard of their first word.
Each shard writes its pairs as a sorted array of hashes with counts, beside the
totals of their first words. A second pass counts how many different words each
word follows. Workers map the arrays into memory and look pairs up by binary
search, so the model may exceed a worker's memory.

Interpolated modified smoothing: a pair's count is reduced by one of three
discounts, estimated from the numbers of pairs seen once to four times, and the
mass set free goes to words by how many different words they follow.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import new_file, open_folder, resolve, stored
from servicelens.llm.textscan import chunks, find_words, mix

# Shards by the leading bits of a word's hash. More shards mean smaller tasks.
SHARD_BITS = 6
# Bytes of a word's hash that are kept: 48 bits tell billions of words apart.
HASH_BYTES = 6
_KEPT = np.uint64((1 << 8 * HASH_BYTES) - 1)
END, START = np.uint64(1), np.uint64(2)
# Pairs a task gathers before it sends them on.
HELD_PAIRS = 3_000_000


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, the word before each, and the texts' bounds."""
    words = find_words(data, offsets, lower=True)
    found = np.insert(words.hashes & _KEPT, words.bounds[1:], END)
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.concatenate([[START], found[:-1]]).astype(np.uint64)
    before[bounds[:-1]] = START
    return found, before, bounds


def shard_of(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - SHARD_BITS)).astype(np.int64)


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.lexsort(keys[::-1])
    keys, counts = [k[order] for k in keys], counts[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return [k[starts] for k in keys], np.add.reduceat(counts, starts) if len(starts) else counts


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel().astype(np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    """One byte per small count; larger ones follow in full."""
    large = counts >= 255
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[large].astype("<u8").tobytes()


def _unpack_counts(raw: bytes, number: int) -> np.ndarray:
    counts = np.frombuffer(raw[:number], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(raw[number:], "<u8").astype(np.int64)
    return counts


BLOCK = "shard long, first binary, second binary, counts binary"


def _blocks(first: np.ndarray, second: np.ndarray | None, counts: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """One row per shard with its entries packed."""
    order = np.argsort(shards, kind="stable")
    cuts = np.searchsorted(shards[order], np.arange((1 << SHARD_BITS) + 1))
    rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([
        pa.array([k for k, _ in rows], pa.int64()), pa.array([_pack(first[own]) for _, own in rows], pa.binary()),
        pa.array([_pack(second[own]) if second is not None else b"" for _, own in rows], pa.binary()),
        pa.array([_pack_counts(counts[own]) for _, own in rows], pa.binary())], names=["shard", "first", "second", "counts"])


def count_pairs(texts: DataFrame) -> DataFrame:
    """Packed word pairs of whole texts, one row per task, flush and shard."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[list[np.ndarray], np.ndarray]] = []

        def merged():
            parts = [np.concatenate([x[0][k] for x in held]) for k in (0, 1)]
            return summed(parts, np.concatenate([x[1] for x in held]))

        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"]):
                words, before, _ = tokens(data, offsets)
                held.append(summed([before, words], np.ones(len(words), np.int64)))
                if sum(len(x[1]) for x in held) >= HELD_PAIRS:
                    (before, words), counts = merged()
                    yield _blocks(before, words, counts, shard_of(before))
                    held.clear()
        if held:
            (before, words), counts = merged()
            yield _blocks(before, words, counts, shard_of(before))

    return texts.select("text").mapInArrow(scan, BLOCK)


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[list[np.ndarray], np.ndarray]]]:
    """Shards of a task in order, their blocks merged as they arrive."""
    shard, held = None, []

    def merge():
        keys = [np.concatenate([x[0][k] for x in held]) for k in range(len(held[0][0]))]
        return summed(keys, np.concatenate([x[1] for x in held]))

    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                if held:
                    yield shard, merge()
                shard, held = row["shard"], []
            first = _unpack(row["first"])
            keys = [first, _unpack(row["second"])] if row["second"] else [first]
            held.append((keys, _unpack_counts(row["counts"], len(first))))
            if len(held) > 8 and sum(len(x[1]) for x in held[1:]) > len(held[0][1]):
                held = [merge()]
    if held:
        yield shard, merge()


@dataclass
class Model:
    """Where the arrays lie, and the numbers that smoothing needs."""

    pair_files: dict[int, str]
    word_files: dict[int, str]
    discounts: list[float]
    word_discounts: list[float]
    pair_kinds: int
    word_kinds: list[int]
    total: int
    vocabulary: int


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Arrays end to end in one file, after a line that lists them."""
    path = new_file(folder, ".arrays")
    system, local = resolve(path)
    head = json.dumps({k: [v.dtype.str, len(v)] for k, v in arrays.items()}).encode()
    with system.open_output_stream(local, compression=None) as file:
        file.write(len(head + b" " * (-len(head) % 8)).to_bytes(8, "little") + head + b" " * (-len(head) % 8))
        for array in sorted(arrays.items(), key=lambda x: -x[1].dtype.itemsize):
            file.write(array[1].tobytes())
    return path


def load(path: str) -> dict[str, np.ndarray]:
    """Memory-mapped arrays of a file; files in remote stores are mapped from an unnamed local copy."""
    system, local = resolve(path)
    if isinstance(system, fs.LocalFileSystem):
        raw = np.memmap(local, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(local, compression=None) as file:
            while part := file.read(1 << 24):
                copy.write(part)
            copy.flush()
            raw = np.memmap(copy, np.uint8, "r")
    size = int.from_bytes(raw[:8].tobytes(), "little")
    out, at = {}, 8 + size
    layout = json.loads(raw[8:at].tobytes())
    for name, (kind, count) in sorted(layout.items(), key=lambda x: -np.dtype(x[1][0]).itemsize):
        end = at + np.dtype(kind).itemsize * count
        out[name], at = raw[at:end].view(kind), end
    return out


def estimate_discounts(seen: list[int]) -> list[float]:
    """Discounts for counts of one, two, and three or more, from how many entries have counts 1 to 4."""
    one, two, three, four = seen
    base = one / (one + 2 * two) if one else 0.5
    raw = [k - (k + 1) * base * b / a if a else base for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
    return [min(max(x, 0.05), k - 0.05) for k, x in enumerate(raw, 1)]


def _frequencies(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, 5)]


def train(texts: DataFrame) -> Model:
    """Count all texts and write the model's arrays to the shared scratch folder."""
    spark, shards = texts.sparkSession, 1 << SHARD_BITS
    folder = open_folder(spark, "language-model")

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, ((before, words), counts) in _by_shard(batches):
            starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
            ones = [np.add.reduceat((counts == k).astype(np.uint32), starts) for k in (1, 2)]
            kinds = np.diff(np.append(starts, len(before)))
            keys = pair_key(before, words)
            order = np.argsort(keys)
            path = _save(folder, {"keys": keys[order], "counts": counts[order].astype(np.uint32), "words": before[starts],
                                  "totals": np.add.reduceat(counts, starts), "ones": ones[0], "twos": ones[1],
                                  "more": (kinds - ones[0] - ones[1]).astype(np.uint32)})
            # For the second pass: how many words each word follows, and how often it occurs.
            (own,), follows = summed([words], np.ones(len(words), np.int64))
            _, times = summed([words], counts)
            blocks = _blocks(own, None, follows, shard_of(own)), _blocks(own, None, times, shard_of(own))
            note = json.dumps({"shard": shard, "path": path, "seen": _frequencies(counts)})
            yield pa.RecordBatch.from_arrays([*blocks[0].columns[:2], blocks[0]["counts"], blocks[1]["counts"], pa.nulls(len(blocks[0]), pa.string())],
                                             names=["shard", "first", "follows", "times", "note"])
            yield pa.RecordBatch.from_arrays([pa.array([-1]), *(pa.array([b""]) for _ in range(3)), pa.array([note])],
                                             names=["shard", "first", "follows", "times", "note"])

    dealt = count_pairs(texts).repartition(shards, "shard").sortWithinPartitions("shard")
    second = stored(dealt.mapInArrow(write_pairs, "shard long, first binary, follows binary, times binary, note string"), "followed-words")
    notes = [json.loads(r.note) for r in second.filter("shard < 0").select("note").collect()]

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpacked(column: str) -> Iterator[pa.RecordBatch]:
            for batch in held:
                yield pa.RecordBatch.from_arrays([batch["shard"], batch["first"], pa.array([b""] * len(batch)), batch[column]],
                                                 names=["shard", "first", "second", "counts"])

        held = list(batches)
        for (shard, ((words,), follows)), (_, (_, times)) in zip(_by_shard(unpacked("follows")), _by_shard(unpacked("times"))):
            path = _save(folder, {"words": words, "follows": follows.astype(np.uint32), "times": times})
            yield pa.RecordBatch.from_pylist([{"note": json.dumps({
                "shard": shard, "path": path, "seen": _frequencies(follows), "kinds": int(follows.sum()), "total": int(times.sum()),
                "by_count": [int((follows == 1).sum()), int((follows == 2).sum()), int((follows > 2).sum())]})}])

    dealt = second.filter("shard >= 0").drop("note").repartition(shards, "shard").sortWithinPartitions("shard")
    words = [json.loads(r.note) for r in dealt.mapInArrow(write_words, "note string").collect()]
    add = lambda rows, name: [sum(x) for x in zip(*(r[name] for r in rows))] if rows else [0] * 4
    by_count = add(words, "by_count")[:3]
    return Model({r["shard"]: r["path"] for r in notes}, {r["shard"]: r["path"] for r in words},
                 estimate_discounts(add(notes, "seen")), estimate_discounts(add(words, "seen")),
                 sum(r["kinds"] for r in words), by_count, sum(r["total"] for r in words), sum(by_count))


_LOADED: dict[str, dict[str, np.ndarray]] = {}


class Scorer:
    """Looks words and pairs up in the mapped arrays."""

    def __init__(self, model: Model):
        self.model = model

    def _find(self, files: dict[int, str], shards: np.ndarray, key: str, keys: np.ndarray, values: list[str]) -> list[np.ndarray]:
        out = [np.zeros(len(keys), np.int64) for _ in values]
        order = np.lexsort((keys, shards))
        cuts = np.searchsorted(shards[order], np.arange((1 << SHARD_BITS) + 1))
        for shard, path in files.items():
            own = order[cuts[shard]:cuts[shard + 1]]
            if not len(own):
                continue
            if path not in _LOADED:
                _LOADED[path] = load(path)
            arrays = _LOADED[path]
            at = np.minimum(np.searchsorted(arrays[key], keys[own]), len(arrays[key]) - 1)
            hit = arrays[key][at] == keys[own]
            for column, name in zip(out, values):
                column[own[hit]] = arrays[name][at[hit]]
        return out

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Per text: tokens, known tokens, base score, model score."""
        m = self.model
        found, before, bounds = tokens(data, offsets)
        words, word_at = np.unique(found, return_inverse=True)
        follows, times = self._find(m.word_files, shard_of(words), "words", words, ["follows", "times"])
        # Share of a word among all different pairs, with a rest for unknown words.
        cut = np.array([0, *m.word_discounts])
        kinds = max(m.pair_kinds, 1)
        rest = np.dot(m.word_kinds, m.word_discounts) / kinds if m.pair_kinds else 1.0
        lower = (follows - cut[np.minimum(follows, 3)]) / kinds + rest / (m.vocabulary + 1)

        firsts, first_at = np.unique(before, return_inverse=True)
        totals, ones, twos, more = self._find(m.pair_files, shard_of(firsts), "words", firsts, ["totals", "ones", "twos", "more"])
        freed = np.where(totals > 0, (np.stack([ones, twos, more], 1) @ np.array(m.discounts)) / np.maximum(totals, 1), 1.0)
        keys, some, pair_at = np.unique(pair_key(before, found), return_index=True, return_inverse=True)
        counts, = self._find(m.pair_files, shard_of(before[some]), "keys", keys, ["counts"])
        counts = counts[pair_at]
        higher = np.maximum(counts - np.array([0, *m.discounts])[np.minimum(counts, 3)], 0) / np.maximum(totals[first_at], 1)
        score = np.log10(higher + freed[first_at] * lower[word_at])
        base = np.log10((times + 1) / (m.total + m.vocabulary + 1))[word_at]
        known = (times > 0)[word_at]
        return [np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in (known.astype(np.int64), base, score))]


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id; null ids train."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    Scores are log10 probabilities of whole texts with their end mark. Null and
    empty texts are an end mark alone.
    """
    schema = "n_tokens long, n_known long, base_score double, score double"

    @F.arrow_udf(schema)
    def score(column: pa.Array) -> pa.Array:
        scorer = Scorer(model)
        parts = [scorer(data, offsets) for _, _, data, offsets in chunks(column)]
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n_tokens", "n_known", "base_score", "score"])

    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.total).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def perplexity(scored: DataFrame) -> DataFrame:
    """Add each text's perplexity to its score."""
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
