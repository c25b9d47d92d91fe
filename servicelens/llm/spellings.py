"""Spelling variants: words that differ by one letter, grouped under the most common one.

Comparing all words with each other is out of the question, and so is shuffling
every possible edit of every word. Instead, blocked Bloom filters of the
vocabulary, one per word length, are broadcast. Every word's edits are hashed
without being spelled out and looked up there; only those that the filters know
are shuffled to an exact join with the vocabulary, which removes the false ones.

An insertion in one word is a deletion in the other, and a replacement works both
ways, so it is enough to try deletions and replacements by later letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import stored
from servicelens.llm.textscan import DENSE_CHUNK_BYTES, chunks, mix, span_hashes

# Letters by code, from 1: a to z, and the range from U+00C0 to U+00FF.
ALPHABET = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
LANES = 8  # 32-bit parts of a filter block; a word sets one bit in each
# Blocks of a filter per word: 32 bits a word, while all filters stay in FILTER_BYTES.
WORDS_PER_BLOCK = 8
FILTER_BYTES = 64 << 20
CHUNK = 1 << 16  # parts of a filter put together at once
PROBES = 1 << 19  # edits looked up at once

_CODES = np.zeros(0x100, np.uint8)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)
_LETTERS = np.array([0, *map(ord, ALPHABET)], np.uint32)
_VALUES = mix(np.arange(1, len(ALPHABET) + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[97:123] = _IS_LETTER[0xC3] = True  # 0xC3 leads U+00C0 to U+00FF


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and code points of all runs of letters in lower-cased UTF-8 texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_LETTER[data]
    inside[2:-1] |= data[:-1] == 0xC3
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    wide = np.concatenate([[0], np.cumsum(data == 0xC3)])
    return starts, ends, ends - starts - (wide[ends] - wide[starts])


def word_counts(documents: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word, n``: runs of Latin letters, A to Z in lower case, of at least the given length and count."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"], DENSE_CHUNK_BYTES):
                data = _LOWER[data]
                starts, ends, letters = letter_runs(data, offsets)
                starts, ends = starts[letters >= min_letters], ends[letters >= min_letters]
                _, first, counts = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], names=["word", "n"])

    return documents.select("text").mapInArrow(scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def as_codes(words: list[str]) -> np.ndarray:
    """Letter codes of words of one length, one row per word."""
    return _CODES[np.frombuffer("".join(words).encode("latin-1"), np.uint8)].reshape(len(words), -1)


def spell(codes: np.ndarray) -> list[str]:
    size = codes.shape[1]
    text = _LETTERS[codes].astype("<u4").tobytes().decode("utf-32-le")
    return [text[i:i + size] for i in range(0, len(text), size)]


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A sum over letters and places, so that an edit changes it by simple arithmetic."""
    return (_VALUES[codes] * powers(codes.shape[1])).sum(1, dtype=np.uint64)


def _lanes(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and the bits that pick a flag in each lane."""
    mixed = mix(hashes)
    return ((mixed >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)).astype(np.int64), mixed


def filter_flags(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a filter of ``blocks`` blocks, and the flags to set there."""
    block, mixed = _lanes(hashes, blocks)
    places = np.concatenate([block * LANES + lane for lane in range(LANES)])
    flags = np.concatenate([np.uint32(1) << (mixed >> np.uint64(5 * lane) & np.uint64(31)).astype(np.uint32) for lane in range(LANES)])
    return places, flags


def known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that a filter may hold; all that it holds are among them."""
    block, mixed = _lanes(hashes, len(bits) // LANES)
    left = np.arange(len(hashes))
    for lane in range(LANES):
        flag = (mixed[left] >> np.uint64(5 * lane) & np.uint64(31)).astype(np.uint32)
        left = left[bits[block[left] * LANES + lane] >> flag & np.uint32(1) == 1]
    return left


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str]]]:
    """Words of each length in turn, batch by batch."""
    for batch in batches:
        words = batch["word"].to_pylist()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes):
            yield int(size), [words[i] for i in np.flatnonzero(sizes == size)]


def build_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for the words of each length, of ``FILTER_BYTES`` at most together.

    Every length has a block at least. Where the words are too many for 32 bits
    each, more edits pass the filters by chance; the join still removes them.
    """
    counts = {r.size: r.n for r in vocabulary.groupBy(F.length("word").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = min(1.0, FILTER_BYTES / (4 * LANES) / max(1, sum(n / WORDS_PER_BLOCK for n in counts.values())))
    blocks = {size: int(n / WORDS_PER_BLOCK * share) + 1 for size, n in counts.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, words in by_length(batches):
            places, flags = filter_flags(word_hashes(as_codes(words)), blocks[size])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), size, np.int32)), pa.array(places), pa.array(flags.view(np.int32))],
                                             names=["size", "place", "flags"])

    def join_flags(table: pa.Table) -> pa.Table:
        places = table["place"].to_numpy()
        bits = np.zeros(CHUNK, np.uint32)
        bits[places % CHUNK] = table["flags"].to_numpy().view(np.uint32)
        return pa.table({"size": table["size"][:1], "first": pa.array([places[0] // CHUNK * CHUNK]), "bits": [bits.tobytes()]})

    flags = vocabulary.select("word").mapInArrow(scan, "size int, place long, flags int").groupBy("size", "place").agg(F.bit_or("flags").alias("flags"))
    filters = {size: np.zeros(n * LANES, np.uint32) for size, n in blocks.items()}
    parts = flags.groupBy("size", F.expr(f"place div {CHUNK}").alias("part")).applyInArrow(join_flags, "size int, first long, bits binary")
    for part in parts.toLocalIterator():
        own = filters[part["size"]][part["first"]:part["first"] + CHUNK]
        own[:] = np.frombuffer(part["bits"], np.uint32)[:len(own)]
    return filters


def used_letters(vocabulary: DataFrame) -> np.ndarray:
    """Codes of the letters that occur in the words, in ascending order; no other can be part of a neighbour."""
    found = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    return np.unique(as_codes([r.letter for r in found if r.letter])) if found else np.zeros(0, np.uint8)


def likely_neighbours(words: list[str], filters: dict[int, np.ndarray], letters: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Edits of words of one length that the filters know: places of the words, and the edits.

    Tried are deletions, and replacements of a letter by a later one of ``letters``.
    """
    size = len(words[0])
    up = powers(size)
    down = np.uint64(pow(_BASE, -1, 1 << 64))
    shorter, equal = filters.get(size - 1), filters[size]
    rows = max(1, PROBES // (size * len(letters)))
    for start in range(0, len(words), rows):
        codes = as_codes(words[start:start + rows])
        terms = _VALUES[codes] * up
        sums = np.concatenate([np.zeros((len(codes), 1), np.uint64), np.cumsum(terms, 1, dtype=np.uint64)], 1)
        total = sums[:, -1]
        if shorter is not None and size > 1:
            # Of a doubled letter, only the last is deleted: the results are equal.
            last = np.ones(codes.shape, bool)
            last[:, :-1] = codes[:, :-1] != codes[:, 1:]
            row, at = np.nonzero(last)
            hit = known(shorter, sums[row, at] + (total[row] - sums[row, at + 1]) * down)
            row, at = row[hit], at[hit]
            if len(row):
                rest = np.arange(size - 1)
                yield start + row, spell(codes[row[:, None], rest + (rest >= at[:, None])])
        # A word has too many replacements for one step only if it is very long.
        places = max(1, PROBES // (len(codes) * len(letters)))
        for first in range(0, size, places):
            own = codes[:, first:first + places]
            later = letters > own[:, :, None]
            row, at, letter = np.nonzero(later)
            hashes = (total[:, None] - _VALUES[own] * up[first:first + places])[:, :, None] + _VALUES[letters] * up[first:first + places, None]
            hit = known(equal, hashes[later])
            row, at, letter = row[hit], at[hit] + first, letter[hit]
            if len(row):
                edits = codes[row]
                edits[np.arange(len(row)), at] = letters[letter]
                yield start + row, spell(edits)


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``word, near`` for every two words of the vocabulary that differ by one letter, both ways round."""
    sent = vocabulary.sparkSession.sparkContext.broadcast((build_filters(vocabulary), used_letters(vocabulary)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in by_length(batches):
            for rows, edits in likely_neighbours(words, *sent.value):
                yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in rows.tolist()], pa.string()), pa.array(edits, pa.string())], names=["word", "near"])

    likely = vocabulary.select("word").mapInArrow(probe, "word string, near string")
    pairs = stored(likely.join(vocabulary.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near"), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_spellings(documents: DataFrame, min_letters: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    A word's form is its most common neighbour (of equal ones, the first in code
    order) if that is ``dominance`` (2 or more) times as common, else null;
    ``root`` follows forms to the last. Null and empty texts have no words.
    """
    vocabulary = stored(word_counts(documents, min_letters, min_count), "vocabulary")
    # Most frequent first, then by word.
    rank = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    ranked = vocabulary.select(F.col("word").alias("near"), rank.alias("rank"))
    best = neighbours(vocabulary).join(ranked, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("rank").alias("best"))
    strong = -F.col("best.less") >= dominance * F.col("n")
    words = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("best.word")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n"))
    words = stored(words, "word-forms")
    # Every step doubles the way covered; counts at least double along it, so it is short.
    roots = words.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        moved = roots.filter("moved").limit(1).count()
        roots = roots.select("word", "root")
        if not moved:
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
