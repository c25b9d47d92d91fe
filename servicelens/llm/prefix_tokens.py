"""Exact token counts at every prefix of a text.

For byte-pair tokenizers, the encoding of a prefix ends in exactly one token
``t`` that can follow the encoding of what precedes it, and the token before
``t`` is the last one of that shorter prefix. One pass over a word thus gives
the token count of each of its prefixes from counts already known. The counts
answer how many tokens any truncation has, and where a text must end to fit a
token budget, without encoding again.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.textscan import chunks
from servicelens.llm.units import UnitValues, load_tokenizer

CONTRACTIONS = ("'re", "'ve", "'ll")
# Runs of white space, whose last character joins the word that follows.
SPACE_RUNS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
# One pre-token, whatever the text around it.
PLAIN_WORD = re.compile(" ?[A-Za-z]+")
RESULT = "n_bytes long, n_tokens long, steps binary"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes, for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in settings["added_tokens"]]
        vocab = settings["model"]["vocab"]
        self.tokens = {to_bytes(t) for t in vocab if t not in self.special}
        self.longest = max(map(len, self.tokens))
        pairs = (m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokenizer = load_tokenizer(path)
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, list[int]] = {}
        self.latest: tuple[bytes, list[int], list[bytes]] = (b"", [0], [b""])
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _merged(self, word: bytes) -> list[bytes]:
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _can_follow(self, before: bytes, token: bytes) -> bool:
        """Whether ``before`` and ``token`` stay apart when encoded together."""
        known = self.follows.get((before, token))
        if known is None:
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            known = self.follows[before, token] = self._merged(before + token) == [x for x in (before, token) if x]
        return known

    def of_word(self, word: str) -> list[int]:
        """Token count after each character of one pre-token."""
        if word in self.words:
            return self.words[word]
        raw = word.encode()
        # Words come sorted: what this one shares with the one before is known.
        before, counts, last = self.latest
        shared = len(os.path.commonprefix([raw, before]))
        counts, last = counts[:shared + 1], last[:shared + 1]
        for end in range(shared + 1, len(raw) + 1):
            for start in range(max(0, end - self.longest), end):
                token = raw[start:end]
                if token in self.tokens and self._can_follow(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        self.latest = raw, counts, last
        found = counts[1:] if len(raw) == len(word) else [
            n for i, n in enumerate(counts[1:], 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]
        if word in CONTRACTIONS:  # "'r" is two pre-tokens, "'re" is one
            found[1] = 2
        if len(self.words) > 500_000:
            self.words.clear()
        self.words[word] = found
        return found

    def of_text(self, text: str) -> list[int]:
        """Token count after each character of a text without special strings."""
        if PLAIN_WORD.fullmatch(text):
            return self.of_word(text)
        out: list[int] = []
        done = 0
        for word, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            counts = self.of_word(text[start:end])
            out += [done + n for n in counts] if done else counts
            done += counts[-1]
        for run in SPACE_RUNS.finditer(text):  # a prefix that ends inside the run has it as one word
            before = out[run.start() - 1] if run.start() else 0
            out[run.start():run.end()] = [before + n for n in self.of_word(run[0])]
        return out

    def steps(self, unit: str) -> np.ndarray:
        """Change of the token count with each character of a unit."""
        if self.marks and self.marks.search(unit):
            counts = self._with_special(unit)
        else:
            counts = self.of_text(unit)
        return np.diff(np.array([0, *counts])).astype(np.int8)

    def _with_special(self, unit: str) -> list[int]:
        out, done = [], 0
        parts = self.marks.split(unit)
        for text, mark in zip(parts[::2], [*parts[1::2], ""]):
            # Up to its last character, a special string is ordinary text.
            open_counts = self.of_text(text + mark[:-1]) if text or mark else []
            out += [done + n for n in open_counts]
            if mark:
                done += (self.of_text(text)[-1] if text else 0) + 1
                out.append(done)
        return out


_COUNTERS: dict[str, UnitValues] = {}


def _counter(path: str) -> UnitValues:
    if path not in _COUNTERS:
        counter = PrefixCounter(path)

        def steps(units: list[str]) -> list[np.ndarray]:
            found = {unit: counter.steps(unit) for unit in sorted(units)}
            return [found[unit] for unit in units]

        _COUNTERS[path] = UnitValues(steps, np.int8)
    return _COUNTERS[path]


def prefix_counts(text: Column, tokenizer_file: str) -> Column:
    """Struct of ``n_bytes``, ``n_tokens`` and ``steps`` for a text column.

    ``steps`` holds one signed byte per character; their running sum is the
    exact token count after that character. A null text counts as empty.
    """

    @F.arrow_udf(RESULT)
    def count(column: pa.Array) -> pa.Array:
        values = _counter(tokenizer_file)
        sizes, totals, steps = [], [], []
        for _, _, data, offsets in chunks(column):
            changes, bounds = values.expand(data, offsets)
            sums = np.concatenate([[0], np.cumsum(changes, dtype=np.int64)])
            sizes.append(np.diff(offsets))
            totals.append(np.diff(sums[bounds]))
            raw = changes.tobytes()
            steps += [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
        return pa.StructArray.from_arrays([join(sizes), join(totals), pa.array(steps, pa.binary())],
                                          names=["n_bytes", "n_tokens", "steps"])

    return count(text)


def tokens_within(steps: bytes, characters: int) -> int:
    """Token count of the first ``characters`` characters."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def characters_within(steps: bytes, budget: int) -> int:
    """Length of the longest prefix of at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def truncate_to_budget(df: DataFrame, budget: int, text: str = "text", steps: str = "steps") -> DataFrame:
    """Cut each text to its longest prefix of at most ``budget`` tokens.

    Needs only the stored ``steps``; a null text stays null.
    """

    @F.arrow_udf("int")
    def fitting(column: pa.Array) -> pa.Array:
        return pa.array([characters_within(x.as_py() or b"", budget) for x in column], pa.int32())

    return df.withColumn(text, F.substring(F.col(text), F.lit(1), fitting(F.col(steps))))


def document_token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds ``limit`` tokens.

    Each row counts by itself: repeated rows are repeated, null ids stay null,
    an empty or null text has no bytes and no tokens.
    """
    found = documents.select("doc_id", prefix_counts(F.col("text"), tokenizer_file).alias("found"))
    return found.select("doc_id", "found.n_bytes", "found.n_tokens",
                        (F.col("found.n_tokens") > limit).alias("over_limit"), "found.steps")
