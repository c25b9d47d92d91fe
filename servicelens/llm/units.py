"""Tokenizing by unit: each distinct white-space-led word is worked out once.

Subword tokenizers of the byte-pair kind never join a word with the white space
that follows it. A text can therefore be cut after each word, every distinct
piece handled once per worker, and the results put together with array
operations. The outcome equals that of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np

from servicelens.llm.textscan import find_words, span_hashes

# What a worker may hold on distinct units before it starts afresh.
MEMORY_LIMIT = 48 << 20


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True


def unit_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of units: after each word, before its closing marks and at the borders of texts.

    A word that may end in a white-space character beyond ASCII stays joined
    with what follows, since tokenizers treat the two as one run.
    """
    ends = find_words(data, offsets).ends
    last, second, third = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    wide = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    wide |= np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = _LETTER[data[:-1]] & _STOP[data[1:]]
    cuts[ends[~wide]] = cuts[offsets] = True
    return np.flatnonzero(cuts)


class UnitValues:
    """A run of numbers for each distinct unit, expanded over whole texts."""

    def __init__(self, compute: Callable[[list[str]], Sequence[np.ndarray]], dtype: type, limit: int = MEMORY_LIMIT):
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, self.dtype), 0

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        values = self.compute(units)
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        total = int(lengths.sum())
        if self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(self.used + 2 * total, self.dtype)])
        if total:
            self.pool[self.used:self.used + total] = np.concatenate(values)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.used += total

    def expand(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of all texts end to end, and the bounds of each text in them."""
        cuts = unit_cuts(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        keys, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if 3 * self.keys.nbytes + self.pool.nbytes > self.limit:
            self._reset()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = data.tobytes()
            self._learn(keys[new], [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in first[new]])
            at = np.searchsorted(self.keys, keys)
        lengths = self.lengths[at][inverse]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(stops[-1]) + np.repeat(self.starts[at][inverse] - stops[:-1], lengths)
        return self.pool[source], stops[np.searchsorted(cuts, offsets)]


_ENCODERS: dict[str, UnitValues] = {}


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` file, single-threaded for use in tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encoder(path: str) -> UnitValues:
    """Token ids by unit for a tokenizer file, shared by the tasks of a worker."""
    if path not in _ENCODERS:
        tokenizer = load_tokenizer(path)

        def ids(units: list[str]) -> list[np.ndarray]:
            found = []
            for i in range(0, len(units), 20_000):
                batch = tokenizer.encode_batch_fast(units[i:i + 20_000], add_special_tokens=False)
                found += [np.array(x.ids, np.uint32) for x in batch]
            return found

        _ENCODERS[path] = UnitValues(ids, np.uint32)
    return _ENCODERS[path]
