"""Text quality by learned decision lists.

Statistics of each text feed an ordered list of rules, learned from labelled
documents by sequential covering: a rule grows by the threshold that best
separates bad from good texts, is pruned on held-back rows, and the rows it
covers are set aside before the next rule is sought. The list becomes one
ordered conditional expression that Spark evaluates for every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import free_name
from servicelens.llm.textscan import chunks, find_words, mix, span_hashes, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines"]
# Labelled rows that a fit reads at most; a few numbers each, chosen by hash.
FIT_ROWS = 100_000
_KIND = np.zeros((3, 256), bool)
_KIND[0, list(b"#*$%&|<>")] = True
_KIND[1, 65:91] = True
_KIND[2, list(b"!?;:=/\\_~^")] = True


def _repeated(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks entries whose key occurs before or after in the same row."""
    order = np.lexsort((keys, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    found = np.zeros(len(rows), bool)
    found[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(rows) else False
    return found


def _count_chunk(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words = find_words(data, offsets)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)

    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    starts, ends = cuts[:-1], cuts[1:].copy()
    ends[data[ends - 1] == 10] -= 1
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(offsets, starts, "right") - 1
    lines = span_hashes(data, starts, ends)
    n_lines = np.bincount(rows, minlength=len(offsets) - 1)
    different = np.unique(mix(lines ^ mix(rows.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    n_different = np.bincount(rows[different], minlength=len(offsets) - 1)

    grams, first = windows(words, 3)
    again = first[_repeated(words.rows[first], grams)]
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[again + k] = True
    repeats = np.bincount(words.rows[covered], minlength=len(offsets) - 1)
    symbols, upper, marks = (per_text(kind[data]) for kind in _KIND)
    return np.stack([words.counts, per_text(characters), symbols, n_lines - n_different, repeats, upper, marks, n_lines])


def _counts(column: pa.Array) -> pa.Array:
    found = [_count_chunk(data, offsets) for _, _, data, offsets in chunks(column)]
    table = np.concatenate(found, 1).astype(np.int64) if found else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(row) for row in table], names=COUNTS)


def text_counts(text: str) -> Column:
    """Word, symbol, line and repetition counts of whole texts; all 0 for a null."""
    return F.arrow_udf(_counts, ", ".join(f"{c} long" for c in COUNTS))(F.col(text))


def rates(counts: Column) -> dict[str, Column]:
    """Length-free statistics that rules test, from the counts."""
    words = F.greatest(counts["n_words"], F.lit(1)).cast("double")
    out = {f"{c.removeprefix('n_')}_per_word": counts[c] / words for c in COUNTS[1:]}
    return out | {"words": counts["n_words"].cast("double")}


@dataclass
class Rule:
    """All tests must hold: (statistic, '>=' or '<=', threshold)."""

    tests: list[tuple[str, str, float]]

    def covers(self, stats: dict[str, np.ndarray]) -> np.ndarray:
        held = np.ones(len(next(iter(stats.values()))), bool)
        for name, sign, limit in self.tests:
            held &= stats[name] >= limit if sign == ">=" else stats[name] <= limit
        return held

    def expression(self, stats: dict[str, Column]) -> Column:
        held = F.lit(True)
        for name, sign, limit in self.tests:
            held &= stats[name] >= limit if sign == ">=" else stats[name] <= limit
        return held


def _grow(stats: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    rule, inside = Rule([]), np.ones(len(bad), bool)
    while len(rule.tests) < 4 and bad[inside].any() and not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None)
        for name, values in stats.items():
            own = values[inside]
            for limit in np.unique(np.quantile(own, np.linspace(0, 1, 65), method="nearest")):
                for sign in (">=", "<="):
                    held = own >= limit if sign == ">=" else own <= limit
                    hits, covered = bad[inside][held].sum(), held.sum()
                    if hits and covered < n:
                        gain = hits * (np.log2(hits / covered) - np.log2(p / n))
                        best = max(best, (gain, (name, sign, float(limit))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.tests.append(best[1])
        inside = rule.covers(stats)
    return rule


def fit_rules(stats: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, max_rules: int = 12) -> list[Rule]:
    """An ordered list of rules for bad texts, each right for at least ``precision``
    of the rows it covers, both where it grew and where it was pruned."""
    rules: list[Rule] = []
    left = np.arange(len(bad))
    while len(rules) < max_rules and bad[left].sum() >= 5:
        grow, prune = left[np.arange(len(left)) % 3 != 0], left[::3]
        take = lambda rows: {k: v[rows] for k, v in stats.items()}
        rule = _grow(take(grow), bad[grow])
        if not rule.tests:
            break

        def worth(tests):
            held = Rule(tests).covers(take(prune))
            hits = bad[prune][held].sum()
            return (2 * hits - held.sum()) / max(held.sum(), 1), hits

        shorter = [rule.tests[:k] for k in range(1, len(rule.tests) + 1)]
        rule = Rule(max(shorter, key=worth))
        held = rule.covers(take(left))
        if not held.any() or bad[left][held].mean() < precision:
            break
        rules.append(rule)
        left = left[~held]
    return rules


def learn_rules(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Fit on at most ``fit_rows`` labelled documents (``quality`` 0 is bad), chosen by hash.

    Rows without a label or text are left out. Without labels of both kinds the
    list is empty and rejects nothing.
    """
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = documents.select("doc_id", "text").filter("text is not null").join(chosen, "doc_id").select("doc_id", "_quality", text_counts("text").alias("counts"))
    table = rows.select("doc_id", "_quality", *[v.alias(k) for k, v in rates(F.col("counts")).items()]).toPandas()
    table = table.sort_values(list(table.columns), ignore_index=True)
    table = table.iloc[np.random.default_rng(0).permutation(len(table))]
    return fit_rules({k: table[k].to_numpy(float) for k in table.columns[2:]}, table["_quality"].to_numpy() == 0)


def verdict(counts: Column, rules: list[Rule]) -> Column:
    """True where no rule applies: the ordered conditional expression of the list."""
    stats, out = rates(counts), None
    for rule in rules:
        out = F.when(rule.expression(stats), False) if out is None else out.when(rule.expression(stats), False)
    return F.lit(True) if out is None else out.otherwise(True)


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``quality_counts``, ``base_failed`` (short or repetitive) and ``kept`` to every row.

    Null and empty texts have no words and fail. The documents' own columns stay
    as they are: where one has a name of these, the new one gets an underscore.
    """
    counts, failed, kept = (free_name(documents, x) for x in ("quality_counts", "base_failed", "kept"))
    c = F.col(counts)
    out = documents.select("*", text_counts("text").alias(counts))
    out = out.select("*", ((c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])).alias(failed))
    return out.select("*", (~F.col(failed) & verdict(c, rules)).alias(kept))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns."""
    judged = judge(documents, rules)
    return judged.filter(judged.columns[-1]).select(documents.columns)
