"""Keyword theme classifier built from a rule-pack table.

A rule pack is configuration: a few hundred (theme, term) rows. It is read
once on the driver, checked for size, and turned into lookups that every task
holds, so scoring every ticket line is one narrow stage with no join and no
shuffle.

Matching rules: a term matches when it occurs in the classification text with
no word character (Unicode letter, number or underscore) directly before or
after it. Each whitespace run inside a term matches any whitespace run; the
classification text already has single spaces, so terms are normalized the
same way. A keyword counts once however often it occurs, and overlapping
keywords each count.

The time for a line depends mostly on its own words, not on the size of the pack: see
``TermFinder``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.text import NON_WORD

OTHER_THEME = "Other / Unclear"
DEFAULT_PACK = "default"
# Upper bound on the rows of one rule pack brought to the driver.
MAX_PACK_TERMS = 100_000
# Rows up to which every task holds the pack; ``operators.term_index`` takes larger ones.
MAX_COMPILED_TERMS = 2_000
_SPACES = re.compile(r"\s+")


def normalize_term(term: str) -> str:
    """Trim, lower-case and collapse whitespace, as the text is normalized."""
    return _SPACES.sub(" ", term.strip().lower())


def is_word_term(term: str) -> bool:
    return bool(term) and all(ch.isalnum() or ch == "_" for ch in term)


@dataclass
class ThemeRule:
    theme: str
    rank: int
    keywords: list[str] = field(default_factory=list)
    negatives: list[str] = field(default_factory=list)


@dataclass
class RulePack:
    pack_id: str
    themes: list[ThemeRule]

    @property
    def terms(self) -> list[str]:
        out: set[str] = set()
        for t in self.themes:
            out.update(t.keywords)
            out.update(t.negatives)
        return sorted(out)


def is_large(rules: DataFrame, pack_id: str = DEFAULT_PACK) -> bool:
    return rules.filter(F.col("pack_id") == pack_id).limit(MAX_COMPILED_TERMS + 1).count() > MAX_COMPILED_TERMS


def load_rule_pack(rules: DataFrame, pack_id: str = DEFAULT_PACK) -> RulePack:
    """Collect one pack from a ``theme_rules`` table, after checking its size."""
    pack = rules.filter(F.col("pack_id") == pack_id).select("rule_id", "theme", "theme_rank", "term", "is_negative")
    rows = pack.limit(MAX_PACK_TERMS + 1).collect()
    if len(rows) > MAX_PACK_TERMS:
        raise ValueError(f"rule pack {pack_id!r} has more than {MAX_PACK_TERMS} terms")
    return rule_pack_from_rows(pack_id, [r.asDict() for r in rows])


def rule_pack_from_rows(pack_id: str, rows: list[dict]) -> RulePack:
    themes: dict[str, ThemeRule] = {}
    for r in sorted(rows, key=lambda r: (r["theme_rank"], r["rule_id"])):
        t = themes.setdefault(r["theme"], ThemeRule(r["theme"], r["theme_rank"]))
        term = normalize_term(r["term"])
        if not term:
            continue
        bucket = t.negatives if r["is_negative"] else t.keywords
        if term not in bucket:
            bucket.append(term)
    return RulePack(pack_id, sorted(themes.values(), key=lambda t: (t.rank, t.theme)))


def tokens_expr(text: Column) -> Column:
    """Maximal runs of word characters in the text (may repeat)."""
    return F.split(text, f"{NON_WORD}+")


_WORD_RUN = re.compile(r"\w+")
_ASCII_MARKS = {code: " " for code in range(128) if not is_word_term(chr(code))}


def words_of(text: str) -> list[str]:
    """Maximal runs of word characters. Python translates plain ASCII much faster than it matches a pattern."""
    return text.translate(_ASCII_MARKS).split() if text.isascii() else _WORD_RUN.findall(text)


class TermFinder:
    """Finds the terms that a text holds.

    Single words are looked up among the words of the text. Any other term (a
    phrase, or one with punctuation) is filed under its longest word, and looked
    for only in texts that have all its words."""

    def __init__(self, terms: list[str]):
        self.words = frozenset(t for t in terms if is_word_term(t))
        self.phrases: dict[str, list[tuple[str, set[str], re.Pattern]]] = defaultdict(list)
        for term in sorted(set(terms) - self.words):
            words = set(words_of(term))
            body = r"\s+".join(re.escape(part) for part in term.split(" "))
            self.phrases[max(sorted(words), key=len, default="")].append((term, words, re.compile(rf"(?<!\w){body}(?!\w)")))

    def find(self, text: str | None) -> list[str]:
        """Distinct terms found in the text, in ascending order."""
        words = {"", *words_of(text or "")}
        found = [*self.words & words]
        for word in words & self.phrases.keys():
            found += [term for term, needed, pattern in self.phrases[word] if needed <= words and pattern.search(text or "")]
        return sorted(found)


def theme_scorer(pack: RulePack) -> Callable[[str | None], list[tuple]]:
    """A function that gives ``theme, theme_rank, positive_hits, negative_hits, score, matched`` for each theme with a term in a text."""
    finder = TermFinder(pack.terms)
    uses = defaultdict(list)
    for theme in pack.themes:
        for negative, terms in enumerate((theme.keywords, theme.negatives)):
            for term in terms:
                uses[term].append((theme.theme, theme.rank, negative))

    def scores(text: str | None) -> list[tuple]:
        hits = defaultdict(lambda: ([], []))
        for term in finder.find(text):
            for theme, rank, negative in uses[term]:
                hits[theme, rank][negative].append(term)
        return [(*theme, len(found), len(against), len(found) - len(against), found) for theme, (found, against) in hits.items()]

    return scores


def score_themes(df: DataFrame, pack: RulePack, text_col: str = "text") -> DataFrame:
    """One row per line and theme with at least one matching term (keyword or
    negative): hits, score and matched keywords. Keeps the other columns."""
    scores = F.udf(theme_scorer(pack), "array<struct<theme string, theme_rank int, positive_hits int, negative_hits int, score int, matched array<string>>>",
                   useArrow=True)
    # explode_outer: the optimizer would otherwise score every line once more, to drop those without a theme first.
    exploded = df.withColumn("_s", F.explode_outer(scores(text_col))).filter("_s is not null")
    return exploded.select("*", "_s.theme", "_s.positive_hits", "_s.negative_hits", "_s.score", "_s.matched").drop("_s")


def classify(df: DataFrame, pack: RulePack, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``theme`` and ``theme_score``: the best-scoring theme of the pack (ties
    to the lowest rank), or 'Other / Unclear' with score 0 when no theme scores above zero."""
    scores = theme_scorer(pack)

    def best(text: str | None) -> tuple[int, int, str]:
        return max(((s[4], -s[1], s[0]) for s in scores(text) if s[4] > 0), default=(0, 0, OTHER_THEME))

    def best_of_batch(texts: pa.Array) -> pa.Array:
        found = [best(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[2] for f in found], pa.string()), pa.array([f[0] for f in found], pa.int32())], ["theme", "theme_score"])

    out = df.withColumn("_best", F.arrow_udf(best_of_batch, "theme string, theme_score int")(text_col))
    return out.select(*[c for c in df.columns if keep_text or c != text_col], "_best.theme", "_best.theme_score")


def matched_any_terms(df: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Add ``_terms``: every distinct term of the list that the line's text matches."""
    return df.withColumn("_terms", F.udf(TermFinder(terms).find, "array<string>", useArrow=True)(text_col))
