"""Theme classification by rule packs that are too large to compile into expressions.

The pack stays a table. Every term is filed under one of its words, the one that
fewest terms share, so a line only meets terms whose rarest word it holds. Single
words are decided by that join; phrases are then looked for in the line's text.
Matching, scores and ties are those of ``operators.themes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.text import NON_WORD, WHITESPACE_CLASS, WORD, WS, collapse_ws
from servicelens.operators.themes import DEFAULT_PACK, OTHER_THEME
from servicelens.session import materialize

LINE = ["source_table", "export_id", "line_no"]


def index_words(text: Column) -> Column:
    """Distinct words of a text, and its characters that are neither part of a word nor white space."""
    marks = F.split(F.regexp_replace(text, f"[\\p{{L}}\\p{{N}}_{WHITESPACE_CLASS}]", ""), "")
    return F.filter(F.array_distinct(F.concat(F.split(text, f"{NON_WORD}+"), marks)), lambda w: w != "")


def build_index(rules: DataFrame, pack_id: str = DEFAULT_PACK) -> tuple[DataFrame, DataFrame]:
    """``word, term, plain, pattern`` per distinct term, and ``term, theme, rank, is_negative`` per rule.

    ``plain`` terms are single words; the others need their pattern to match.
    """
    rules = rules.filter(F.col("pack_id") == pack_id).withColumn("term", F.lower(collapse_ws(F.lower("term")))).filter("term <> ''")
    ranks = rules.groupBy("theme").agg(F.min("theme_rank").alias("rank"))
    rules = materialize(rules.select("theme", "term", "is_negative").distinct().join(ranks, "theme"))
    words = rules.select("term").distinct().select("term", F.explode(index_words(F.col("term"))).alias("word"))
    shared = words.groupBy("word").agg(F.count(F.lit(1)).alias("terms"))
    # A term's marks are filed last: nearly every text has some.
    rarity = F.struct(~F.col("word").rlike(WORD), "terms", "word")
    filed = words.join(shared, "word").groupBy("term").agg(F.min_by("word", rarity).alias("word"))
    body = F.regexp_replace(F.regexp_replace("term", r"(\p{Punct})", r"\\$1"), " ", WS.replace("\\", "\\\\") + "+")
    pattern = F.concat(F.lit(f"(?<!{WORD})"), body, F.lit(f"(?!{WORD})"))
    return materialize(filed.select("word", "term", (F.col("word") == F.col("term")) & F.col("term").rlike(WORD), pattern).toDF("word", "term", "plain", "pattern")), rules


def matched_rules(lines: DataFrame, index: DataFrame, key: list[str] = LINE, text_col: str = "text") -> DataFrame:
    """``key, term`` for every line and term that its text holds; copies of a line count once."""
    met = lines.select(*key, F.explode(index_words(F.col(text_col))).alias("word")).join(index, "word")
    plain = met.filter("plain").select(*key, "term")
    phrases = met.filter("not plain").select(*key, "term", "pattern")
    found = lines.select(*key, text_col).join(phrases, key).filter(F.regexp_like(text_col, F.col("pattern"))).select(*key, "term")
    return plain.unionByName(found).distinct()


def classify_by_index(lines: DataFrame, rules: DataFrame, pack_id: str = DEFAULT_PACK, key: list[str] = LINE, text_col: str = "text") -> DataFrame:
    """Add ``theme`` and ``theme_score`` to every line, as ``themes.classify`` does, and drop the text.

    ``key`` names a line and is never null; lines with the same key are copies."""
    index, rules = build_index(rules, pack_id)
    hits = matched_rules(lines, index, key, text_col).join(rules, "term")
    scores = hits.groupBy(*key, "theme").agg(F.sum(F.when(F.col("is_negative"), -1).otherwise(1)).cast("int").alias("score"), F.first("rank").alias("rank"))
    best = scores.filter("score > 0").groupBy(*key).agg(F.max(F.struct("score", (-F.col("rank")).alias("order"), "theme")).alias("_best"))
    return lines.join(best, key, "left").select(
        *[c for c in lines.columns if c != text_col], F.coalesce("_best.theme", F.lit(OTHER_THEME)).alias("theme"),
        F.coalesce("_best.score", F.lit(0)).alias("theme_score"))
