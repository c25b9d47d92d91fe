"""Verdicts on URLs from explicit rules and from the words in them.

Host names join words without spaces. A unigram model, counted over page text,
splits each name into its most probable words (Viterbi), and a multinomial
naive Bayes model scores these and the path's words. The model learns from
hosts that contain a known unwanted word, so it also reacts to words that come
with those. Hosts and path shapes are scored once each, then joined to pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.llm.files import stored

UNWANTED = ("adult", "ads", "bets", "betting", "casino", "escort", "gambling", "lottery", "pills", "poker", "porn", "slots", "spam", "tracker", "viagra", "xxx")
LONGEST_WORD = 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path; empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(__url, instr(__url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def with_parts(pages: DataFrame) -> DataFrame:
    """Pages' ``page_id``, ``host`` and ``path``."""
    host, path = url_parts(F.col("__url"))
    return pages.select("page_id", F.coalesce("url", F.lit("")).alias("__url")).select("page_id", host.alias("host"), path.alias("path"))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule ``host/path`` that fits, and its verdict; nulls if none does."""
    rule = verdict = None
    for text, outcome in sorted(rules, key=lambda r: -len(r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, outcome) if verdict is None else verdict.when(fits, outcome)
    null = F.lit(None).cast("string")
    return (null, null) if rule is None else (rule, verdict)


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """How often each run of 2 to 20 letters occurs in the texts, lower-cased."""
    words = F.explode(F.regexp_extract_all(F.lower(column), F.lit(f"[a-z]{{2,{LONGEST_WORD}}}"), F.lit(0)))
    return texts.select(words.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("times"))


def best_split(name: str, scores: dict[str, float], unknown: float) -> list[str]:
    """The most probable words of a name; unknown letters cost ``unknown`` each."""
    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + unknown, [*best[end - 1][1], name[end - 1:end]])]
        for start in range(max(0, end - LONGEST_WORD), end):
            if (score := scores.get(name[start:end])) is not None:
                options.append((best[start][0] + score, [*best[start][1], name[start:end]]))
        best.append(max(options, key=lambda x: (x[0], -len(x[1]))))
    return best[-1][1]


def split_hosts(hosts: DataFrame, counts: DataFrame, known: Sequence[str] = UNWANTED) -> DataFrame:
    """Words of each distinct ``host``: ``host, words``; no words for names without letters a-z.

    Every piece of a name that is a counted word comes from a join, so the
    dictionary is never sent whole to a task. ``known`` words count as common.
    """
    total = counts.agg(F.sum("times")).first()[0] or 1
    parts = hosts.select("host", F.posexplode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("part", "name"))
    names = parts.select("name").distinct()
    pieces = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")).select(
        "name", F.explode(F.transform(F.sequence(F.lit(2), F.lit(LONGEST_WORD)), lambda n: F.substring("name", F.col("at"), n))).alias("word")).distinct()
    seeded = counts.unionByName(hosts.sparkSession.createDataFrame([(w, max(1, total // 1000)) for w in known], "word string, times long"))
    seeded = seeded.groupBy("word").agg(F.sum("times").alias("times"))
    found = pieces.join(seeded, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", F.log(F.col("times") / float(total))))).alias("scores"))
    floor = -math.log(total) - 5

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(name: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series([best_split(n, dict(s) if s is not None else {}, floor) for n, s in zip(name, scores)])

    words = names.join(found, "name", "left").select("name", split("name", "scores").alias("words"))
    joined = parts.join(words, "name").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("part", "words"))).alias("all"))
    wordless = hosts.filter(~F.col("host").rlike("[a-z]")).select("host", F.array().cast("array<string>").alias("words"))
    return joined.select("host", F.flatten(F.col("all.words")).alias("words")).unionByName(wordless)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], known: Sequence[str] = UNWANTED) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    A fitting rule decides; otherwise the page is blocked where naive Bayes
    finds the words of host and path more probable among unwanted hosts. URLs
    without words are allowed. Repeated rows are judged alike, null ids stay null.
    """
    urls = with_parts(pages).withColumn("shape", F.regexp_replace(F.lower("path"), "[0-9]+", "0"))
    hosts = stored(split_hosts(urls.filter("host != ''").select("host").distinct(), word_counts(pages, "html"), known)
                   .withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, known)))), "host-words")
    shapes = urls.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("urls"))
    tokens = lambda column: F.regexp_extract_all(column, F.lit("[a-z]{2,}"), F.lit(0))

    own = hosts.join(urls.groupBy("host").agg(F.count(F.lit(1)).alias("urls")), "host")
    seen = own.select("unwanted", "urls", F.explode("words").alias("word")).unionByName(
        shapes.join(hosts.select("host", "unwanted"), "host").select("unwanted", "urls", F.explode(tokens("shape")).alias("word")))
    bad, good = F.sum(F.when(F.col("unwanted"), F.col("urls")).otherwise(0)), F.sum(F.when(~F.col("unwanted"), F.col("urls")).otherwise(0))
    by_word = stored(seen.groupBy("word").agg(bad.alias("bad"), good.alias("good")), "url-words")
    sums = by_word.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    classes = own.agg(bad, good).first()
    all_bad, all_good, vocabulary = (float(x or 0) for x in sums)
    weights = by_word.select("word", (F.log((F.col("bad") + 1) / (all_bad + vocabulary + 1)) - F.log((F.col("good") + 1) / (all_good + vocabulary + 1))).alias("weight"))
    prior = math.log(((classes[0] or 0) + 1) / ((classes[1] or 0) + 1))

    def scores(keys: DataFrame, key: str, words: Column, name: str) -> DataFrame:
        return keys.select(key, F.explode(words).alias("word")).join(weights, "word").groupBy(key).agg(F.sum("weight").alias(name))

    out = urls.join(scores(hosts, "host", F.col("words"), "by_host"), "host", "left")
    out = out.join(scores(urls.select("shape").distinct(), "shape", tokens("shape"), "by_path"), "shape", "left")
    score = prior + F.coalesce("by_host", F.lit(0.0)) + F.coalesce("by_path", F.lit(0.0))
    rule, outcome = matching_rule(F.col("host"), F.col("path"), rules)
    return out.select("page_id", "host", "path", rule.alias("rule"),
                      F.coalesce(outcome, F.when(F.coalesce("by_host", "by_path").isNotNull() & (score > 0), "block").otherwise("allow")).alias("verdict"), score.alias("score"))
