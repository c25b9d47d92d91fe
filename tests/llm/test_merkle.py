"""Made-up rows, some with a changed text, checked against a tree built in plain Python."""
import hashlib
import random

from pyspark.sql import functions as F

from servicelens.llm import merkle


def hashed(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def plain(rows):
    """Root, and every row's subroot and siblings, of ``(id, lang, leaf)`` rows."""
    tops, ways = {}, {}
    for lang in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        level, below = [r[2] for r in own], [[i] for i in range(len(own))]
        siblings = [[] for _ in own]
        while len(level) > 1:
            for start in range(0, len(level), 8):
                for k in range(start, min(start + 8, len(level))):
                    for i in below[k]:
                        siblings[i].append((level[start:k], level[k + 1:start + 8]))
            level, below = ([hashed(*level[i:i + 8]) for i in range(0, len(level), 8)],
                            [sum(below[i:i + 8], []) for i in range(0, len(below), 8)])
        tops[lang] = level[0]
        ways |= {(lang, i): (r, s) for i, (r, s) in enumerate(zip(own, siblings))}
    order = sorted(tops, key=lambda lang: (lang is not None, (lang or "").encode()))
    for (lang, _), (_, s) in ways.items():
        at = order.index(lang)
        s.append(([tops[x] for x in order[:at]], [tops[x] for x in order[at + 1:]]))
    return hashed(*(tops[x] for x in order)) if tops else None, tops, ways


def check(documents, leaf, current):
    got = merkle.verify(documents, "doc_id", "lang", leaf, current).collect()
    rows = [tuple(r) for r in documents.select("doc_id", "lang", leaf, current).collect()]
    root, tops, ways = plain(rows)
    want = []
    for (lang, _), ((doc_id, _, digest, now), siblings) in ways.items():
        folded = now
        for left, right in siblings:
            folded = hashed(*left, folded, *right)
        proof = hashed(*(x for left, right in siblings for x in left + right))
        want.append((doc_id, digest, tops[lang], root, proof, folded, folded == root))
    order = lambda rows: sorted(map(repr, rows))
    assert order(map(tuple, got)) == order(want)
    return got


def test_rows_are_verified(spark, monkeypatch):
    random.seed(3)
    sizes = {"en": 700, "de": 65, "": 64, "fr": 9, "é": 8, "it": 1, None: 3}
    rows = [(None if lang == "fr" and i == 4 else random.randrange(9_000) if lang == "de" else i, lang, random.choice([None, "", "Text", f"Né {i}"]), i, "x")
            for lang, n in sizes.items() for i in range(n)]
    rows += rows[:2]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, position long, digest string").repartition(5)
    digest = lambda text: merkle.leaf_digest(F.col("doc_id"), F.col("lang"), text)
    changed = F.when(F.col("position") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = check(documents, digest(F.col("text")), digest(changed))
    assert {r.verified for r in got} == {True, False} and len({r.root for r in got}) == 1
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "SUBTREE", 8)
    check(documents.filter("lang in ('en', 'it', 'fr')"), digest(F.col("text")), digest(changed))
    assert merkle.verify(documents.limit(0), "doc_id", "lang", digest(F.col("text")), digest(changed)).count() == 0


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "né")], "a long, b string, c string")
    assert row.select(merkle.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == hashed("1:7-3:né")
