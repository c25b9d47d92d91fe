"""Made-up words with planted misspellings, checked against all pairs."""
import random
import re
from collections import Counter

import numpy as np

from servicelens.llm import spellings


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, sizes = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        sizes[w] = len(others)
        forms[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, sizes[w], counts.get(forms[w])))
    return rows


def test_spellings_match_all_pairs(spark, odd_documents, monkeypatch):
    random.seed(5)
    letters = "abcdeÀÉéÿ×÷Z"
    stems = ["".join(random.choice(letters) for _ in range(random.choice([4, 5, 6, 9]))) for _ in range(60)] + ["aabbb", "aaaab", "x" * 300, "Zoé" * 40]
    words = []
    for k, stem in enumerate(stems):
        words += [stem] * (3 + k % 50)
        for _ in range(6):
            at, new = random.randrange(len(stem)), random.choice(letters)
            words += [random.choice([stem[:at] + stem[at + 1:], stem[:at] + new + stem[at:], stem[:at] + new + stem[at + 1:]])] * random.choice([2, 3, 5, 9])
    words += ["uuuuuu"] * 3 + ["uuuuuv"] * 6 + ["uuuuvv"] * 13 + ["uuuvvv"] * 26
    random.shuffle(words)
    texts = [random.choice([" ", "-", "1", "Ā", "日"]).join(words[i:i + 40]) for i in range(0, len(words), 40)]
    documents = odd_documents.unionByName(spark.createDataFrame([(50 + i, t, 0) for i, t in enumerate(texts)], odd_documents.schema)).repartition(5)
    want = plain([r.text for r in documents.collect()])
    got = spellings.group_spellings(documents)
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)
    assert any(r[1] and r[1] != r[2] for r in want)
    monkeypatch.setattr(spellings, "FILTER_BYTES", 32)  # filters that know nearly every edit
    assert set(map(tuple, spellings.group_spellings(documents).collect())) == want
    assert spellings.group_spellings(documents.limit(0)).count() == 0


def test_filter_holds_its_words_and_few_others():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 40_000).astype(np.uint64)
    bits = np.zeros(40_000 // spellings.WORDS_PER_BLOCK * spellings.LANES, np.uint32)
    np.bitwise_or.at(bits, *spellings.filter_flags(hashes, len(bits) // spellings.LANES))
    assert len(spellings.known(bits, hashes)) == len(hashes)
    assert len(spellings.known(bits, rng.integers(0, 1 << 63, 400_000).astype(np.uint64))) < 400
