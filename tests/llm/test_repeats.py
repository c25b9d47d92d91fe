import hashlib
import random

import numpy as np
import pytest

from servicelens.llm import repeats
from servicelens.llm.suffix_array import suffix_array


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_suffix_array_equals_sorting(letters):
    random.seed(letters)
    for size in [*range(12), 40, 90]:
        text = [random.randrange(letters) for _ in range(size)]
        assert suffix_array(np.array(text, int)).tolist() == sorted(range(size), key=lambda i: text[i:])


def brute_force(texts):
    seen = {}
    raws = [(t or "").encode() for t in texts]
    for raw in raws:
        for i in range(len(raw) - 199):
            seen[raw[i:i + 200]] = seen.get(raw[i:i + 200], 0) + 1
    for raw in raws:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 199):
            if seen[raw[i:i + 200]] > 1:
                gone[i:i + 200] = True
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        yield len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest()


def test_report_matches_brute_force(spark):
    """Made-up texts: passages around the limit, edits, overlaps, copies, runs of one letter."""
    random.seed(11)
    letters = lambda n: "".join(random.choice("abcdefgh é日") for _ in range(n))
    shared = [letters(n) for n in (150, 185, 199, 200, 201, 260, 700)]
    texts = [None, "", letters(150), "x" * 450, "x" * 199, "ab" * 300]
    for _ in range(60):
        text = "".join(random.choice([letters(random.randrange(90)), random.choice(shared)]) for _ in range(5))
        texts.append(text)
        if random.random() < 0.3:
            at = random.randrange(len(text) + 1)
            texts.append(text[:at] + "#" + text[at:])
    texts += texts[10:13]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = [tuple(r)[1:] for r in sorted(repeats.removal_report(df).collect())]
    assert got == list(brute_force(texts))


def test_removal_keeps_other_columns(spark):
    text = "0123456789" * 3 + "unique text around a passage. " * 9
    df = spark.createDataFrame([(1, "é" + text, 5), (2, text + "end", 6), (3, None, 7), (4, "short", 8)], "doc_id long, text string, node long")
    out = {r.doc_id: r for r in repeats.remove_repeats(df).collect()}
    assert out[1].text == "é" and out[2].text == "end" and out[3].text is None and out[4].text == "short" and out[1].node == 5
    assert repeats.remove_repeats(df.limit(0)).count() == 0
