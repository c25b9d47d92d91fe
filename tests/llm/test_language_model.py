import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from servicelens.llm import language_model as lm


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def brute_force(train, texts):
    """The same smoothing with plain dictionaries."""
    pairs, single = Counter(), Counter()
    for text in train:
        before = "<start>"
        for word in words(text):
            pairs[before, word] += 1
            single[word] += 1
            before = word
    frequencies = lambda c: [sum(v == k for v in c.values()) for k in range(1, 5)]
    follows = Counter(w for _, w in pairs)
    top, low = lm.estimate_discounts(frequencies(pairs)), lm.estimate_discounts(frequencies(follows))
    after = defaultdict(list)
    for (before, _), count in pairs.items():
        after[before].append(count)
    cut = lambda count, table: table[min(count, 3) - 1] if count else 0
    rest = sum(cut(c, low) for c in follows.values()) / len(pairs)
    for text in texts:
        score = base = 0.0
        before = "<start>"
        for word in words(text):
            lower = (follows[word] - cut(follows[word], low)) / len(pairs) + rest / (len(single) + 1)
            total, count = sum(after[before]), pairs[before, word]
            free = sum(cut(c, top) for c in after[before]) / total if total else 1
            score += math.log10((count - cut(count, top)) / max(total, 1) + free * lower)
            base += math.log10((single[word] + 1) / (single.total() + len(single) + 1))
            before = word
        yield len(words(text)), sum(w in single for w in words(text)), base, score


def test_scores_match_brute_force(spark, odd_documents):
    texts = ["The cat sat on the mat", "the CAT ran", "a dog sat on a cat", "the mat", "dog dog dog dog", "a b c a b d a b c"] * 3
    more = spark.createDataFrame([(100 + i, t, 0) for i, t in enumerate(texts)], odd_documents.schema)
    documents = odd_documents.unionByName(more)
    rows = documents.collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    train = [r.text for r in rows if not held(r.doc_id)]
    model = lm.train(documents.filter(~lm.held_out(documents["doc_id"])))
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.held_out), (r.n_tokens, r.n_known, r.base_score, r.score), r.train_tokens)
                 for r in lm.score_documents(documents, model).collect())
    want = sorted(((r.doc_id is None, r.doc_id or 0, held(r.doc_id)), values) for r, values in zip(rows, brute_force(train, [r.text for r in rows])))
    assert {x[2] for x in got} == {sum(len(words(t)) for t in train)}
    for (key, ours, _), (other, theirs) in zip(got, want):
        assert key == other and np.allclose(ours, theirs, rtol=1e-9)



def test_model_beats_single_words_on_held_out_text(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = lm.train(documents.filter(~lm.held_out(documents["doc_id"])))
    scored = lm.perplexity(lm.score_documents(documents, model)).filter("held_out")
    row = scored.selectExpr("sum(score) AS score", "sum(base_score) AS base", "min(perplexity) AS least").first()
    assert row.score > row.base and row.least > 1
    nothing = lm.train(documents.limit(0))
    assert lm.score_documents(documents.limit(3), nothing).filter("n_known = 0 AND score IS NOT NULL").count() == 3
