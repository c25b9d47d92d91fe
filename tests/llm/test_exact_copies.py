"""Made-up texts with copies, nulls, white space and repeated rows."""
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from servicelens.llm import exact_copies


def test_copies_match_brute_force(spark, odd_documents):
    random.seed(1)
    texts = ["same  text\n" if i % 3 else random.choice(["same text ", "\x0b", " ", f"text {i % 40}", f"only {i}", "no\xa0break"]) for i in range(600)]
    documents = odd_documents.unionByName(spark.createDataFrame([(900 - i, t, 0) for i, t in enumerate(texts)], odd_documents.schema))
    groups = defaultdict(list)
    for r in documents.collect():
        groups[re.sub(r"[ \t-\r]+", " ", r.text or "")].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        known = sorted(i for i in ids if i is not None)
        for place, i in enumerate(known + [None] * (len(ids) - len(known))):
            want[i, known[0] if known else None, len(ids), place == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    for counters in (1, 3, 10_000):
        assert Counter(map(tuple, exact_copies.find_copies(documents, counters=counters).collect())) == want
    left = exact_copies.without_copies(documents)
    assert left.columns == documents.columns and left.count() == len(groups)
    assert exact_copies.find_copies(documents.limit(0)).count() == 0


def test_counters_hold_every_frequent_digest(spark):
    rng = np.random.default_rng(2)
    values = [str(int(v)).encode() for v in rng.zipf(1.3, 30_000) % 5_000]
    batches = [pa.record_batch({"digest": pa.array(values[i:i + 700], pa.binary())}) for i in range(0, len(values), 700)]
    true, held = Counter(values), exact_copies.count_frequent(iter(batches), 50)
    counts = dict(zip(held["digest"].to_pylist(), held["n"].to_pylist()))
    assert len(counts) <= 50 and all(true[v] - len(values) / 51 <= counts.get(v, 0) <= true[v] for v in true)
    digests = spark.createDataFrame([(v,) for v in values], "digest binary").repartition(7)
    found = {bytes(r.digest) for r in exact_copies.frequent_digests(digests, 50).collect()}
    assert len(found) <= 50 and {v for v, n in true.items() if n > 2 * len(values) / 51} <= found
