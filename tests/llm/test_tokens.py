import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicelens.llm import id_store, packing, prefix_tokens
from servicelens.llm.units import load_tokenizer


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def byte_file(tokenizers_folder):
    return f"{tokenizers_folder}/byte_bpe_50k.json"


def test_every_prefix_has_the_tokenizers_count(byte_file):
    counter, tokenizer = prefix_tokens.PrefixCounter(byte_file), load_tokenizer(byte_file)
    random.seed(5)
    letters = [*"ab 'rel\n\t\xa0.1<|é日", "<|endoftext|>", "  ", "'ll"]
    for _ in range(60):
        text = "".join(random.choice(letters) for _ in range(25))
        got = np.cumsum(counter.steps(text), dtype=int).tolist()
        assert got == [len(tokenizer.encode(text[:k + 1], add_special_tokens=False).ids) for k in range(len(text))]


def test_document_counts_and_truncation(odd_documents, byte_file):
    tokenizer = load_tokenizer(byte_file)
    got = prefix_tokens.document_token_counts(odd_documents, byte_file)
    texts = sorted((r.text or "" for r in odd_documents.collect()))
    want = sorted((len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for t in texts)
    assert sorted((r.n_bytes, r.n_tokens) for r in got.collect()) == want
    cut = prefix_tokens.truncate_to_budget(
        odd_documents.withColumn("steps", prefix_tokens.prefix_counts(F.col("text"), byte_file)["steps"]), 7)
    sizes = [len(tokenizer.encode(r.text, add_special_tokens=False).ids) for r in cut.collect() if r.text is not None]
    assert max(sizes) == 7


def test_id_shards_round_trip(spark, odd_documents, byte_file):
    tokenizer = load_tokenizer(byte_file)
    rows = id_store.read_ids(spark, id_store.write_ids(odd_documents, byte_file)).collect()
    want = sorted(((r.doc_id is not None, r.doc_id or 0), tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0])
                  for r in odd_documents.collect())
    got = sorted(rows, key=lambda r: r.start)
    assert [((r.doc_id is not None, r.doc_id or 0), r.ids) for r in got] == want
    start = 0
    for row in got:
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(row.ids), crc(row.ids))
        start += row.n_tokens
    assert id_store.read_ids(spark, id_store.write_ids(odd_documents.limit(0), byte_file)).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [1, 1, 1, 9000], list(range(2000)), [3, 700, 70_000, 7_000_000]])
def test_boundaries_select(values):
    bounds = id_store.Boundaries.encode(np.array(values))
    assert bounds.all().tolist() == values and [bounds.select(i) for i in range(len(values))] == values


def test_packing_is_complete_and_gapless(odd_documents, tokenizers_folder):
    path = f"{tokenizers_folder}/word_bpe_49k.json"
    tokenizer = load_tokenizer(path)
    rows = packing.pack_documents(odd_documents, path, capacity=256).collect()
    ids = [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in odd_documents.collect()]
    assert sorted(r.ids_crc32 for r in rows) == sorted(crc(x[i:i + 256]) for x in ids for i in range(0, len(x), 256))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert packing.pack_documents(odd_documents.limit(0), path).count() == 0


def test_packing_is_near_the_lower_bound():
    lengths = -np.sort(-np.random.default_rng(3).integers(1, 257, 5_000))
    bins, _ = packing.place(lengths, 256)
    assert np.bincount(bins, lengths).max() <= 256
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 256 + 1


def test_packing_keeps_large_ids_beside_a_null_one(spark, tokenizers_folder):
    ids = [None, *range(2 ** 53 + 1, 2 ** 53 + 6)]
    documents = spark.createDataFrame([(i, "made-up text") for i in ids], "doc_id long, text string")
    rows = packing.pack_documents(documents, f"{tokenizers_folder}/word_bpe_49k.json").collect()
    assert {r.doc_id for r in rows} == set(ids) and len(rows) == len(ids)
