"""All stages over made-up documents: nulls, copies, shared passages, and columns named like the stages' own."""
import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    random.seed(8)
    words = ["".join(random.choice("abcdefghij") for _ in range(6)) for _ in range(2_000)]
    prose = lambda n: [random.choice(words) for _ in range(n)]
    clean = [prose(200) for _ in range(60)]
    near = [[*clean[0][:100], "other", *clean[0][101:]] for _ in range(3)]
    item, shared = prose(25), prose(60)
    leaks = [prose(80) + item + prose(80) for _ in range(2)]
    holders = [prose(100) + shared + prose(100) for _ in range(2)]
    bad = [[w + "%%#" for w in prose(150)] for _ in range(60)]
    texts = [" ".join(t) for t in (*clean, clean[1], clean[1], *near, *leaks, *holders, *bad, prose(10))] + [None, "", "\n"]
    rows = [(i, t, "en", "web", len(t or ""), "mine", i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, _place int"
    documents = spark.createDataFrame(rows + [(None, *rows[5][1:])], schema)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in (*range(60), *range(69, 129))], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(left["quality rules"]) - {None} == set(range(69))
    kept = set(left["near duplicates"]) - {None}
    assert len(kept & {0, 62, 63, 64}) == len(kept & {1, 60, 61}) == 1 and {*range(2, 60)} - {5} <= kept
    assert [" ".join(shared) in left["repeated passages"][i].text for i in (67, 68)] == [False, False]
    assert set(left["near duplicates"]) - set(left["benchmark passages"]) == {65, 66}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left["benchmark passages"])
