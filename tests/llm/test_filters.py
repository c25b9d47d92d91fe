"""Made-up documents, labels, pages and benchmark items."""
import random

import numpy as np
from pyspark.sql import functions as F

from servicelens.llm import decontamination, near_duplicates, quality_rules, url_filter

random.seed(4)
VOCABULARY = ["".join(random.choice("abcdefghij") for _ in range(6)) for _ in range(900)]


def prose(n):
    return [random.choice(VOCABULARY) for _ in range(n)]


def test_rules_find_bad_texts_and_spare_good_ones():
    rng = np.random.default_rng(1)
    stats = {"symbols": rng.random(4_000), "upper": rng.random(4_000), "noise": rng.random(4_000)}
    bad = (stats["symbols"] > 0.8) | (stats["upper"] > 0.9)
    rules = quality_rules.fit_rules(stats, bad)
    fresh = {k: rng.random(4_000) for k in stats}
    truth, found = (fresh["symbols"] > 0.8) | (fresh["upper"] > 0.9), np.any([r.covers(fresh) for r in rules], axis=0)
    assert (found & truth).sum() > 0.9 * truth.sum() and (found & ~truth).sum() < 0.05 * (~truth).sum()
    assert quality_rules.fit_rules(stats, np.zeros(4_000, bool)) == []


def test_judging_documents(spark, odd_documents):
    rows = [(100 + i, " ".join(prose(60) if i % 2 else [w + "%%%" for w in prose(60)]), 0) for i in range(120)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    labels = spark.createDataFrame([(100 + i, i % 2) for i in range(80)] + [(None, 0), (1, None)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge(documents, quality_rules.learn_rules(documents, labels)).collect() if r.doc_id is not None}
    assert all(judged[100 + i].kept == (i % 2 == 1) for i in range(120))
    assert judged[0].base_failed and judged[7].quality_counts.n_repeat_words == 80_000 and not judged[7].kept
    counts = judged[6].quality_counts
    assert (counts.n_words, counts.n_lines, counts.n_dup_lines) == (6, 2, 0)
    assert quality_rules.learn_rules(documents, labels.limit(0)) == []
    own = documents.selectExpr("*", "'mine' AS kept", "7 AS Base_Failed")
    rules = quality_rules.learn_rules(documents, labels)
    kept = quality_rules.keep_good(own, rules)
    assert kept.columns == own.columns and {(r.kept, r.Base_Failed) for r in kept.collect()} == {("mine", 7)}
    assert kept.count() == quality_rules.judge(documents, rules).filter("kept").count() == 60


def test_url_verdicts(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "block"))
    text = " ".join(["green garden", "casino", "winner", "flower shop", "example"] * 30)
    urls = ["https://www.example.org/es/1", "http://Example.ORG/en?q=1", "http://a.com/fr/x#y", "http://greengarden.net/en/1", "http://casinowinner.net/en/2",
            "http://flowershop.net/", "http://bestwinner.net/en/3", None, "no scheme", "http://", "http://casinowinner.net/en/2"]
    pages = spark.createDataFrame([(i, u, text, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].rule, got[i].verdict) for i in range(3)] == [("example.org/es/", "block"), ("org/", "allow"), ("com/fr/", "block")]
    assert [got[i].verdict for i in (3, 4, 5, 7, 8, 9, 10)] == ["allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert (got[1].host, got[1].path, got[7].host, got[9].path) == ("example.org", "/en", "", "")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_hosts_without_letters_are_judged_by_their_path(spark):
    text = " ".join(["green garden", "casino", "winner"] * 30)
    urls = [f"http://casinowinner{i}.net/jackpot/{i}" for i in range(9)] + [f"http://greengarden{i}.net/roses/{i}" for i in range(9)]
    urls += ["http://192.0.2.7/jackpot/1", "http://192.0.2.7/roses/1", "http://казино/jackpot", "http://192.0.2.8/", None]
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = [r.verdict for r in url_filter.judge_urls(pages, ()).orderBy("page_id").collect()]
    assert got == ["block"] * 9 + ["allow"] * 9 + ["block", "allow", "block", "allow", "allow"]


def test_best_split():
    scores = {w: -3.0 for w in ("spam", "farm", "far", "ms", "pam")}
    assert url_filter.best_split("spamfarm", scores, -20.0) == ["spam", "farm"]
    assert url_filter.best_split("", scores, -20.0) == []


def test_leaks_with_changed_words(spark, odd_documents):
    item = prose(30)
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [prose(80) + item + prose(20), prose(10) + changed + prose(50), [w.upper() for w in item], prose(200), item[:8] + prose(60), prose(90)]
    rows = [(200 + i, " ".join(t), 0) for i, t in enumerate(texts)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows + rows[:1], odd_documents.schema))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words"), (5, " ".join(item))], "item_id long, text string")
    got = decontamination.find_leaks(documents, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(200, 1), (200, 1), (200, 5), (200, 5), (201, 1), (201, 5), (202, 1), (202, 5)]
    assert {(r.first_word, r.n_words, r.n_equal) for r in got if r.doc_id == 200} == {(80, 30, 30)}
    assert decontamination.without_leaks(documents, items).count() == documents.count() - 4
    assert decontamination.find_leaks(documents, items.limit(0)).count() == 0


def test_leaks_with_several_changed_words(spark):
    """Made-up items of 7 to 27 words, with a word changed at each of the given places."""
    cases = [(15, (9, 12)), (15, (3, 7, 11)), (13, (3, 6, 9)), (20, (4, 8, 12, 15)), (27, (5, 9, 13, 17, 21)), (10, (4,)), (7, (6,)), (7, (0,)), (6, ())]
    too_far = [(15, (2, 4, 6, 8, 10, 12)), (10, (3, 6)), (6, (2,))]
    items, texts = [], []
    for i, (size, places) in enumerate(cases + too_far):
        item = prose(size)
        items.append((i, " ".join(item)))
        texts.append((i, " ".join(prose(30) + ["changed" if k in places else w for k, w in enumerate(item)] + prose(30))))
    got = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i) for i in range(len(cases))]


def best_match(text, item, min_words=10):
    """Equal words of the best stretch over all ways to lay a made-up item on a text, 0 if none counts."""
    need = min(min_words, len(item) - 1) if len(item) >= 7 else len(item)
    best = 0
    for shift in range(1 - len(item), len(text)):
        same = [0 <= i + shift < len(text) and text[i + shift] == w for i, w in enumerate(item)]
        for a in range(len(item)):
            for b in range(a + 1, len(item) + 1):
                equal = sum(same[a:b])
                if equal >= max(1, need) and equal >= 3 * (b - a - equal):
                    best = max(best, equal)
    return best


def test_leaks_match_brute_force(spark):
    few = VOCABULARY[:40]
    items = [[random.choice(few) for _ in range(n)] for n in (1, 2, 3, 4, 5, 6, 7, 9, 12, 15, 15, 20)]
    texts = []
    for i in range(60):
        item = list(items[i % len(items)])
        for _ in range(i // 12 if len(item) > 6 else i // 30):
            item[random.randrange(len(item))] = "changed"
        texts.append([random.choice(few) for _ in range(i % 7)] + item + [random.choice(few) for _ in range(i % 5)])
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if best_match(t, item)}
    as_rows = lambda lists, column: spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(lists)], f"{column} long, text string")
    got = decontamination.find_leaks(as_rows(texts, "doc_id"), as_rows(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert {i for _, i in want} == set(range(len(items)))


def test_best_stretch_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(400):
        same = rng.random(rng.integers(7, 30)) < 0.75
        item = np.arange(len(same))
        gains = {(a, b): same[a:b].sum() - 3 * (~same[a:b]).sum() for b in range(len(same) + 1) for a in range(b) if same[a:b].sum() >= 10}
        most = max(gains.values(), default=-1)
        first, size, equal = decontamination.best_stretch(np.where(same, item, -1), item, 0, 10)
        assert size == 0 if most < 0 else gains[first, first + size] == most and equal == same[first:first + size].sum()


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(spark, odd_documents):
    base = [prose(120) for _ in range(6)]
    texts = []
    for k in range(150):
        text = list(base[k % 6])
        for _ in range(random.randrange(5)):
            text[random.randrange(120)] = random.choice(VOCABULARY)
        texts.append(" ".join(text))
    rows = [(300 + i, t, 0) for i, t in enumerate(texts)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    every = documents.collect()
    sets = {r.text or "": shingle_set(r.text) for r in every}
    similar = lambda a, b: a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0
    links = {a: sum(similar(a, b) for b in sets) for a in sets}
    got = near_duplicates.near_duplicates(documents)
    text_of = {r.doc_id: r.text or "" for r in every}
    rows = got.filter("doc_id is not null").collect()
    assert got.count() == len(every) and all(r.n_links == links[text_of[r.doc_id]] for r in rows)
    class_of = {r.doc_id: r.class_id for r in rows}
    assert all(class_of[300 + i] == class_of[300 + j] for i in range(150) for j in range(i) if similar(texts[i], texts[j]))
    assert class_of[3] == class_of[4] == 3 and class_of[0] == class_of[1] == 0
    kept = near_duplicates.keep_one(documents.coalesce(1).orderBy("doc_id"))
    assert kept.count() == got.select("class_id").distinct().count()
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_kept_documents_survive_a_new_split_of_the_files(spark, tmp_path):
    """Spark deals files out by the cores it has, which may change between two jobs."""
    texts = [" ".join(prose(40)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts + texts[:50])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/documents")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1k")
        kept = near_duplicates.keep_one(spark.read.parquet(f"{tmp_path}/documents"))
        spark.conf.set(setting, "1g")
        assert sorted(r.text for r in kept.collect()) == sorted(texts)
    finally:
        spark.conf.set(setting, before)
