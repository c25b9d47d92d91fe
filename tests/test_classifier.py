import re

from pyspark.sql import functions as F
from servicelens.operators.themes import OTHER_THEME, TermFinder, classify, rule_pack_from_rows, score_themes
from servicelens.plans.workspace import GivenLines

# A small made-up rule pack: ranks decide ties, negatives subtract.
RULES = [
    (1, "Access", 1, "password", False), (2, "Access", 1, "log  in", False), (3, "Access", 1, "sso", False),
    (4, "Software", 2, "crash", False), (5, "Software", 2, "laptop", True), (6, "Software", 2, "Wi-Fi", False),
    (7, "Hardware", 3, "laptop", False), (8, "Hardware", 3, "docking station", False),
    (9, "Data", 4, "bi", False), (10, "Data", 4, "power bi", False), (11, "Data", 4, "café", False),
]

# Made-up ticket texts, including odd ones: empty, repeated terms, word-edge cases.
TEXTS = [
    "password reset and log in fails", "crash on laptop", "crashing app", "laptop dock",
    "the docking station is dead", "power bi report", "wi-fi drops; wi-fi again", "log in", "",
    "ssorry", "sso_x", "_sso", "café au lait", "cafés", "laptop password crash", "bi bi bi", "xyz", "log in log in",
]


def brute_force(text: str):
    """Reference scorer written with Python's Unicode regex, term by term."""
    scores = {}
    for rule_id, theme, rank, term, neg in RULES:
        t = re.sub(r"\s+", " ", term.strip().lower())
        pattern = r"(?<!\w)" + r"\s+".join(re.escape(p) for p in t.split(" ")) + r"(?!\w)"
        hit = re.search(pattern, text) is not None
        s = scores.setdefault(theme, {"rank": rank, "pos": set(), "neg": set()})
        if hit:
            s["neg" if neg else "pos"].add(t)
    best = max(scores.items(), key=lambda kv: (len(kv[1]["pos"]) - len(kv[1]["neg"]), -kv[1]["rank"]))
    score = len(best[1]["pos"]) - len(best[1]["neg"])
    return (best[0], score) if score > 0 else (OTHER_THEME, 0)


def test_classifier_matches_brute_force(spark):
    pack = rule_pack_from_rows("p", [dict(rule_id=a, theme=b, theme_rank=c, term=d, is_negative=e)
                                     for a, b, c, d, e in RULES])
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    got = {r["id"]: (r["theme"], r["theme_score"]) for r in classify(df, pack).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == brute_force(t), t


def test_score_themes_lists_distinct_matches(spark):
    pack = rule_pack_from_rows("p", [dict(rule_id=a, theme=b, theme_rank=c, term=d, is_negative=e)
                                     for a, b, c, d, e in RULES])
    df = spark.createDataFrame([(1, "power bi and bi, laptop crash")], "id int, text string")
    rows = {r["theme"]: r for r in score_themes(df, pack).collect()}
    assert rows["Data"]["matched"] == ["bi", "power bi"] and rows["Data"]["score"] == 2
    assert rows["Software"]["positive_hits"] == 1 and rows["Software"]["negative_hits"] == 1
    assert rows["Software"]["score"] == 0 and rows["Hardware"]["matched"] == ["laptop"]
    assert "Access" not in rows


def test_phrases_are_looked_for_only_if_their_words_occur():
    """Of 3,000 made-up phrases, only those whose words all occur are looked for."""
    finder = TermFinder([f"part {i} fails" for i in range(3000)] + ["c++", "vpn"])
    looked_for = []

    class Noted:
        def __init__(self, pattern):
            self.search = lambda text: looked_for.append(pattern.pattern) or pattern.search(text)

    finder.phrases = {word: [(term, needed, Noted(pattern)) for term, needed, pattern in found] for word, found in finder.phrases.items()}
    assert finder.find("the vpn part\t17  fails, part 18 works") == ["part 17 fails", "vpn"]
    assert len(looked_for) <= 2 and finder.find(None) == []


def test_classification_ignores_row_order(spark):
    pack = rule_pack_from_rows("p", [dict(rule_id=a, theme=b, theme_rank=c, term=d, is_negative=e)
                                     for a, b, c, d, e in RULES])
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 3)], "id int, text string")
    a = classify(df, pack).withColumn("t", F.col("id") % len(TEXTS)).groupBy("t").agg(
        F.countDistinct("theme").alias("n")).filter("n > 1").count()
    assert a == 0


def test_themes_alone_need_no_other_field(spark):
    """Themes are the same with all fields, but times and durations are not looked at for them."""
    # Made-up ticket lines.
    lines = spark.createDataFrame([(1, n, f"INC{n}", "2024-01-02 10:00:00", text) for n, text in enumerate(TEXTS, 2)],
                                  "export_id long, line_no long, number string, opened string, short_description string")
    rules = spark.createDataFrame([("default", *r) for r in RULES], "pack_id string, rule_id int, theme string, theme_rank int, term string, is_negative boolean")
    full, keys = (GivenLines(spark, {"ticket_rows": lines}, rules) for _ in range(2))
    keys.columns = ["source_table", "line_no"]
    wanted = ["source_table", "export_id", "line_no", "theme", "theme_score"]
    themed = sorted(keys.classified.select(*wanted).collect())
    assert themed == sorted(full.classified.select(*wanted).collect())
    assert len({r.theme for r in themed}) > 2
    assert "profile" not in vars(keys)
