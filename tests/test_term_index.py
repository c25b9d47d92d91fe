"""Large rule packs give the themes that compiled ones give; packs and texts are made up."""
import random

import pytest

from servicelens.operators import themes
from servicelens.operators.term_index import classify_by_index
from servicelens.plans.workspace import Workspace

WORDS = ["vpn", "c", "c++", "sap", "power", "bi", "e-mail", "über", "日本", "x_1", "++", "n/a", "[a]", "$5", "\\d"]


def both(lines, rules):
    key = ["source_table", "export_id", "line_no"]
    columns = [*key, "theme", "theme_score"]
    pack = themes.rule_pack_from_rows("p", [r.asDict() for r in rules.collect()])
    compiled = themes.classify(lines, pack).select(columns)
    return sorted(map(tuple, classify_by_index(lines, rules, "p").select(columns).collect())), sorted(map(tuple, compiled.collect()))


def test_made_up_packs(spark):
    random.seed(4)
    phrase = lambda n: random.choice([" ", " ", "\t", "-"]).join(random.choice(WORDS) for _ in range(n))
    rules = [(i, "p", f"theme {i % 7}", i % 7 // 2, random.choice([str, str.upper])(phrase(random.choice([1, 1, 2, 3]))), i % 6 == 0) for i in range(150)]
    rules += [(900, "p", "theme 1", 0, " ", False), (901, "other", "elsewhere", 0, "vpn", False)]
    rules = spark.createDataFrame(rules, "rule_id long, pack_id string, theme string, theme_rank int, term string, is_negative boolean")
    lines = [("t", i % 3, i, random.choice(["", phrase(6), phrase(12).replace("-", "\xa0"), phrase(3) + "s"])) for i in range(400)]
    lines = spark.createDataFrame(lines + lines[:5], "source_table string, export_id long, line_no long, text string")
    got, want = both(lines, rules.filter("pack_id = 'p'"))
    assert got == want and len({r[3] for r in got}) > 4
    assert {r[3] for r in both(lines, rules.limit(0))[0]} == {themes.OTHER_THEME}


def test_large_packs_are_indexed(spark, data_root, monkeypatch):
    compiled = Workspace(spark, f"{data_root}/sf0.001").classified
    monkeypatch.setattr("servicelens.operators.themes.MAX_COMPILED_TERMS", 10)
    indexed = Workspace(spark, f"{data_root}/sf0.001").classified
    assert compiled.count() == indexed.count() and compiled.exceptAll(indexed.select(compiled.columns)).count() == 0
    monkeypatch.setattr("servicelens.operators.themes.MAX_PACK_TERMS", 10)
    with pytest.raises(ValueError):
        themes.load_rule_pack(Workspace(spark, f"{data_root}/sf0.001").tables.theme_rules)
