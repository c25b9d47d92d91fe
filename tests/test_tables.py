"""Laws over the sample tables (smallest scale)."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from servicelens.operators import summaries as S
from servicelens.plans import analysis, history, lines
from servicelens.plans.workspace import Workspace


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_every_line_is_kept(spark, root):
    ws = Workspace(spark, root)
    n = ws.tables.ticket_rows.count() + ws.tables.tracker_issues.count()
    assert ws.classified.count() == n
    assert ws.classified.select("source_table", "export_id", "line_no").distinct().count() == n


def test_theme_counts_add_up_and_positions_are_dense(spark, root):
    ts = analysis.theme_summary(spark, root)
    ws = Workspace(spark, root)
    per_export = ts.groupBy("export_id").agg(F.sum("count").alias("s"), F.count(F.lit(1)).alias("k"),
                                            F.max("position").alias("p"))
    lines_ = S.line_counts(ws.classified)
    bad = per_export.join(lines_, "export_id").filter((F.col("s") != F.col("lines")) | (F.col("k") != F.col("p")))
    assert bad.count() == 0


def test_pareto_ends_at_one_hundred(spark, root):
    p = analysis.pareto(spark, root)
    last = p.groupBy("export_id", "dimension").agg(F.max_by("cumulative_pct", "rank").alias("c"))
    assert last.filter(F.col("c") != 100.0).count() == 0


def test_history_positions(spark, root):
    h = history.history_query(spark, root).orderBy("position").collect()
    assert [r["position"] for r in h] == list(range(1, len(h) + 1))
    keys = [(r["recorded_at"], r["run_id"]) for r in h]
    assert keys == sorted(keys, reverse=True)


def test_fingerprint_matches_serialised_pack(spark, root):
    rules = Workspace(spark, root).tables.theme_rules.collect()
    got = {r["pack_id"]: r["fingerprint"] for r in lines.rule_pack_fingerprint(spark, root).collect()}
    for pack in {r["pack_id"] for r in rules}:
        rows = sorted((r for r in rules if r["pack_id"] == pack), key=lambda r: r["rule_id"])
        themes = sorted({(r["theme_rank"], r["theme"]) for r in rows})
        doc = [{"keywords": [r["term"] for r in rows if r["theme"] == t and not r["is_negative"]],
                "negatives": [r["term"] for r in rows if r["theme"] == t and r["is_negative"]], "theme": t}
               for _, t in themes]
        text = json.dumps(doc, separators=(",", ":"), ensure_ascii=False)
        assert got[pack] == hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def test_no_ticket_text_in_evidence(spark, root):
    ev = analysis.evidence_packet(spark, root)
    assert set(ev.columns) == {"export_id", "quality_score", "quality_grade", "fields_detected",
                               "median_mttr_hours", "addressable_tickets", "deflectable_low",
                               "deflectable_high", "top_themes", "top_backlog"}
