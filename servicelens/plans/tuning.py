"""Jobs that help to maintain keyword rule packs, and to follow tickets over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.functions.numbers import round_half_even
from servicelens.functions.vocab import normalize_status
from servicelens.operators import current as C
from servicelens.operators import flow
from servicelens.operators.themes import DEFAULT_PACK, OTHER_THEME, RulePack, classify, load_rule_pack, tokens_expr
from servicelens.operators.tickets import raw
from servicelens.plans.workspace import Workspace

# Words in fewer unclassified tickets are withheld: they could show a single ticket's text.
MIN_TICKETS = 5


def snapshot_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """How long tickets stayed in each status, as far as successive exports show."""
    ws = Workspace(spark, root)
    lines = ws.mapped.select("export_id", "line_no", F.col(raw("ticket_id")).alias("ticket_id"), (~F.col("id_detected")).alias("id_synthetic"),
                             normalize_status(F.col(raw("status"))).alias("status"))
    return flow.status_stays(C.snapshot_rows(lines, ws.tables.exports))


def backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Whether each desk keeps up: tickets opened, closed and left open per month."""
    ws = Workspace(spark, root)
    return flow.monthly_backlog(C.latest_snapshots(C.snapshot_rows(ws.normalized, ws.tables.exports), ["status", "created", "resolved"]))


def theme_moves(lines: DataFrame, old: RulePack, new: RulePack) -> DataFrame:
    """Lines per pair of themes that two packs give, and their share of the old theme."""
    before = classify(lines.select("text"), old, keep_text=True).select("text", F.col("theme").alias("old_theme"))
    pairs = classify(before, new).groupBy("old_theme", F.col("theme").alias("new_theme")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("old_theme"))
    return pairs.withColumn("pct", round_half_even(100.0 * F.col("lines") / total, 1))


def compare_rule_packs(spark: SparkSession, root: str, old_pack_id: str = DEFAULT_PACK, new_pack_id: str = "strict") -> DataFrame:
    """Which tickets change theme when one rule pack replaces another."""
    ws = Workspace(spark, root)
    return theme_moves(ws.texts, *(load_rule_pack(ws.tables.theme_rules, pack) for pack in (old_pack_id, new_pack_id)))


def frequent_terms(tickets: DataFrame, pack: RulePack, min_tickets: int = MIN_TICKETS) -> DataFrame:
    """Words of unclassified tickets, with the tickets of other themes that hold them."""
    words = classify(tickets.select("text"), pack, keep_text=True).select(
        (F.col("theme") == OTHER_THEME).alias("other"), F.explode_outer(F.array_distinct(tokens_expr(F.col("text")))).alias("word"))
    counts = words.filter("word <> ''").groupBy("word").agg(F.count_if("other").alias("other_tickets"), F.count_if(~F.col("other")).alias("named_tickets"))
    return counts.filter(F.col("other_tickets") >= min_tickets).withColumn("in_pack", F.col("word").isin(pack.terms))


def unclassified_terms(spark: SparkSession, root: str, pack_id: str = DEFAULT_PACK) -> DataFrame:
    """Words that a rule pack may lack, counted over the latest snapshot of each ticket."""
    ws = Workspace(spark, root, pack_id)
    ids = ws.mapped.select("export_id", "line_no", F.col(raw("ticket_id")).alias("ticket_id"), (~F.col("id_detected")).alias("id_synthetic"))
    latest = C.latest_snapshots(C.snapshot_rows(ids, ws.tables.exports), []).select("export_id", "line_no")
    tickets = ws.texts.select("export_id", "line_no", "text").join(latest, ["export_id", "line_no"], "left_semi")
    return frequent_terms(tickets.dropDuplicates(["export_id", "line_no"]), ws.pack)
