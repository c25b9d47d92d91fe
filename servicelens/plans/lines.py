"""Line-level jobs: mapping, cleaning, parsing and classifying every export line.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; all of them are narrow, per-line stages (the timestamp and duration
jobs add one small per-export profile).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions.numbers import parse_nonnegative_whole
from servicelens.functions.text import clean_feedback_text, clean_text, safe_cell
from servicelens.functions.vocab import normalize_priority as priority_expr
from servicelens.functions.vocab import normalize_status as status_expr
from servicelens.functions.vocab import parse_flag
from servicelens.operators import headers as H
from servicelens.operators import quality as Q
from servicelens.operators import themes as TH
from servicelens.operators.tickets import NORMALIZED_COLUMNS
from servicelens.plans.workspace import Workspace

LINE_KEY = ["source_table", "export_id", "line_no"]
# ticket_rows columns cleaned by the free-text rules.
CLEAN_TEXT_COLUMNS = ["category", "subcategory", "assignment_group", "configuration_item",
                      "short_description", "description", "department", "requested_by"]
SAFE_CELL_COLUMNS = ["category", "short_description", "description", "requested_by"]


def map_headers(spark: SparkSession, root: str) -> DataFrame:
    """Which header of each layout feeds each canonical field."""
    return H.map_headers(spark, Workspace(spark, root).layouts)


def normalize_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The canonical ticket table of both layouts, one row per line."""
    return Workspace(spark, root).normalized.select(*NORMALIZED_COLUMNS)


def classification_text(spark: SparkSession, root: str) -> DataFrame:
    """The lower-case text the theme rules are matched against."""
    return Workspace(spark, root).normalized.select(*LINE_KEY, "text")


def score_themes(spark: SparkSession, root: str, pack_id: str = TH.DEFAULT_PACK) -> DataFrame:
    """Per line and theme with a matching term: keyword and negative hits,
    score and matched keywords."""
    ws = Workspace(spark, root, pack_id)
    lines = ws.normalized.select(*LINE_KEY, "text")
    return TH.score_themes(lines, ws.pack).select(
        *LINE_KEY, "theme", "positive_hits", "negative_hits", "score", "matched")


def classify_tickets(spark: SparkSession, root: str, pack_id: str = TH.DEFAULT_PACK) -> DataFrame:
    """The single best theme of each line under a rule pack."""
    ws = Workspace(spark, root, pack_id, columns=["source_table", "line_no"])
    return ws.classified.select(*LINE_KEY, "theme", "theme_score")


def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed label and text cells of standard exports, null-like values as null."""
    rows = Workspace(spark, root).tables.ticket_rows
    return rows.select("export_id", "line_no", *[clean_text(F.col(c)).alias(c) for c in CLEAN_TEXT_COLUMNS])


def _raw_cells(ws: Workspace, field: str) -> DataFrame:
    parts = []
    for name, df in ws.layouts.items():
        header = ws.mappings[name].header(field)
        cell = F.col(f"`{header}`") if header else F.lit(None).cast("string")
        parts.append(df.select(F.lit(name).alias("source_table"), "export_id", "line_no", cell.alias("raw")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def normalize_priority(spark: SparkSession, root: str) -> DataFrame:
    """Priority spellings of both layouts mapped onto P1-P5."""
    cells = _raw_cells(Workspace(spark, root), "priority")
    return cells.select(*LINE_KEY, "raw", priority_expr(F.col("raw")).alias("priority"))


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """Status spellings of both layouts mapped onto the standard statuses."""
    cells = _raw_cells(Workspace(spark, root), "status")
    return cells.select(*LINE_KEY, "raw", status_expr(F.col("raw")).alias("status"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Opened/created and resolved times with the format chosen per export and column."""
    ws = Workspace(spark, root)
    parsed = ws.normalized.select(*LINE_KEY, "created", "resolved")
    return parsed.join(ws.profile.select("source_table", "export_id", "created_format", "resolved_format"),
                       ["source_table", "export_id"], "left").select(
        *LINE_KEY, "created", "resolved", "created_format", "resolved_format")


def resolution_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours to resolve per line and the source the export's hours come from."""
    return Workspace(spark, root).normalized.select(*LINE_KEY, "mttr_hours", "mttr_source")


def parse_feedback_flags(spark: SparkSession, root: str) -> DataFrame:
    rows = Workspace(spark, root).tables.ticket_rows
    return rows.select("export_id", "line_no", *[parse_flag(F.col(f)).alias(f) for f in H.FLAG_FIELDS])


def parse_reopen_count(spark: SparkSession, root: str) -> DataFrame:
    rows = Workspace(spark, root).tables.ticket_rows
    return rows.select("export_id", "line_no", parse_nonnegative_whole(F.col("reopen_count")).alias("reopen_count"))


def parse_feedback_text(spark: SparkSession, root: str) -> DataFrame:
    rows = Workspace(spark, root).tables.ticket_rows
    return rows.select("export_id", "line_no", clean_feedback_text(F.col("pilot_id")).alias("pilot_id"),
                       clean_feedback_text(F.col("treatment_group")).alias("treatment_group"))


def export_safe_cells(spark: SparkSession, root: str) -> DataFrame:
    """Text cells made safe for spreadsheet tools."""
    rows = Workspace(spark, root).tables.ticket_rows
    return rows.select("export_id", "line_no", *[safe_cell(F.col(c)).alias(c) for c in SAFE_CELL_COLUMNS])


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Null tokens, empty rows and empty columns per export of both layouts."""
    ws = Workspace(spark, root)
    parts = [Q.clean_table_profile(df) for df in ws.layouts.values()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Lines each rule term matches, and how many of them its theme wins.

    Every distinct term of every pack is matched once per line, the line's
    winning theme under each pack is attached, and the matches are exploded and
    counted. The counts are grouped by (pack, term, winner), a small key set, so
    they combine on the map side.
    """
    ws = Workspace(spark, root)
    rules = ws.tables.theme_rules
    packs = [r["pack_id"] for r in rules.select("pack_id").distinct().collect()]
    lines = ws.texts.select("text")
    all_terms: set[str] = set()
    winners = []
    for p in sorted(packs):
        pack = TH.load_rule_pack(rules, p)
        all_terms.update(pack.terms)
        lines = TH.classify(lines, pack, keep_text=True).withColumnRenamed("theme", f"_win_{p}") \
            .drop("theme_score")
        winners.append(F.struct(F.lit(p).alias("pack_id"), F.col(f"_win_{p}").alias("winner")))
    per_line = TH.matched_any_terms(lines, sorted(all_terms)).select("_terms", F.array(*winners).alias("_w"))
    # The outer forms keep the optimizer from matching every line once more, to drop those without a term first.
    matched = per_line.select(F.explode_outer("_terms").alias("term_key"), "_w").filter("term_key is not null") \
        .select("term_key", F.inline_outer("_w"))
    counts = matched.groupBy("pack_id", "term_key", "winner").agg(F.count(F.lit(1)).alias("_n"))
    norm = F.lower(F.regexp_replace(F.trim(F.col("term")), "\\s+", " "))
    rule_rows = rules.select("rule_id", "pack_id", "theme", "term", "is_negative", norm.alias("term_key"))
    j = rule_rows.join(counts, ["pack_id", "term_key"], "left")
    agg = j.groupBy("rule_id", "pack_id", "theme", "term", "is_negative").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines_matched"),
        F.coalesce(F.sum(F.when(F.col("winner") == F.col("theme"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("lines_won"))
    return agg


def rule_pack_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return pack_fingerprints(Workspace(spark, root).tables.theme_rules)


def pack_fingerprints(rules: DataFrame) -> DataFrame:
    """First 16 hex digits of the SHA-256 of each pack's canonical JSON form."""
    per_theme = rules.groupBy("pack_id", "theme", "theme_rank").agg(
        F.array_sort(F.collect_list(F.struct("rule_id", "term", "is_negative"))).alias("_terms"),
        F.count(F.lit(1)).alias("_n"))
    obj = F.to_json(F.struct(
        F.transform(F.filter("_terms", lambda t: ~t["is_negative"]), lambda t: t["term"]).alias("keywords"),
        F.transform(F.filter("_terms", lambda t: t["is_negative"]), lambda t: t["term"]).alias("negatives"),
        F.col("theme").alias("theme")))
    per_theme = per_theme.select("pack_id", "theme", "theme_rank", "_n", obj.alias("_json"))
    per_pack = per_theme.groupBy("pack_id").agg(
        F.array_sort(F.collect_list(F.struct("theme_rank", "theme", "_json"))).alias("_themes"),
        F.count(F.lit(1)).alias("theme_count"), F.sum("_n").alias("term_count"))
    doc = F.concat(F.lit("["), F.array_join(F.transform("_themes", lambda t: t["_json"]), ","), F.lit("]"))
    return per_pack.select("pack_id", F.substring(F.sha2(doc, 256), 1, 16).alias("fingerprint"),
                           F.col("theme_count").cast("long"), F.col("term_count").cast("long"))


def fallback_ticket_ids(lines: DataFrame) -> DataFrame:
    """Synthetic ids for lines of a layout without an id column: 'row-' and the
    line's position in its export (line_no - 2), flagged as synthetic."""
    mapped = Q.layout_mappings({"lines": lines})["lines"]
    if mapped.detected("ticket_id"):
        return lines.select("export_id", "line_no", F.col(f"`{mapped.header('ticket_id')}`").alias("ticket_id"),
                            F.lit(False).alias("id_synthetic"))
    return lines.select("export_id", "line_no",
                        F.concat(F.lit("row-"), (F.col("line_no") - 2).cast("string")).alias("ticket_id"),
                        F.lit(True).alias("id_synthetic"))
