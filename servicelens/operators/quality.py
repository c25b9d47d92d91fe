"""Data-quality profile of raw export lines.

These read the mapped raw cells (reader null tokens already null), before any
cleaning or vocabulary mapping, so they describe the export as delivered.
Each profile is one aggregate per export; header detection comes from column
metadata and is joined in as literals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.numbers import parse_nonnegative_whole, pct
from servicelens.functions.text import (
    FEEDBACK_TEXT_NULLS, READER_NULL_TOKENS, clean_feedback_text, null_tokens, trim_ws,
)
from servicelens.functions.vocab import parse_flag
from servicelens.operators.headers import FEEDBACK_FIELDS, HeaderMapping, detect_headers
from servicelens.operators.tickets import raw

# Fields whose fill rate is reported, in report order.
KEY_FIELDS = [
    "ticket_id", "created", "resolved", "status", "priority", "type", "category",
    "subcategory", "assignment_group", "requester", "department", "application",
    "short_description",
]
# Dimensions whose distinct raw values are counted, in report order.
DISTINCT_DIMENSIONS = [
    "status", "priority", "type", "category", "subcategory", "assignment_group",
    "application", "department",
]
# Deductions for undetected fields, in the order they are applied.
MISSING_FIELD_PENALTIES = [
    ("created", 12), ("resolved", 10), ("category", 8), ("priority", 6),
    ("assignment_group", 6), ("application", 6), ("short_description", 10),
]
NO_MTTR_PENALTY = 10
FEW_ROWS_PENALTY = 8
FEW_ROWS_LIMIT = 200
SPARSE_DESCRIPTION_PENALTY = 6
SPARSE_DESCRIPTION_LIMIT = 80.0


def detected_expr(mappings: dict[str, HeaderMapping], field: str) -> Column:
    """Whether the line's layout (``source_table``) maps a header to the field."""
    expr = F.lit(False)
    for name, m in mappings.items():
        expr = F.when(F.col("source_table") == name, F.lit(m.detected(field))).otherwise(expr)
    return expr


def header_expr(mappings: dict[str, HeaderMapping], field: str) -> Column:
    expr = F.lit(None).cast("string")
    for name, m in mappings.items():
        expr = F.when(F.col("source_table") == name, F.lit(m.header(field)).cast("string")).otherwise(expr)
    return expr


def layout_mappings(layouts: dict[str, DataFrame]) -> dict[str, HeaderMapping]:
    return {name: detect_headers(df.columns) for name, df in layouts.items()}


def duplicate_count(mapped: DataFrame) -> DataFrame:
    """Lines beyond the first per raw id cell, nulls counting together as one value.

    Where all id cells of an export are null, it has no id column, and lines are
    the same if all of their cells are. Only fingerprints of lines are shuffled."""
    ticket = F.col(raw("ticket_id"))
    per_key = mapped.groupBy("export_id", ticket.alias("_id"), F.when(ticket.isNull(), F.col("line_fingerprint")).alias("_line")).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.groupBy("export_id").agg(
        F.sum("_n").alias("total_rows"), F.count("_id").alias("_ids"), F.count("_line").alias("_lines"))
    distinct = F.when(F.col("_ids") == 0, F.col("_lines")).otherwise(F.col("_ids") + F.when(F.col("_lines") > 0, 1).otherwise(0))
    return agg.select("export_id", "total_rows", distinct.alias("distinct_ids"), (F.col("total_rows") - distinct).alias("duplicate_rows"))


def date_range(tickets: DataFrame) -> DataFrame:
    """First and last creation date, whole days between them, parsed share."""
    agg = tickets.groupBy("export_id").agg(
        F.min("created").alias("_first"), F.max("created").alias("_last"),
        F.count("created").alias("_parsed"), F.count(F.lit(1)).alias("_lines"))
    return agg.filter(F.col("_parsed") > 0).select(
        "export_id", F.to_date("_first").alias("first_date"), F.to_date("_last").alias("last_date"),
        F.timestamp_diff("DAY", F.col("_first"), F.col("_last")).cast("long").alias("span_days"),
        pct(F.col("_parsed"), F.col("_lines")).alias("parsed_pct"))


def mttr_availability(tickets: DataFrame) -> DataFrame:
    """Whether an export has any valid resolution time, how many, and their source."""
    agg = tickets.groupBy("export_id").agg(
        F.count("mttr_hours").alias("valid_count"), F.first("mttr_source").alias("_source"))
    return agg.select("export_id", (F.col("valid_count") > 0).alias("available"), "valid_count",
                      F.when(F.col("valid_count") > 0, F.col("_source")).alias("mttr_source"))


def distinct_counts(mapped: DataFrame, mappings: dict[str, HeaderMapping]) -> DataFrame:
    """Distinct non-null raw values of eight dimensions; null when the layout
    has no header for the dimension."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(raw(d)).alias("value"),
                               detected_expr(mappings, d).alias("detected")) for d in DISTINCT_DIMENSIONS])
    vals = mapped.select("export_id", F.inline(pairs))
    per_value = vals.groupBy("export_id", "dimension", "value").agg(F.first("detected").alias("detected"))
    agg = per_value.groupBy("export_id", "dimension").agg(
        F.count("value").alias("_n"), F.bool_or("detected").alias("_detected"))
    return agg.select("export_id", "dimension",
                      F.when(F.col("_detected"), F.col("_n")).cast("long").alias("distinct_values"))


def completeness(mapped: DataFrame, mappings: dict[str, HeaderMapping]) -> DataFrame:
    """Filled share of each detected key field (raw cells, null tokens as null)."""
    agg = mapped.groupBy("source_table", "export_id").agg(
        F.count(F.lit(1)).alias("_lines"), *[F.count(raw(f)).alias(f"_n_{f}") for f in KEY_FIELDS])
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_n_{f}").alias("_n"),
                               detected_expr(mappings, f).alias("_detected")) for f in KEY_FIELDS])
    long = agg.select("export_id", "_lines", F.inline(pairs))
    return long.filter(F.col("_detected")).select(
        "export_id", "field", pct(F.col("_n"), F.col("_lines")).alias("filled_pct"))


def quality_inputs(mapped: DataFrame, tickets: DataFrame, mappings: dict[str, HeaderMapping]) -> DataFrame:
    """Per export: line count, layout, duplicates, MTTR availability and the
    short-description fill rate that the score needs."""
    lines = mapped.groupBy("source_table", "export_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(raw("short_description")).alias("_desc"))
    dup = duplicate_count(mapped).select("export_id", "duplicate_rows")
    avail = mttr_availability(tickets).select("export_id", "available")
    return lines.join(dup, "export_id").join(avail, "export_id").withColumn(
        "desc_filled_pct", pct(F.col("_desc"), F.col("lines")))


def quality_score_from(inputs: DataFrame, mappings: dict[str, HeaderMapping]) -> DataFrame:
    """Score 0-100, grade and ordered reasons from ``quality_inputs``."""
    deductions: list[tuple[Column, Column, str]] = []
    for field, points in MISSING_FIELD_PENALTIES:
        deductions.append((~detected_expr(mappings, field), F.lit(points), f"missing_{field}"))
    deductions.append((~F.col("available"), F.lit(NO_MTTR_PENALTY), "no_valid_mttr"))
    deductions.append((F.col("lines") < FEW_ROWS_LIMIT, F.lit(FEW_ROWS_PENALTY), "few_rows"))
    dup_points = F.least(F.lit(10), 1 + F.floor(20 * F.col("duplicate_rows") / F.col("lines")).cast("int"))
    deductions.append((F.col("duplicate_rows") > 0, dup_points, "duplicates"))
    deductions.append((detected_expr(mappings, "short_description")
                       & (F.col("desc_filled_pct") < SPARSE_DESCRIPTION_LIMIT),
                       F.lit(SPARSE_DESCRIPTION_PENALTY), "sparse_short_description"))
    total = reduce(lambda a, b: a + b, [F.when(cond, pts).otherwise(0) for cond, pts, _ in deductions])
    score = F.greatest(F.lit(0), F.least(F.lit(100), F.lit(100) - total)).cast("int")
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, _, code in deductions]))
    out = inputs.select("export_id", score.alias("score"), reasons.alias("reasons"))
    return out.select("export_id", "score", grade(F.col("score")).alias("grade"), "reasons")


def grade(score: Column) -> Column:
    return (F.when(score >= 80, F.lit("Strong")).when(score >= 60, F.lit("Adequate"))
            .when(score >= 40, F.lit("Weak")).otherwise(F.lit("Poor")))


def quality_score(mapped: DataFrame, tickets: DataFrame, mappings: dict[str, HeaderMapping]) -> DataFrame:
    return quality_score_from(quality_inputs(mapped, tickets, mappings), mappings)


def _feedback_parse(field: str, c: Column) -> Column:
    if field == "reopen_count":
        return parse_nonnegative_whole(c)
    if field in ("pilot_id", "treatment_group"):
        return clean_feedback_text(c)
    return parse_flag(c)


def feedback_quality(mapped: DataFrame, mappings: dict[str, HeaderMapping]) -> DataFrame:
    """Per feedback field: availability, source header and supplied, parsed and
    invalid value counts."""
    aggs = []
    for f in FEEDBACK_FIELDS:
        c = F.col(raw(f))
        supplied = c.isNotNull() & ~F.lower(trim_ws(c)).isin(FEEDBACK_TEXT_NULLS)
        parsed = _feedback_parse(f, c).isNotNull()
        aggs += [F.count_if(supplied).alias(f"_s_{f}"), F.count_if(parsed).alias(f"_p_{f}"),
                 F.count_if(supplied & ~parsed).alias(f"_i_{f}")]
    agg = mapped.groupBy("source_table", "export_id").agg(*aggs)
    pairs = F.array(*[F.struct(
        F.lit(f).alias("field"), detected_expr(mappings, f).alias("available"),
        header_expr(mappings, f).alias("source_column"),
        F.col(f"_s_{f}").alias("supplied"), F.col(f"_p_{f}").alias("parsed"),
        F.col(f"_i_{f}").alias("invalid")) for f in FEEDBACK_FIELDS])
    return agg.select("export_id", F.inline(pairs))


def clean_table_profile(raw_df: DataFrame, exclude: tuple[str, ...] = ("export_id", "line_no")) -> DataFrame:
    """Per export and export column: non-null cells (null tokens as null),
    whether the column is kept, and lines with at least one value."""
    cols = [c for c in raw_df.columns if c not in exclude]
    cells = {c: null_tokens(F.col(f"`{c}`").cast("string")) for c in cols}
    any_value = reduce(lambda a, b: a | b, [v.isNotNull() for v in cells.values()])
    agg = raw_df.groupBy("export_id").agg(
        F.count_if(any_value).alias("rows_kept"), *[F.count(v).alias(f"_n_{i}") for i, v in enumerate(cells.values())])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n_{i}").alias("non_null")) for i, c in enumerate(cols)])
    return agg.select("export_id", F.inline(pairs), "rows_kept").select(
        "export_id", "column", "non_null", (F.col("non_null") > 0).alias("kept"), "rows_kept")


# Repeated ticket lines per export as plain SQL over both raw layouts (a check
# of duplicate_count): cells equal to a reader null token count as null.
DUPLICATE_COUNT_SQL = """
WITH cells AS (
  SELECT export_id, number AS id, [*COLUMNS(* EXCLUDE (export_id, line_no))] AS line FROM ticket_rows
  UNION ALL
  SELECT export_id, issue_key, [*COLUMNS(* EXCLUDE (export_id, line_no))] FROM tracker_issues
), known AS (
  SELECT export_id, CASE WHEN id IN ({tokens}) THEN NULL ELSE id END AS id,
         [CASE WHEN cell IN ({tokens}) THEN NULL ELSE cell END FOR cell IN line] AS line
  FROM cells
), counts AS (
  SELECT export_id, count(*) AS total_rows,
         CASE WHEN count(id) = 0 THEN count(DISTINCT line)
              ELSE count(DISTINCT id) + CAST(bool_or(id IS NULL) AS BIGINT) END AS distinct_ids
  FROM known GROUP BY export_id
)
SELECT *, total_rows - distinct_ids AS duplicate_rows FROM counts
""".format(tokens=", ".join("'" + t.replace("'", "''") + "'" for t in READER_NULL_TOKENS))
