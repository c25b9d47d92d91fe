"""Canonical ticket lines: map, clean, parse and profile raw export lines.

Pipeline:

1. ``mapped_lines``: one narrow ``select`` per layout that renames the mapped
   headers to ``raw_<field>`` (typed nulls for undetected fields) and nulls
   reader null tokens. Layouts are combined with ``unionByName``.
2. ``export_profile``: one aggregate per export that makes the whole-export
   choices (timestamp format per column, source of resolution time). It reads
   three narrow columns, so its scan is cheap, and its output is one small row
   per export, computed once and broadcast to the lines.
3. ``normalize_lines``: one narrow ``select`` that parses and cleans every
   field and builds the classification text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.numbers import parse_nonnegative_whole, parse_plain_decimal
from servicelens.functions.text import clean_feedback_text, clean_text, collapse_ws, null_tokens
from servicelens.functions.timestamps import best_format, format_match_counts, matching_formats, parse_timestamp
from servicelens.functions.vocab import normalize_priority, normalize_status, parse_flag
from servicelens.operators.headers import (
    CANONICAL_FIELDS, FLAG_FIELDS, LINE_KEYS, HeaderMapping, detect_headers,
)
from servicelens.session import materialize

# Largest resolution time kept, in hours (one year); values outside 0..this are null.
MAX_MTTR_HOURS = 8760.0
# Most exports whose profiles (about 60 bytes each) are broadcast.
BROADCAST_EXPORTS = 500_000
# Text fields that feed the classifier, in joining order.
TEXT_PARTS = ["category", "subcategory", "application", "short_description", "description"]
# Fields cleaned with the free-text rules.
LABEL_FIELDS = [
    "type", "category", "subcategory", "assignment_group", "requester",
    "department", "application", "short_description",
]

NORMALIZED_COLUMNS = [
    "source_table", "export_id", "line_no", "ticket_id", "id_synthetic", "created",
    "resolved", "mttr_hours", "status", "priority", "type", "category", "subcategory",
    "assignment_group", "requester", "department", "application", "short_description",
    "text", "reopen_count", *FLAG_FIELDS, "pilot_id", "treatment_group",
]


def raw(field: str) -> str:
    return f"raw_{field}"


def mapped_lines(df: DataFrame, source_table: str, mapping: HeaderMapping | None = None) -> DataFrame:
    """Rename a layout's mapped headers to ``raw_<field>``; null tokens become null."""
    mapping = mapping or detect_headers(df.columns)
    cols: list[Column] = [
        F.lit(source_table).alias("source_table"),
        F.col("export_id").cast("long").alias("export_id"),
        F.col("line_no").cast("long").alias("line_no"),
        F.lit(mapping.detected("ticket_id")).alias("id_detected"),
    ]
    for field in CANONICAL_FIELDS:
        header = mapping.header(field)
        c = null_tokens(F.col(f"`{header}`").cast("string")) if header else F.lit(None).cast("string")
        cols.append(c.alias(raw(field)))
    return df.select(*cols, line_fingerprint(df).alias("line_fingerprint"))


def line_fingerprint(df: DataFrame) -> Column:
    """128 bits that are equal for lines with the same cells in every export column, mapped or not.

    Hashes skip nulls, so a note of which cells are null is hashed as well."""
    cells = [null_tokens(F.col(f"`{c}`").cast("string")) for c in df.columns if c not in LINE_KEYS]
    nulls = F.concat(F.lit(""), *[F.when(c.isNull(), "0").otherwise("1") for c in cells])
    return F.struct(F.xxhash64(nulls, *cells).alias("a"), F.xxhash64(F.lit(1), nulls, *cells).alias("b"))


def mapped_union(layouts: dict[str, DataFrame]) -> DataFrame:
    """All layouts mapped and combined into one set of raw canonical lines."""
    parts = [mapped_lines(df, name) for name, df in layouts.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_profile(mapped: DataFrame) -> DataFrame:
    """Whole-export choices: timestamp format per column and resolution-time source.

    The explicit duration column is used for every line of an export when any
    of its values is a plain decimal number.
    """
    times = mapped.select("source_table", "export_id", matching_formats(F.col(raw("created"))).alias("c_formats"),
                          matching_formats(F.col(raw("resolved"))).alias("r_formats"), raw("mttr_hours"))
    agg = times.groupBy("source_table", "export_id").agg(
        *format_match_counts("c"),
        *format_match_counts("r"),
        F.bool_or(parse_plain_decimal(F.col(raw("mttr_hours"))).isNotNull()).alias("explicit_mttr"),
    )
    return agg.select(
        "source_table", "export_id",
        best_format("c").alias("created_format"),
        best_format("r").alias("resolved_format"),
        F.coalesce(F.col("explicit_mttr"), F.lit(False)).alias("explicit_mttr"),
    )


def with_profile(mapped: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Attach the per-export profile to every line.

    The profile is computed once and counted, then broadcast, so the raw text is
    not shuffled; a profile of more exports than ``BROADCAST_EXPORTS`` is joined
    by key instead.
    """
    profile = profile if profile is not None else materialize(export_profile(mapped))
    side = F.broadcast(profile) if profile.count() <= BROADCAST_EXPORTS else profile
    return mapped.join(side, ["source_table", "export_id"], "left")


def resolution_hours(created: Column, resolved: Column, explicit_cell: Column, explicit: Column) -> Column:
    """Hours to resolve: the explicit duration cell when the export uses one,
    otherwise resolved minus created. Outside 0..8760 gives null."""
    from_stamps = F.timestamp_diff("MICROSECOND", created, resolved).cast("double") / F.lit(3.6e9)
    hours = F.when(explicit, parse_plain_decimal(explicit_cell)).otherwise(from_stamps)
    return F.when(hours.between(0.0, MAX_MTTR_HOURS), hours)


def classification_text_expr(parts: list[Column], collapse: bool = True) -> Column:
    """Lower-case, whitespace-collapsed join of cleaned text parts ('' for null).

    Theme rules match any whitespace, so where the text itself isn't needed,
    ``collapse`` can be false, which takes about half the time."""
    joined = F.lower(F.concat_ws(" ", *[F.coalesce(clean_text(p), F.lit("")) for p in parts]))
    return collapse_ws(joined) if collapse else joined


def ticket_id() -> Column:
    """The id of a mapped line, made from its number where the export has no ids."""
    return F.when(F.col("id_detected"), F.col(raw("ticket_id"))).otherwise(F.concat(F.lit("row-"), (F.col("line_no") - 2).cast("string")))


def normalize_lines(profiled: DataFrame, collapse: bool = True) -> DataFrame:
    """Parse and clean every mapped field; keeps every line. ``collapse``: see ``classification_text_expr``."""
    def r(field: str) -> Column:
        return F.col(raw(field))

    cols: list[Column] = [
        F.col("source_table"), F.col("export_id"), F.col("line_no"),
        ticket_id().alias("ticket_id"),
        (~F.col("id_detected")).alias("id_synthetic"),
        parse_timestamp(r("created"), F.col("created_format")).alias("created"),
        parse_timestamp(r("resolved"), F.col("resolved_format")).alias("resolved"),
        F.when(F.col("explicit_mttr"), F.lit("explicit")).otherwise(F.lit("timestamps")).alias("mttr_source"),
        F.col("explicit_mttr"),
        r("mttr_hours"),
        normalize_status(r("status")).alias("status"),
        normalize_priority(r("priority")).alias("priority"),
        *[clean_text(r(f)).alias(f) for f in LABEL_FIELDS],
        classification_text_expr([r(p) for p in TEXT_PARTS], collapse).alias("text"),
        parse_nonnegative_whole(r("reopen_count")).alias("reopen_count"),
        *[parse_flag(r(f)).alias(f) for f in FLAG_FIELDS],
        clean_feedback_text(r("pilot_id")).alias("pilot_id"),
        clean_feedback_text(r("treatment_group")).alias("treatment_group"),
    ]
    out = profiled.select(*cols)
    out = out.withColumn(
        "mttr_hours",
        resolution_hours(F.col("created"), F.col("resolved"), F.col(raw("mttr_hours")), F.col("explicit_mttr")),
    ).drop(raw("mttr_hours"), "explicit_mttr")
    return out.select(*NORMALIZED_COLUMNS[:7], "mttr_source", *NORMALIZED_COLUMNS[7:])


def normalize_tickets(layouts: dict[str, DataFrame]) -> DataFrame:
    """Canonical ticket lines of every layout: one row per raw line."""
    return normalize_lines(with_profile(mapped_union(layouts)))
