"""Shared building blocks of every job over one folder of tables.

A ``Workspace`` wires the operators together once: raw layouts, header
mappings, mapped raw lines, normalized lines and classified lines. Two frames
are computed at first use and kept for the job: the choices made per export
(one small row each) and the classified lines. The rest is lazy.
"""

from __future__ import annotations

from functools import cached_property
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions.text import clean_text
from servicelens.functions.vocab import normalize_priority, normalize_status
from servicelens.operators import opportunities as opp
from servicelens.operators import summaries as S
from servicelens.operators.headers import HeaderMapping, detect_headers
from servicelens.operators.quality import quality_inputs, quality_score_from
from servicelens.operators.term_index import classify_by_index
from servicelens.operators.themes import DEFAULT_PACK, RulePack, classify, is_large, load_rule_pack
from servicelens.operators.tickets import LABEL_FIELDS, TEXT_PARTS, classification_text_expr, export_profile, mapped_union, normalize_lines, raw, ticket_id, with_profile
from servicelens.session import materialize
from servicelens.sources.tables import Tables

BY_EXPORT = ["export_id"]


class Workspace:
    """Shared frames for the tables under ``root``, of all exports or only of those
    whose ``export_id`` is in ``exports``.

    A job that needs few columns of the classified lines names them in
    ``columns``; only these, the export and the theme are then worked out and stored."""

    def __init__(self, spark: SparkSession, root: str, pack_id: str = DEFAULT_PACK, exports: DataFrame | None = None, tables=None,
                 columns: list[str] | None = None):
        self.columns = columns
        self.spark = spark
        self.root = root
        self.pack_id = pack_id
        self.exports = exports
        self.tables = tables or Tables(spark, root)

    # Inputs -----------------------------------------------------------------
    @cached_property
    def layouts(self) -> dict[str, DataFrame]:
        layouts = self.tables.layouts()
        if self.exports is None:
            return layouts
        return {name: df.join(self.exports.select("export_id"), "export_id", "left_semi") for name, df in layouts.items()}

    @cached_property
    def mappings(self) -> dict[str, HeaderMapping]:
        return {name: detect_headers(df.columns) for name, df in self.layouts.items()}

    @cached_property
    def pack(self) -> RulePack:
        return load_rule_pack(self.tables.theme_rules, self.pack_id)

    # Lines --------------------------------------------------------------------
    @cached_property
    def mapped(self) -> DataFrame:
        """Raw canonical cells of every line (null tokens as null)."""
        return mapped_union(self.layouts)

    @cached_property
    def profile(self) -> DataFrame:
        return materialize(export_profile(self.mapped))

    @cached_property
    def normalized(self) -> DataFrame:
        """Canonical lines with classification text."""
        return normalize_lines(with_profile(self.mapped, self.profile))

    @cached_property
    def texts(self) -> DataFrame:
        """The text of every line for matching terms, its whitespace not collapsed, and the fields that need no look at the whole export."""
        text = classification_text_expr([F.col(raw(p)) for p in TEXT_PARTS], collapse=False)
        return self.mapped.select(
            "source_table", "export_id", "line_no", text.alias("text"), ticket_id().alias("ticket_id"), (~F.col("id_detected")).alias("id_synthetic"),
            normalize_status(F.col(raw("status"))).alias("status"),
            normalize_priority(F.col(raw("priority"))).alias("priority"), *[clean_text(F.col(raw(f))).alias(f) for f in LABEL_FIELDS])

    @cached_property
    def classified(self) -> DataFrame:
        """Canonical lines with theme and score; the text is dropped.

        Classified once and materialized, since most results read it several
        times; this also keeps filters on ``theme`` from re-running the
        classifier. Where no times are asked for, none are parsed."""
        if self.columns is not None and set(self.columns) <= set(self.texts.columns) - {"text"}:
            lines = self.classify(self.texts.select(*dict.fromkeys(["source_table", "export_id", "line_no", "text", *self.columns])))
        else:
            lines = self.classify(normalize_lines(with_profile(self.mapped, self.profile), collapse=False))
        return materialize(lines if self.columns is None else lines.select("export_id", "theme", "theme_score", *self.columns))

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add themes: by lookups in every task, or by an index for a pack too large for that."""
        rules = self.tables.theme_rules
        if is_large(rules, self.pack_id):
            return classify_by_index(lines, rules, self.pack_id)
        return classify(lines, self.pack)

    def with_desk(self, df: DataFrame) -> DataFrame:
        """Add desk_id from the exports table (one small row per export)."""
        exports = self.tables.exports.select("export_id", "desk_id")
        return df.join(exports, "export_id", "left")

    # Per-export results -------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return S.line_counts(self.classified, BY_EXPORT)

    @cached_property
    def theme_stats(self) -> DataFrame:
        """A row per export and theme, stored because most results start from it."""
        return materialize(S.theme_stats(self.classified, BY_EXPORT))

    @cached_property
    def enriched_themes(self) -> DataFrame:
        return opp.enriched_themes(self.theme_stats, self.tables.solution_catalog)

    @cached_property
    def backlog(self) -> DataFrame:
        return opp.opportunity_backlog(self.enriched_themes, BY_EXPORT)

    @cached_property
    def roi(self) -> DataFrame:
        return opp.roi_summary(self.backlog, self.lines, BY_EXPORT)

    @cached_property
    def quality(self) -> DataFrame:
        # Themes don't matter here, so lines are classified only if other results need them too.
        lines = self.classified if "classified" in self.__dict__ else self.normalized
        return quality_score_from(quality_inputs(self.mapped, lines, self.mappings), self.mappings)

    @cached_property
    def mttr_by_dimension(self) -> DataFrame:
        return materialize(S.mttr_by_dimension(self.classified, BY_EXPORT))

    @cached_property
    def pareto(self) -> DataFrame:
        return materialize(S.pareto(self.classified, BY_EXPORT))

    @cached_property
    def observed(self) -> DataFrame:
        return materialize(S.observed_values(self.classified, BY_EXPORT))

    def missing_core_expr(self) -> F.Column:
        """Undetected core fields of the line's layout, in declaration order."""
        expr = F.array().cast("array<string>")
        for name, m in self.mappings.items():
            expr = F.when(F.col("source_table") == name,
                          F.array(*[F.lit(f) for f in m.missing_core]).cast("array<string>")).otherwise(expr)
        return expr


class GivenLines(Workspace):
    """Shared frames for raw lines in any layout, with rules passed as tables.

    ``layouts`` maps a name to a table with ``export_id``, ``line_no`` and the
    columns of its exports. An ``export_id`` belongs to one layout."""

    def __init__(self, spark: SparkSession, layouts: dict[str, DataFrame], theme_rules: DataFrame, solution_catalog: DataFrame | None = None,
                 pack_id: str = DEFAULT_PACK):
        super().__init__(spark, "", pack_id, tables=SimpleNamespace(theme_rules=theme_rules, solution_catalog=solution_catalog))
        self.given = layouts

    @cached_property
    def layouts(self) -> dict[str, DataFrame]:
        return self.given

    @cached_property
    def mapped(self) -> DataFrame:
        """Stored once: reading the source again may be slow, or number its lines anew."""
        return materialize(mapped_union(self.layouts))
