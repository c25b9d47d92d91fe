"""Comparisons that need no stored pilot charter.

``compare_tables`` takes any two exports and one charter. ``compare_exports``
follows every desk from export to export, theme by theme. Both decide by the
rules of ``operators.pilots``; results are associations, not causes.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.operators import pilots as P
from servicelens.plans.pilots import EVIDENCE_NOTE, Comparison
from servicelens.plans.workspace import GivenLines, Workspace
from servicelens.session import materialize

CHARTER_SCHEMA = (
    "pilot_id string, name string, intervention string, primary_metric string, min_improvement_pct double, min_cohort_size int, "
    "themes array<string>, assignment_groups array<string>, priorities array<string>, applications array<string>, departments array<string>, "
    "guardrails array<struct<metric: string, max_worsening_pct: double, required: boolean>>, baseline_export_id long, follow_up_export_id long")


@dataclass(frozen=True)
class Charter:
    """What to compare and when to act on it; an empty filter selects every ticket.

    ``guardrails`` are (metric, largest worsening in percent, required)."""

    name: str
    intervention: str
    pilot_id: str = "comparison"
    primary_metric: str = "median_mttr_hours"
    min_improvement_pct: float = 10.0
    min_cohort_size: int = 20
    themes: tuple[str, ...] = ()
    assignment_groups: tuple[str, ...] = ()
    priorities: tuple[str, ...] = ()
    applications: tuple[str, ...] = ()
    departments: tuple[str, ...] = ()
    guardrails: tuple[tuple[str, float, bool], ...] = ()


class TableComparison(Comparison):
    """A comparison whose charters and classified lines are given."""

    def __init__(self, ws: Workspace, charters: DataFrame, lines: DataFrame):
        super().__init__(ws)
        self.given, self.given_lines = charters, lines

    @cached_property
    def charters(self) -> DataFrame:
        return self.given

    @cached_property
    def lines(self) -> DataFrame:
        return self.given_lines

    @cached_property
    def decisions(self) -> DataFrame:
        """The decision, with a note on what kind of evidence it rests on."""
        return super().decisions.withColumn("evidence", F.lit(EVIDENCE_NOTE))


def compare_tables(baseline: DataFrame, follow_up: DataFrame, charter: Charter, theme_rules: DataFrame) -> Comparison:
    """Compare two tables of raw export lines, each with its own headers.

    The result's ``decisions``, ``changes``, ``guardrails`` and ``comparability``
    are tables. Raises ``ValueError`` with the reason if the charter is invalid."""
    spark = baseline.sparkSession
    values = {**asdict(charter), "min_improvement_pct": float(charter.min_improvement_pct), "baseline_export_id": 1, "follow_up_export_id": 2}
    charters = spark.createDataFrame([values], CHARTER_SCHEMA)
    reason = P.validate_charters(charters).first()["reason"]
    if reason:
        raise ValueError(f"invalid charter: {reason}")

    def lines(df: DataFrame, export_id: int) -> DataFrame:
        return df.drop("export_id", "line_no").select(F.lit(export_id).cast("long").alias("export_id"), (F.monotonically_increasing_id() + 2).alias("line_no"), "*")

    ws = GivenLines(spark, {"baseline": lines(baseline, 1), "follow_up": lines(follow_up, 2)}, theme_rules)
    return TableComparison(ws, charters, ws.classified)


class ThemeComparison(TableComparison):
    """One comparison per pair of exports and theme. Lines meet only the comparisons of their own theme."""

    @cached_property
    def compared(self) -> DataFrame:
        return self.charters

    @cached_property
    def cohort(self) -> DataFrame:
        periods = P.cohort_periods(self.compared).withColumn("theme", F.col("themes")[0]).drop(*P.COHORT_FILTERS)
        return self.lines.drop("pilot_id", "treatment_group").join(periods, ["export_id", "theme"])


def consecutive_exports(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """``desk_id, baseline_export_id, follow_up_export_id``: each export with lines and the desk's one before it."""
    order = Window.partitionBy("desk_id").orderBy("exported_at", "export_id")
    filled = exports.join(lines.select("export_id").distinct(), "export_id", "left_semi")
    pairs = filled.select("desk_id", F.lag("export_id").over(order).alias("baseline_export_id"), F.col("export_id").alias("follow_up_export_id"))
    return pairs.filter("baseline_export_id is not null")


def compare_exports(spark: SparkSession, root: str, primary_metric: str = "median_mttr_hours", min_improvement_pct: float = 10.0,
                    min_cohort_size: int = 20) -> DataFrame:
    """What improved from each export of a desk to the next, per theme that either of them has."""
    ws = Workspace(spark, root)
    lines = ws.classified
    pairs = materialize(consecutive_exports(lines, ws.tables.exports))
    seen = materialize(lines.select("export_id", "theme").distinct())
    both = F.explode(F.array("baseline_export_id", "follow_up_export_id")).alias("export_id")
    themes = pairs.select("*", both).join(seen, "export_id").drop("export_id").distinct()
    empty = F.array().cast("array<string>")
    charters = themes.select(
        F.concat_ws("/", "follow_up_export_id", "theme").alias("pilot_id"), "desk_id", "baseline_export_id", "follow_up_export_id",
        F.array("theme").alias("themes"), *[empty.alias(c) for c in P.COHORT_FILTERS if c != "themes"], F.lit(primary_metric).alias("primary_metric"),
        F.lit(float(min_improvement_pct)).alias("min_improvement_pct"), F.lit(min_cohort_size).alias("min_cohort_size"),
        F.array().cast("array<struct<metric: string, max_worsening_pct: double, required: boolean>>").alias("guardrails"),
        F.lit("export comparison").alias("name"), F.lit("none").alias("intervention"))
    charters = materialize(charters)
    reasons = P.validate_charters(charters).filter("not valid").select("reason").limit(1).collect()
    if reasons:
        raise ValueError(f"invalid charter: {reasons[0].reason}")
    c = ThemeComparison(ws, charters, lines)
    return (charters.select("pilot_id", "desk_id", "baseline_export_id", "follow_up_export_id", F.col("themes")[0].alias("theme"))
            .join(c.decisions, "pilot_id").join(c.changes.select("pilot_id", "before", "after", "improvement_pct"), "pilot_id").select(
                "follow_up_export_id", "theme", "desk_id", "baseline_export_id", "baseline_cohort_size", "follow_up_cohort_size", "comparability",
                "before", "after", "improvement_pct", "decision"))
