"""One analysis and pilot recommendation per desk, kept up to date as exports arrive.

A state folder holds a narrow row per ticket line (partitioned by desk and
export), a log of the exports loaded, and a result row per desk. A run reads the
raw lines of new exports only, then works out again the desks whose result rests
on fewer exports than are loaded. Partitions are replaced as a whole and never
read by the job that writes them, so a stopped run is simply started again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.operators import current as C
from servicelens.operators import opportunities as opp
from servicelens.operators import summaries as S
from servicelens.plans.workspace import Workspace
from servicelens.session import materialize, scratch_path

KEYS = ["desk_id"]
LINES = ("desk_id long, export_id long, exported_at timestamp_ntz, line_no long, ticket_id string, theme string, theme_score int, "
         "mttr_hours double, short_description string")
RESULT = ("desk_id long, exports long, tickets long, themes_seen long, median_mttr_hours double, p90_mttr_hours double, "
          "deflectable_low long, deflectable_high long, recommended_theme string")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        found = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    types = {f.name: f.dataType for f in spark.createDataFrame([], schema).schema}
    return found.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])  # partition columns come back as numbers of another kind


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    df.hint("rebalance", F.col(by[-1])).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def load_new_lines(spark: SparkSession, root: str, state: str, max_exports: int | None) -> bool:
    """Add the lines of up to ``max_exports`` exports, lowest id first; false if none is new."""
    exports = Workspace(spark, root).tables.exports
    done = read_or_empty(spark, f"{state}/loaded", "export_id long, desk_id long")
    new = exports.join(done, "export_id", "left_anti").select("export_id", "desk_id").orderBy("export_id")
    new = materialize(new if max_exports is None else new.limit(max_exports))
    if not new.limit(1).count():
        return False
    lines = Workspace(spark, root, exports=new, columns=[*C.SNAPSHOT_COLUMNS, "mttr_hours", "short_description"]).classified
    described = F.when(F.col("short_description").isNotNull(), F.lit("")).alias("short_description")
    rows = C.snapshot_rows(lines.select("export_id", "line_no", "ticket_id", "id_synthetic", "theme", "theme_score", "mttr_hours", described), exports)
    replace_partitions(rows.drop("id_synthetic"), f"{state}/lines", ["desk_id", "export_id"])
    new.write.mode("append").parquet(f"{state}/loaded")
    return True


def analyse_desks(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """The headline analysis of each desk, over one row per ticket."""
    themes = S.theme_stats(tickets, KEYS)
    backlog = opp.opportunity_backlog(opp.enriched_themes(themes, catalog), KEYS)
    lines = S.line_counts(tickets, KEYS)
    pick = opp.recommend_pilot(backlog, KEYS).select(*KEYS, F.col("theme").alias("recommended_theme"))
    seen = themes.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("themes_seen"))
    return (lines.join(seen, KEYS).join(S.mttr_overall(tickets, KEYS), KEYS).join(opp.roi_summary(backlog, lines, KEYS), KEYS, "left").join(pick, KEYS, "left")
            .select(*KEYS, F.col("lines").alias("tickets"), "themes_seen", F.col("median_hours").alias("median_mttr_hours"),
                    F.col("p90_hours").alias("p90_mttr_hours"), "deflectable_low", "deflectable_high", "recommended_theme"))


def refresh(spark: SparkSession, root: str, state: str, max_exports: int | None = None) -> bool:
    """Load new exports into ``state`` and bring the desks' results up to date; false if no export was new."""
    loaded = load_new_lines(spark, root, state, max_exports)
    totals = read_or_empty(spark, f"{state}/loaded", "export_id long, desk_id long").groupBy("desk_id").agg(F.countDistinct("export_id").alias("exports"))
    known = read_or_empty(spark, f"{state}/results", RESULT).select("desk_id", F.col("exports").alias("_known"))
    stale = materialize(totals.join(known, "desk_id", "left").filter("_known is null or _known <> exports").drop("_known"))
    lines = read_or_empty(spark, f"{state}/lines", LINES).join(stale.select("desk_id"), "desk_id", "left_semi")
    tickets = materialize(C.latest_snapshots(lines, ["theme", "theme_score", "mttr_hours", "short_description"]))
    results = analyse_desks(tickets, Workspace(spark, root).tables.solution_catalog).join(stale, "desk_id")
    replace_partitions(results, f"{state}/results", ["desk_id"])
    return loaded


def read_results(spark: SparkSession, state: str) -> DataFrame:
    return read_or_empty(spark, f"{state}/results", RESULT).drop("exports")


def refresh_desk_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every desk's analysis after all exports arrived in three runs."""
    state = scratch_path(spark, "desk-analysis")
    per_run = -(-Workspace(spark, root).tables.exports.count() // 3) or 1
    while refresh(spark, root, state, per_run):
        pass
    return read_results(spark, state)
