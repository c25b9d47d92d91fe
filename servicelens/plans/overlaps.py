"""Tickets that exports of a desk share, to choose a baseline and a follow-up without common tickets.

The ids of every export are stored once, partitioned by desk and export. A new
export adds its own ids; overlaps are worked out from the stored ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions.numbers import pct
from servicelens.operators.tickets import raw
from servicelens.plans.refresh import read_or_empty, replace_partitions
from servicelens.plans.workspace import Workspace
from servicelens.session import scratch_path

IDS = "desk_id long, export_id long, exported_at timestamp_ntz, ticket_id string"


def record_ids(ws: Workspace, path: str) -> None:
    """Store the distinct ticket ids of the workspace's exports; storing an export again replaces it."""
    ids = ws.mapped.filter(F.col("id_detected") & F.col(raw("ticket_id")).isNotNull()).select("export_id", F.col(raw("ticket_id")).alias("ticket_id")).distinct()
    exports = ws.tables.exports.select("export_id", "desk_id", "exported_at")
    replace_partitions(ids.join(exports, "export_id"), path, ["desk_id", "export_id"])


def shared_tickets(ids: DataFrame) -> DataFrame:
    """One row per two exports of a desk with a common ticket, the earlier one first.

    Tickets listed by the same exports are counted together before pairs are
    made, so pairs grow with the different sets of exports, not with tickets."""
    listed = F.struct("exported_at", "export_id")
    sets = ids.groupBy("desk_id", "ticket_id").agg(F.array_sort(F.collect_set(listed)).alias("exports"))
    sets = sets.groupBy("desk_id", "exports").agg(F.count(F.lit(1)).alias("tickets")).filter("size(exports) > 1")
    first = sets.select("desk_id", "exports", "tickets", F.posexplode("exports").alias("at", "first"))
    pairs = first.select("desk_id", "tickets", "first", F.explode(F.slice("exports", F.col("at") + 2, F.size("exports"))).alias("second"))
    shared = pairs.groupBy("desk_id", F.col("first.export_id").alias("first_export_id"), F.col("second.export_id").alias("second_export_id")).agg(
        F.sum("tickets").alias("shared_tickets"))
    sizes = ids.groupBy("export_id").agg(F.count(F.lit(1)).alias("n"))
    out = shared.join(sizes.toDF("first_export_id", "_first"), "first_export_id").join(sizes.toDF("second_export_id", "_second"), "second_export_id")
    return out.select("first_export_id", "second_export_id", "desk_id", "shared_tickets",
                      pct(F.col("shared_tickets"), F.col("_first")).alias("first_pct"), pct(F.col("shared_tickets"), F.col("_second")).alias("second_pct"))


def export_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps after all exports arrived in two runs."""
    path = scratch_path(spark, "export-ids")
    exports = Workspace(spark, root).tables.exports
    for part in (0, 1):
        record_ids(Workspace(spark, root, exports=exports.filter(F.pmod("export_id", F.lit(2)) == part)), path)
    return shared_tickets(read_or_empty(spark, path, IDS))
