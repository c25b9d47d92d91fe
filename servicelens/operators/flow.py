"""How tickets move over time: statuses between snapshots, and monthly backlogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.vocab import CLOSED_STATUSES


def status_stays(lines: DataFrame) -> DataFrame:
    """Stays in one status of every ticket whose status changed between exports.

    ``lines`` has ``desk_id, ticket_id, export_id, exported_at, line_no, status``.
    The last line of a ticket in an export counts, and exports that leave its
    status unknown are passed over. The last stay has no end.
    """
    ticket = ["desk_id", "ticket_id"]
    snapshots = lines.groupBy(*ticket, "export_id", "exported_at").agg(F.max(F.struct("line_no", "status")).alias("last"))
    snapshots = snapshots.select(*ticket, "export_id", "exported_at", "last.status").filter("status is not null")
    in_time = Window.partitionBy(*ticket).orderBy("exported_at", "export_id")
    changed = F.coalesce(F.col("status") != F.lag("status").over(in_time), F.lit(True))
    numbered = snapshots.withColumn("_new", changed.cast("int")).withColumn("stay", F.sum("_new").over(in_time).cast("int"))
    stays = numbered.groupBy(*ticket, "stay", "status").agg(F.count(F.lit(1)).alias("snapshots"), F.min("exported_at").alias("entered_at"))
    by_stay = Window.partitionBy(*ticket).orderBy("stay")
    stays = stays.withColumn("left_at", F.lead("entered_at").over(by_stay)).filter("stay > 1 or left_at is not null")
    return stays.select(*ticket, "stay", "status", "snapshots", "entered_at", "left_at",
                        (F.timestamp_diff("MICROSECOND", F.col("entered_at"), F.col("left_at")) / F.lit(3.6e9)).alias("hours"))


def monthly_backlog(tickets: DataFrame) -> DataFrame:
    """Tickets opened and closed per desk and month, and those open at its end.

    Closed tickets without a closing time, or with one before they were
    created, are left out altogether.
    """
    closed = F.coalesce(F.col("status").isin(CLOSED_STATUSES), F.lit(False))
    known = tickets.filter(F.col("created").isNotNull() & (~closed | F.coalesce(F.col("resolved") >= F.col("created"), F.lit(False))))
    moves = F.array(F.struct(F.col("created").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                    F.struct(F.when(closed, F.col("resolved")).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    months = known.select("desk_id", F.inline(moves)).filter("at is not null").groupBy("desk_id", F.date_format("at", "yyyy-MM").alias("month")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("desk_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(so_far))
