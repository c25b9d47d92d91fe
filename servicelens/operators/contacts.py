"""Requesters who come back with the same theme soon after a ticket was resolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.numbers import pct

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), time)


def repeat_contacts(tickets: DataFrame, days: float = 7) -> DataFrame:
    """Per desk and theme: resolved tickets, and how many were followed by another within ``days``.

    Resolutions look for the requester's next ticket in time order. Time is cut
    into periods of ``days``, and a ticket is shown to the period before its own
    as well, so that an account with very many tickets is spread over its periods.
    """
    span = int(days * 86_400_000_000)
    who = ["desk_id", "requester", "theme"]
    known = tickets.filter("requester is not null and created is not null").select(
        *who, "status", _micros(F.col("created")).alias("created"), _micros(F.col("resolved")).alias("resolved"))
    counted = F.coalesce((F.col("status") == "Resolved") & (F.col("resolved") >= F.col("created")), F.lit(False))
    period = lambda time: F.floor(time / F.lit(span))
    ends = known.filter(counted).select(*who, F.col("resolved").alias("time"), F.lit(None).cast("long").alias("opened"), period(F.col("resolved")).alias("period"))
    starts = known.select(*who, F.col("created").alias("time"), F.col("created").alias("opened"),
                          F.explode(F.array(period(F.col("created")), period(F.col("created")) - 1)).alias("period"))
    # Latest first; of equal times the resolution comes first, since only later tickets count.
    back = Window.partitionBy(*who, "period").orderBy(F.desc("time"), F.asc_nulls_first("opened")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.last("opened", ignorenulls=True).over(back)
    seen = ends.unionByName(starts).withColumn("next", following).filter("opened is null")
    again = F.coalesce(F.col("next") - F.col("time") <= span, F.lit(False))
    agg = seen.groupBy("desk_id", "theme").agg(F.count(F.lit(1)).alias("resolved_tickets"), F.count_if(again).alias("repeated_tickets"),
                                              F.count_distinct(F.when(again, F.col("requester"))).alias("requesters"))
    return agg.withColumn("repeat_pct", pct(F.col("repeated_tickets"), F.col("resolved_tickets")))
