from datetime import datetime

from pyspark.sql import functions as F
from servicelens.operators.tickets import export_profile, mapped_lines, normalize_lines, with_profile

SCHEMA = ("desk_id bigint, ticket_id string, exported_at timestamp_ntz, export_id bigint, line_no bigint, status string, "
          "priority string, created timestamp_ntz, resolved timestamp_ntz, theme string")


def _row(desk, ticket, day, export, line, status):
    return (desk, ticket, datetime(2025, 1, day), export, line, status, "P3", None, None, "Access")


BATCHES = [
    [_row(1, "A", 1, 10, 2, "Open"), _row(1, "A", 1, 10, 3, "Pending"), _row(1, "B", 1, 10, 4, "Open"), _row(2, "A", 1, 20, 2, "Open")],
    [_row(1, "A", 5, 11, 2, "Closed"), _row(1, "C", 5, 11, 3, "Open")],
    [_row(2, "A", 5, 21, 2, "Open"), _row(2, "A", 5, 22, 2, "Closed")],
]
EXPECTED = {(1, "A"): "Closed", (1, "B"): "Open", (1, "C"): "Open", (2, "A"): "Closed"}


def test_times_and_hours_follow_the_choices_of_the_whole_export(spark):
    # Made-up lines: only the second shows that export 1 puts the day first, and only
    # export 2 has a usable duration column.
    rows = [(1, 2, "03/04/2025 10:00", "04/04/2025 10:00", None), (1, 3, "25/04/2025 10:00", "25/04/2025 12:30", "n/a"),
            (2, 2, "2025-04-03 10:00:00", "2025-04-04 10:00:00", "1.5"), (2, 3, "2025-04-03 10:00:00", "2025-04-04 10:00:00", None)]
    lines = mapped_lines(spark.createDataFrame(rows, "export_id long, line_no long, opened string, resolved string, resolution_time_hours string"), "t")
    got = normalize_lines(with_profile(lines, export_profile(lines))).orderBy("export_id", "line_no")
    assert [r["mttr_hours"] for r in got.collect()] == [24.0, 2.5, 1.5, None]
    assert got.first()["created"] == datetime(2025, 4, 3, 10)


def test_raw_text_is_not_shuffled_to_reach_its_profile(spark):
    lines = mapped_lines(spark.range(10).select(F.col("id").alias("export_id"), F.col("id").alias("line_no"), F.lit("x").alias("description")), "t")
    plan = with_profile(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
