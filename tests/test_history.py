"""Scorecards written to the history and read back; the runs are made up for the tests."""
from datetime import datetime

from pyspark.sql import functions as F

from servicelens.operators import history as H


def test_round_trip(spark, tmp_path):
    path, day = str(tmp_path / "history"), lambda n: datetime(2024, 5, n)
    card = '{"schema_version": "1.0", "baseline": {"cohort_size": 7}, "follow_up": {"cohort_size": null}, "comparability": {"status": "comparable"}}'
    H.append_history(path, spark.createDataFrame([(4, "B", day(2), "stop", "not json"), (3, "A", day(2), "widen", card)], H.HISTORY_SCHEMA))
    new = spark.createDataFrame([("C", "correct", "{}"), ("A", "stop", card)], "pilot_id string, decision string, scorecard_json string")
    H.append_history(path, H.new_history_rows(spark.read.parquet(path), new, F.lit(day(1)).cast("timestamp_ntz")))

    stored = spark.read.schema(H.HISTORY_SCHEMA).parquet(path)
    assert [tuple(r) for r in H.history_query(stored).orderBy("position").collect()] == [
        (1, 4, "B", day(2), "stop"), (2, 3, "A", day(2), "widen"), (3, 6, "C", day(1), "correct"), (4, 5, "A", day(1), "stop")]
    assert {r.run_id: tuple(r)[4:] for r in H.history_scorecards(stored).collect()} == {
        3: ("1.0", 7, None, "comparable"), 4: (None,) * 4, 5: ("1.0", 7, None, "comparable"), 6: (None,) * 4}
    charters = spark.createDataFrame([("A",), ("A",)], "pilot_id string")
    assert {tuple(r) for r in H.history_latest_decision(stored, charters).collect()} == {
        ("A", 2, 3, "widen", day(2), True), ("B", 1, 4, "stop", day(2), False), ("C", 1, 6, "correct", day(1), False)}

    empty = H.purge_history(spark, path)
    assert empty.count() == 0 and empty.columns == H.HISTORY_SCHEMA.fieldNames()
    assert H.new_history_rows(empty, new, F.lit(day(3)).cast("timestamp_ntz")).agg(F.min("run_id"), F.max("run_id")).first() == (1, 2)
