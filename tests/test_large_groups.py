"""Percentiles and Pareto tables that no single task has to hold, against Spark's own."""
import random

from pyspark.sql import functions as F

from servicelens.operators import summaries as S


def test_pareto_of_many_values_equals_the_window_version(spark):
    random.seed(3)
    rows = [(random.choice([1, 2]), *[random.choice([None, f"v{int(random.paretovariate(0.4)) % 900}"]) for _ in range(4)]) for _ in range(6_000)]
    tickets = spark.createDataFrame(rows, "export_id long, theme string, category string, application string, assignment_group string")
    got, want = S.pareto_of_many_values(tickets), S.pareto(tickets)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()} and got.columns == want.columns
    overall = {tuple(r) for r in S.pareto_of_many_values(tickets, []).collect()}
    assert overall == {tuple(r)[1:] for r in S.pareto(tickets.withColumn("export_id", F.lit(1))).collect()}
