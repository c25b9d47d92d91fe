"""Queries compared with their plain-SQL statements run by DuckDB."""

import duckdb
import pytest

from servicelens.operators.history import LATEST_DECISION_SQL
from servicelens.operators.quality import DUPLICATE_COUNT_SQL
from servicelens.plans import analysis, history


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def _duck(root, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _rows(pdf, cols):
    return sorted(tuple(None if v != v else v for v in r) for r in pdf[cols].astype(object).itertuples(index=False))


def test_latest_decision_matches_sql(spark, root):
    got = history.history_latest_decision(spark, root).toPandas()
    want = _duck(root, LATEST_DECISION_SQL, ["scorecard_history", "pilot_charters"])
    cols = ["pilot_id", "runs", "latest_run_id", "latest_decision", "charter_exists"]
    assert _rows(got, cols) == _rows(want, cols)


def test_duplicate_count_matches_sql(spark, root):
    got = analysis.duplicate_count(spark, root).toPandas()
    want = _duck(root, DUPLICATE_COUNT_SQL, ["ticket_rows", "tracker_issues"])
    cols = ["export_id", "total_rows", "distinct_ids", "duplicate_rows"]
    assert _rows(got, cols) == _rows(want, cols)
