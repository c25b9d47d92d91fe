"""A stream that stops and resumes, over made-up exports of two desks."""
from datetime import datetime
import random

from servicelens.streaming import backlog_changes as B
from servicelens.streaming.ingest import read_line_stream


def test_changes_follow_the_exports(spark, tmp_path):
    random.seed(7)
    exports = {e: (e % 2, datetime(2024, 1, random.choice([1, e, e + 1]))) for e in range(1, 13)}
    lines = [(e, n, random.choice([None, "NA", *"ABCDEFGH"]), random.choice(["Open", "Closed", "Resolved", None])) for e in [*exports, 99] for n in range(2, 9)]
    lines += [(13, 2, None, "Open")]
    exports[13] = (1, datetime(2024, 2, 1))
    want, held = {}, {}
    for e, (desk, at) in exports.items():
        before = {k for k, v in held.items() if k[0] == desk and v[1]}
        for _, n, ticket, status in (x for x in lines if x[0] == e):
            if ticket not in (None, "NA") and (at, e, n) > held.get((desk, ticket), ((datetime.min,), 0))[0]:
                held[desk, ticket] = ((at, e, n), status not in ("Closed", "Resolved"))
        after = {k for k, v in held.items() if k[0] == desk and v[1]}
        want[e] = (desk, sum(k[0] == desk for k in held), len(after), len(after - before), len(before - after))
    table = spark.createDataFrame([(e, *v) for e, v in exports.items()], "export_id long, desk_id long, exported_at timestamp_ntz")
    rows = spark.createDataFrame(lines, "export_id long, line_no long, number string, state string")
    source, sink, checkpoint = (str(tmp_path / x) for x in ("source", "sink", "checkpoint"))
    for first, last in ((1, 4), (5, 5), (6, 99)):
        rows.filter(f"export_id between {first} and {last}").write.mode("append").parquet(source)
        B.start_backlog_changes(read_line_stream(spark, source, rows.schema, 100), table, sink, checkpoint).awaitTermination()
    got = {r.export_id: tuple(r)[1:] for r in B.read_backlog_changes(spark, sink).collect()}
    assert got == want


def test_changes_of_a_batch_come_from_held_snapshots(spark):
    """Made-up tickets: one reopened, one listed by an older export that arrives late, and an export without ids."""
    first, second = datetime(2024, 1, 1), datetime(2024, 1, 2)
    tickets = spark.createDataFrame([
        (1, "A", None, [(10, 1, 2, True, first), (20, 2, 2, False, first), (30, 4, 2, True, second)]),
        (1, "B", None, [(20, 2, 3, True, first), (5, 4, 3, False, second)]),
        (1, None, 5, [(40, 5, None, False, second)]),
    ], "desk_id long, ticket_id string, id_from long, snapshots array<struct<exported long, export_id long, line_no long, is_open boolean, arrived timestamp>>")
    assert sorted(map(tuple, B.export_changes(tickets).select("export_id", "tickets", "opened", "closed").collect())) == [(4, 0, 1, 0), (5, 0, 0, 0)]
