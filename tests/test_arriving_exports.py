"""Results kept up to date as exports arrive, against one pass over everything."""
from datetime import datetime, timedelta
from itertools import combinations
import random

from pyspark.sql import functions as F

from servicelens.operators.contacts import repeat_contacts
from servicelens.plans import overlaps
from servicelens.plans.workspace import Workspace


def test_overlaps_match_every_pair(spark, data_root):
    root = f"{data_root}/sf0.01"
    ids, desk = {}, {}
    ws = Workspace(spark, root)
    exports = {r.export_id: r for r in ws.tables.exports.collect()}
    for r in ws.mapped.filter("raw_ticket_id is not null").select("export_id", "raw_ticket_id").distinct().collect():
        ids.setdefault(r.export_id, set()).add(r.raw_ticket_id)
    want = set()
    for a, b in combinations(sorted(ids, key=lambda e: (exports[e].exported_at, e)), 2):
        if exports[a].desk_id == exports[b].desk_id and ids[a] & ids[b]:
            want.add((a, b, exports[a].desk_id, len(ids[a] & ids[b])))
    got = overlaps.export_overlaps(spark, root).collect()
    assert {tuple(r)[:4] for r in got} == want and want
    assert all(r.first_pct == round(100 * r.shared_tickets / len(ids[r.first_export_id]), 1) for r in got)


def test_repeat_contacts_match_all_pairs(spark):
    """Made-up tickets of few people, with equal times and missing values."""
    random.seed(6)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        created = random.choice([None, *[start + timedelta(hours=12 * random.randrange(120))] * 9])
        resolved = None if created is None or i % 7 == 0 else created + timedelta(hours=12 * random.randrange(-1, 9))
        rows.append((i % 2, random.choice(["A", "B"]), random.choice(["p", "q", "r", None]), random.choice(["Resolved", "Resolved", "Open", None]), created, resolved))
    tickets = spark.createDataFrame(rows, "desk_id long, theme string, requester string, status string, created timestamp_ntz, resolved timestamp_ntz")
    for days in (1, 7):
        want = {}
        for d, t, who, status, created, resolved in rows:
            if status == "Resolved" and who and created and resolved and resolved >= created:
                again = any(o[:3] == (d, t, who) and o[4] and resolved < o[4] <= resolved + timedelta(days=days) for o in rows)
                n, k, people = want.setdefault((d, t), (0, 0, set()))
                want[d, t] = (n + 1, k + again, people | ({who} if again else set()))
        got = {(r.desk_id, r.theme): (r.resolved_tickets, r.repeated_tickets, r.requesters) for r in repeat_contacts(tickets, days).collect()}
        assert got == {key: (n, k, len(people)) for key, (n, k, people) in want.items()}
    assert repeat_contacts(tickets.filter(F.lit(False))).count() == 0
