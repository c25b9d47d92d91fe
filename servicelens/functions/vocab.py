"""Priority, status and feedback vocabularies as map lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from servicelens.functions.text import trim_ws

# Priority spellings (lower-cased) and the level each one means.
PRIORITY_MAP = {
    "1": "P1", "p1": "P1", "critical": "P1", "highest": "P1", "sev1": "P1", "urgent": "P1",
    "2": "P2", "p2": "P2", "high": "P2", "sev2": "P2",
    "3": "P3", "p3": "P3", "moderate": "P3", "medium": "P3", "normal": "P3", "sev3": "P3",
    "4": "P4", "p4": "P4", "low": "P4", "minor": "P4", "sev4": "P4",
    "5": "P5", "p5": "P5", "planning": "P5", "lowest": "P5",
}

# Status spellings (lower-cased) and the standard status each one means.
STATUS_MAP = {
    "closed": "Resolved", "resolved": "Resolved", "done": "Resolved",
    "complete": "Resolved", "completed": "Resolved",
    "cancelled": "Cancelled", "canceled": "Cancelled",
    "open": "Open", "new": "Open", "assigned": "Open",
    "in progress": "In Progress", "work in progress": "In Progress",
    "pending": "Pending", "on hold": "Pending", "waiting": "Pending",
}

# Standard statuses in ticket-flow order.
STATUS_FLOW = ["Open", "In Progress", "Pending", "Resolved"]
# Statuses that take a ticket out of the open backlog.
CLOSED_STATUSES = ["Resolved", "Cancelled"]

# Yes/no spellings for feedback flags, compared trimmed and lower-cased.
TRUE_WORDS = ["true", "yes", "y", "1"]
FALSE_WORDS = ["false", "no", "n", "0"]


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def map_vocabulary(c: Column, mapping: dict[str, str]) -> Column:
    """Trim and look up the lower-cased value; unknown values pass through trimmed."""
    t = trim_ws(c)
    return F.coalesce(_literal_map(mapping)[F.lower(t)], t)


def normalize_priority(c: Column) -> Column:
    return map_vocabulary(c, PRIORITY_MAP)


def normalize_status(c: Column) -> Column:
    return map_vocabulary(c, STATUS_MAP)


def parse_flag(c: Column) -> Column:
    """Strict yes/no parse; anything unclear stays null, never false."""
    t = F.lower(trim_ws(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))
