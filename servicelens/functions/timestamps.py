"""Timestamp parsing that never depends on the session time zone.

Whole Arrow batches are parsed at once, as arrays of characters. A candidate
format matches when every character fits its *shape* (digits shown as '9') and
the digits form a real calendar time (30 February or hour 25 give null). Values
carrying a zone offset are shifted to UTC. No step consults the session time
zone, so daylight-saving gaps never move a wall-clock time.

One format is chosen per export and column: the one matching most values,
ties to the lower number. That keeps day and month from swapping with row
order.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate formats, numbered in tie-break order.
FORMATS = {
    1: "yyyy-MM-dd HH:mm:ss",
    2: "yyyy-MM-dd'T'HH:mm:ss[.fraction][Z|+hh:mm|+hhmm]",
    3: "MM/dd/yyyy HH:mm",
    4: "dd/MM/yyyy HH:mm",
    5: "MM/dd/yyyy hh:mm a",
    6: "dd/MM/yyyy hh:mm a",
    7: "MM-dd-yyyy hh:mm:ss a",
    8: "dd-MM-yyyy hh:mm:ss a",
}
FORMAT_NUMBERS = list(FORMATS)

# The shape of each format: '9' is any digit, 'A' one of AaPp, 'M' one of Mm. Format 2 may go on after its shape.
_SHAPES = {
    1: "9999-99-99 99:99:99",
    2: "9999-99-99T99:99:99",
    3: "99/99/9999 99:99",
    4: "99/99/9999 99:99",
    5: "99/99/9999 99:99 AM",
    6: "99/99/9999 99:99 AM",
    7: "99-99-9999 99:99:99 AM",
    8: "99-99-9999 99:99:99 AM",
}
_MONTH_FIRST = {3, 5, 7}
# Characters looked at, one more than the longest shape has.
_WIDTH = 23
_ISO_END = re.compile(r"(?:[.]([0-9]+))?(?:Z|([+-])([0-9]{2}):?([0-9]{2}))?")
_SECOND = 1_000_000


class _Cells:
    """The trimmed cells of a batch as rows of character codes."""

    def __init__(self, cells: pa.Array):
        self.texts = [cell.strip() if cell else "" for cell in cells.to_pylist()]
        self.lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.codes = np.array(self.texts, f"U{_WIDTH}").view(np.uint32).reshape(-1, _WIDTH)
        self.fitting: dict[str, np.ndarray] = {}

    def fits(self, shape: str) -> np.ndarray:
        """Positions of the cells whose characters fit a shape."""
        if shape not in self.fitting:
            rows = np.flatnonzero(self.lengths >= len(shape) if "T" in shape else self.lengths == len(shape))
            for place, mark in enumerate(shape):
                code = self.codes[rows, place]
                rows = rows[(code >= 48) & (code <= 57) if mark == "9" else np.isin(code, [ord(c) for c in {"A": "AaPp", "M": "Mm"}.get(mark, mark)])]
            self.fitting[shape] = rows
        return self.fitting[shape]

    def parse(self, fmt: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cells that format number ``fmt`` parses, and their microseconds since 1970."""
        shape = _SHAPES[fmt]
        rows = self.fits(shape)
        codes = self.codes[rows].astype(np.int64)
        numbers = [sum((codes[:, place] - 48) * 10 ** (run.end() - 1 - place) for place in range(*run.span())) for run in re.finditer("9+", shape)]
        if shape.startswith("9999"):
            year, month, day = numbers[:3]
        else:
            year, month, day = numbers[2], *(numbers[:2] if fmt in _MONTH_FIRST else numbers[1::-1])
        hour, minute, second = (*numbers[3:], 0)[:3]
        valid = (month >= 1) & (month <= 12) & (minute < 60) & (second < 60)
        if shape.endswith("AM"):
            valid &= (hour >= 1) & (hour <= 12)
            hour = hour % 12 + 12 * np.isin(codes[:, len(shape) - 2], [ord("P"), ord("p")])
        months = ((year - 1970) * 12 + month - 1).astype("datetime64[M]")
        first = months.astype("datetime64[D]").astype(np.int64)
        valid &= (hour < 24) & (day >= 1) & (day <= (months + 1).astype("datetime64[D]").astype(np.int64) - first)
        micros = (((first + day - 1) * 24 + hour) * 60 + minute) * 60 * _SECOND + second * _SECOND
        if fmt == 2:
            shifts = {end: _iso_shift(end) for end in {self.texts[row][len(shape):] for row in rows}}
            found = [shifts[self.texts[row][len(shape):]] for row in rows]
            valid &= np.array([shift is not None for shift in found], bool)
            micros = micros + np.array([shift or 0 for shift in found], np.int64)
        return rows[valid], micros[valid]


def _iso_shift(end: str) -> int | None:
    """Microseconds that the fraction and zone offset after an ISO time add to it; None if they are something else."""
    found = _ISO_END.fullmatch(end)
    if not found:
        return None
    fraction, sign, hours, minutes = found.groups()
    offset = (int(hours) * 60 + int(minutes)) * (-1 if sign == "-" else 1) if sign else 0
    return int((fraction or "0")[:6].ljust(6, "0")) - offset * 60 * _SECOND


def _matching_formats(cells: pa.Array) -> pa.Array:
    batch = _Cells(cells)
    bits = np.zeros(len(cells), np.int32)
    for k in FORMAT_NUMBERS:
        bits[batch.parse(k)[0]] |= 1 << k
    return pa.array(bits)


def _parse_cells(cells: pa.Array, formats: pa.Array) -> pa.Array:
    batch = _Cells(cells)
    chosen = formats.fill_null(0).to_numpy(zero_copy_only=False)
    micros, missing = np.zeros(len(cells), np.int64), np.ones(len(cells), bool)
    for k in set(chosen.tolist()) & FORMATS.keys():
        rows, values = batch.parse(k)
        wanted = chosen[rows] == k
        micros[rows[wanted]], missing[rows[wanted]] = values[wanted], False
    return pa.array(micros, pa.timestamp("us"), mask=missing)


def matching_formats(c: Column) -> Column:
    """The formats that parse a raw cell, as a number with bit ``k`` set for format number ``k``."""
    return F.arrow_udf(_matching_formats, "int")(c)


def format_match_counts(prefix: str) -> list[Column]:
    """Aggregates counting, per candidate format, the values it parses; reads
    ``<prefix>_formats``, made by ``matching_formats``."""
    return [F.count_if(F.col(f"{prefix}_formats").bitwiseAND(1 << k) != 0).alias(f"{prefix}_{k}") for k in FORMAT_NUMBERS]


def best_format(prefix: str) -> Column:
    """The format number with the most matches (ties to the lower number), or
    null when nothing matched; reads the columns of ``format_match_counts``."""
    best = F.greatest(*[
        F.struct(F.col(f"{prefix}_{k}").alias("n"), F.lit(-k).alias("neg")) for k in FORMAT_NUMBERS
    ])
    return F.when(best["n"] > 0, -best["neg"]).cast("int")


def parse_timestamp(c: Column, fmt_number: Column | int) -> Column:
    """Parse a raw cell with the given format number; null unless the whole
    trimmed text has the format's shape and forms a real calendar time."""
    fmt = F.lit(fmt_number) if isinstance(fmt_number, int) else fmt_number
    return F.arrow_udf(_parse_cells, "timestamp_ntz")(c, fmt)
