"""Suffix arrays in linear time by grouping.

Two passes, without recursion or renaming. The first sorts suffixes into groups
that share their longest Lyndon prefix: groups are visited in descending order,
and each suffix of a group lengthens the prefix of the nearest suffix before it
that belongs to a lower group. The second pass emits the order within every
group from the order of the suffixes that follow the prefixes.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    A shorter suffix that is a prefix of another comes first.
    """
    text = np.append(symbols.astype(np.int64) - (symbols.min() if len(symbols) else 0) + 1, 0)
    size = len(text)
    first = np.argsort(text, kind="stable")
    cuts = np.flatnonzero(np.diff(text[first], prepend=-1))
    place = np.empty(size, np.int64)
    place[first] = np.arange(size)
    # A group is a stretch of ``order`` and goes by its first place.
    order, place = first.tolist(), place.tolist()
    group = cuts[np.searchsorted(cuts, np.arange(size), "right") - 1][place].tolist()
    last = dict(zip(cuts.tolist(), [*(cuts[1:] - 1).tolist(), size - 1]))
    before = list(range(-1, size - 1))  # the nearest earlier suffix that may be in a lower group
    done = bytearray(size)

    top = size - 1
    while top >= 0:
        start = group[order[top]]
        members = sorted(order[start:top + 1])  # earlier ones first: later searches skip what they passed
        for i in members:
            done[i] = 1
        times: dict[int, int] = {}
        for i in members:
            at = before[i]
            while at >= 0 and done[at]:
                at = before[at]
            before[i] = at
            if at >= 0:
                times[at] = times.get(at, 0) + 1
        by_times: dict[int, list[int]] = {}
        for i, count in times.items():
            by_times.setdefault(count, []).append(i)
        for count in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for i in by_times[count]:
                own = group[i]
                end = last[own]
                moved.setdefault(own, end)
                other, at = order[end], place[i]
                order[end], order[at], place[i], place[other] = i, other, end, at
                last[own] = end - 1
            for own, end in moved.items():
                if last[own] >= own:  # else the whole group moved and keeps its name
                    last[last[own] + 1] = end
                else:
                    last[own] = end
            for i in by_times[count]:
                own = group[i]
                if last[own] < place[i]:
                    group[i] = last[own] + 1
        top = start - 1

    free = list(range(size))  # next free place of each group, by its name
    result = [-1] * size
    result[0] = size - 1
    free[group[size - 1]] += 1
    placed = bytearray(size)
    placed[size - 1] = 1
    for at in range(size):
        i = result[at] - 1
        while i >= 0 and not placed[i]:
            own = group[i]
            result[free[own]] = i
            free[own] += 1
            placed[i] = 1
            i = before[i]
    return np.array(result[1:], np.int64)
