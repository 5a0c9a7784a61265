"""Cutting a series where it moves to a lasting new level.

The cost of a segment is the sum of absolute distances to its median, which a few outliers hardly move.
The costs of all segments of a series come from one sweep: start with the sorted values of every tail,
take away the last value again and again, and follow the median, which moves by one place at most.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

TIE = 1e-9


def median_costs(values: np.ndarray) -> np.ndarray:
    """``costs[start, end]``: sum of absolute distances of ``values[start:end]`` to their median."""
    n = len(values)
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts, places = np.arange(n), np.arange(n + 2)
    # linked lists over sorted places 1..n, one per start, holding the values from the start on
    held = order[None, :] >= starts[:, None]
    edge = np.ones((n, 1), dtype=bool)
    marks = np.hstack([edge, held, edge])
    up = np.minimum.accumulate(np.where(marks, places, n + 1)[:, ::-1], axis=1)[:, ::-1]
    up = np.hstack([up[:, 1:], np.full((n, 1), n + 1)])
    down = np.maximum.accumulate(np.where(marks, places, 0), axis=1)
    down = np.hstack([np.zeros((n, 1), dtype=np.int64), down[:, :-1]])
    size = n - starts
    # the lower middle value of each tail
    middle = 1 + np.argmax(np.cumsum(held, axis=1) == ((size + 1) // 2)[:, None], axis=1)
    costs = np.zeros((n, n + 1))
    costs[:, n] = np.where(held, np.abs(ordered[None, :] - ordered[middle - 1][:, None]), 0.0).sum(axis=1)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(1, n + 1)
    up, down, rows = up.ravel(), down.ravel(), starts * (n + 2)
    for end in range(n - 1, 0, -1):
        row, gone, own = rows[:end], place[end], middle[:end]
        odd, lower = (end + 1 - starts[:end]) % 2 == 1, gone <= own
        # an even number of values has two middle ones; the median that stays is the one further from the lost value
        stays = np.where(~odd & lower, up.take(row + own), own)
        costs[:end, end] = costs[:end, end + 1] - np.abs(values[end] - ordered.take(stays - 1))
        middle[:end] = np.where(odd & (gone >= own), down.take(row + own), stays)
        before, behind = down.take(row + gone), up.take(row + gone)
        up[row + before], down[row + behind] = behind, before
    return costs


def cheapest_cuts(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Ends of the segments, each of at least ``least`` values, with the smallest cost plus ``penalty`` per segment.

    Equal costs: fewer segments, then the earlier first cut.  Short series are one segment.
    """
    n = len(values)
    if n < 2 * least:
        return [n]
    costs = median_costs(values)
    total, pieces, first, back = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = 0.0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        sums = total[starts] + costs[starts, end] + penalty
        tied = starts[sums <= sums.min() + TIE]
        cut = np.where(pieces[tied] == 1, tied, first[tied])
        start = tied[np.lexsort((cut, pieces[tied]))[0]]
        total[end], pieces[end], back[end] = sums[start], pieces[start] + 1, start
        first[end] = start if pieces[start] == 1 else first[start]
    ends = [n]
    while back[ends[-1]]:
        ends.append(int(back[ends[-1]]))
    return ends[::-1]


cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need numpy but not this package
