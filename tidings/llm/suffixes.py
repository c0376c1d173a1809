"""Suffix arrays of byte strings in numpy, for finding repeats of a fixed length."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` (uint8), sorted by all the bytes that follow.

    Larsson and Sadakane's refinement: suffixes are first sorted by eight bytes;
    then each group of equal ones is sorted by the groups that its members reach a
    group's depth later, which doubles the depth. Groups of one are left alone."""
    n = len(data)
    key = np.zeros(n + 8, np.uint64)
    key[:n] = data
    for width in (1, 2, 4):
        key[: n + 8 - width] = (key[: n + 8 - width] << np.uint64(8 * width)) | key[width:]
    order = np.argsort(key[:n], kind="stable")
    ranked = key[order]
    new = np.ones(n, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    rank = np.zeros(n + 1, np.int64)  # 0 beyond the end
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    known = 8
    while True:
        last = np.append(new[1:], True)
        rows = np.flatnonzero(~(new & last))
        if not len(rows):
            return order
        members = order[rows]
        group, later = rank[members], rank[np.minimum(members + known, n)]
        turn = np.lexsort((later, group))
        members, group, later = members[turn], group[turn], later[turn]
        order[rows] = members
        split = np.ones(len(rows), bool)
        split[1:] = (group[1:] != group[:-1]) | (later[1:] != later[:-1])
        new[rows] = split
        rank[members] = rows[np.flatnonzero(split)][np.cumsum(split) - 1] + 1
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, how many bytes (up to ``most``) its suffix shares with the
    one before it.

    Kasai's rule: the next suffix of a text shares at most one byte less. The text is
    cut at ``starts`` (the first is 0), and all pieces advance together."""
    counts = np.diff(starts, append=len(data))
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data.astype(np.int16), np.full(most + 1, -1, np.int16)])
    shared = np.zeros(n, np.int32)
    length = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max()) if len(counts) else 0):
        runs = np.flatnonzero(counts > step)
        at = starts[runs] + step
        other = before[at]
        have = np.where(other >= 0, np.maximum(length[runs] - 1, 0), 0)
        active = np.flatnonzero(other >= 0)
        while len(active):
            a, b = at[active] + have[active], other[active] + have[active]
            same = (padded[a] == padded[b]) & (b < n) & (have[active] < most)
            active = active[same]
            have[active] += 1
        length[runs] = have
        shared[at] = have
    return shared[order]
