"""Suffix arrays by linear grouping, without recursion or renaming.

Suffixes are first grouped by their first symbol. The groups are then taken
from the highest down. For each suffix of a group the nearest earlier suffix
of a lower group is found by following the pointers of those between, which
are known by then. The suffixes pointed to go on with this group's common
beginning, once for each pointer, so they move up into groups of their own, just
above the one they leave. When all groups are done, each holds the suffixes with
the same longest Lyndon prefix, in order. A single pass from the smallest
suffix on then puts every suffix in its place within its group.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """The group of each suffix, by the place where it begins in sorted order, and the nearest earlier suffix of a lower group."""
    order = np.argsort(symbols, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(symbols[order]) != 0))
    sizes = np.diff(np.append(begins, len(order)))
    group_of = np.empty(len(order), np.int64)
    group_of[order] = np.repeat(begins, sizes)
    group = group_of.tolist()
    size = dict(zip(begins.tolist(), sizes.tolist(), strict=True))
    ending = {start + n: start for start, n in size.items()}
    members = {start: own.tolist() for start, own in zip(size, np.split(order, begins[1:]), strict=True)}
    earlier = [-1] * len(group)

    end = len(group)
    while end:
        start = ending[end]
        pointers: Counter[int] = Counter()
        for suffix in sorted(members.pop(start)):
            if group[suffix] != start:
                continue  # it has moved up
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = earlier[before]
            earlier[suffix] = before
            if before >= 0:
                pointers[before] += 1
        moving: dict[tuple[int, int], list[int]] = defaultdict(list)
        for suffix, times in pointers.items():
            moving[times, group[suffix]].append(suffix)
        # Those with more pointers rank higher, so they take the end of their group first.
        for _, old in sorted(moving, reverse=True):
            own = moving[_, old]
            if len(own) == size[old]:
                continue
            top = old + size[old]
            new = top - len(own)
            members[new], size[new], ending[top], ending[new] = own, len(own), new, old
            size[old] -= len(own)
            for suffix in own:
                group[suffix] = new
        end = start
    return group, earlier


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffixes of ``symbols`` in sorted order. The last symbol must be smaller than all others."""
    group, earlier = lyndon_groups(symbols)
    n = len(group)
    order, free, placed = [-1] * n, list(range(n)), [False] * n
    order[0], placed[n - 1] = n - 1, True
    for rank in range(n):
        suffix = order[rank] - 1
        while suffix >= 0 and not placed[suffix]:
            slot = free[group[suffix]]
            free[group[suffix]] = slot + 1
            order[slot], placed[suffix] = suffix, True
            suffix = earlier[suffix]
    return np.array(order)
