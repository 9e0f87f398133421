"""Suffix order of a sequence by grouping, in time linear to its length."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_order(symbols: list[int]) -> list[int]:
    """Where the suffixes of ``symbols`` start, smallest suffix first.

    Suffixes are grouped by their longest prefix that is a Lyndon word. Groups
    begin as the suffixes of one first symbol. From the highest group down, each
    suffix finds the nearest one before it in a lower group: the prefix of that
    one goes on with the prefix of this group, so it moves up within its group, the
    further the more prefixes follow. Then, from the smallest suffix on, each one
    tells which suffixes end their prefix where it starts; they come next in their
    groups. No group is sorted and no shorter sequence is named and solved.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)  # stable: places rise within a group
    place, first = [0] * n, [0] * n
    size = [0] * n  # by the place where a group starts
    start = 0
    for k, i in enumerate(order):
        if symbols[i] != symbols[order[start]]:
            start = k
        place[i], first[i] = k, start
        size[start] += 1
    before = [-1] * n
    top = n
    while top:
        group = first[order[top - 1]]
        if group == top - 1:  # one suffix alone: the same steps without the counting
            top, j = group, order[group] - 1
            while j >= 0 and first[j] >= group:
                j = before[j]
            before[order[group]] = j
            if j >= 0 and size[g := first[j]] > 1:
                size[g] -= 1
                last = g + size[g]
                other, at = order[last], place[j]
                order[at], order[last] = other, j
                place[other], place[j], first[j], size[last] = at, last, last, 1
            continue
        members = sorted(order[group:top])
        top = group
        follow: Counter = Counter()
        for i in members:
            j = i - 1
            while j >= 0 and first[j] >= group:
                j = before[j]
            before[i] = j
            if j >= 0:
                follow[j] += 1
        by_count = defaultdict(list)
        for j, count in follow.items():
            by_count[count].append(j)
        for count in sorted(by_count, reverse=True):
            moved: Counter = Counter()
            for j in by_count[count]:
                g = first[j]
                moved[g] += 1
                last = g + size[g] - moved[g]
                other, at = order[last], place[j]
                order[at], order[last] = other, j
                place[other], place[j] = at, last
            for g, many in moved.items():
                if many < size[g]:
                    size[g] -= many
                    size[g + size[g]] = many
                    for k in range(g + size[g], g + size[g] + many):
                        first[order[k]] = g + size[g]
    free = list(range(n))
    out, done = [-1] * n, [False] * n

    def settle(j: int) -> None:
        while j >= 0 and not done[j]:
            out[free[first[j]]] = j
            free[first[j]] += 1
            done[j] = True
            j = before[j]

    settle(n - 1)  # these prefixes end with the sequence, which is smaller than any suffix
    for k in range(n):
        settle(out[k] - 1)
    return out
