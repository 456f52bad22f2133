"""Weighted acyclic automata that map sequences of strings to counts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

Key = tuple[str, ...]


class CountTransducer:
    """A minimal acyclic transducer: the outputs along the path of a key add up to its count.

    States are numbered so that arcs lead to lower ones; the root is the last. The arcs of state ``s`` are those from
    ``first[s]`` to ``first[s + 1]``, sorted by label. ``finals[s]`` is what a key that ends there adds, or -1.
    """

    COLUMNS = ("labels", "outputs", "targets", "first", "finals")
    SCHEMA = "labels array<string>, outputs array<long>, targets array<int>, first array<int>, finals array<long>"

    def __init__(self, labels: list[str], outputs: list[int], targets: list[int], first: list[int], finals: list[int]):
        self.labels, self.outputs, self.targets, self.first, self.finals = labels, outputs, targets, first, finals

    @classmethod
    def build(cls, entries: Iterable[tuple[Key, int]]) -> CountTransducer:
        """The automaton of ``entries``, whose keys ascend and differ.

        Only the path of the last key is open. What a new key no longer shares with it is closed, and a closed state
        equal to an earlier one becomes that state. Each output is kept as near to the root as all keys below allow.
        """
        out = cls([], [], [], [0], [])
        known: dict[tuple, int] = {}
        last: Key = ()
        path: list[list] = [[-1, []]]  # each open state: what ending there adds, and its arcs [label, output, target]

        def close(depth: int) -> None:
            while len(path) > depth:
                final, arcs = path.pop()
                state = (final, *map(tuple, arcs))
                if state not in known:
                    known[state] = len(out.finals)
                    for column, values in zip((out.labels, out.outputs, out.targets), zip(*arcs)):
                        column.extend(values)
                    out.first.append(len(out.labels))
                    out.finals.append(final)
                if path:
                    path[-1][1][-1][2] = known[state]

        for key, count in entries:
            shared = 0
            while shared < min(len(key), len(last)) and key[shared] == last[shared]:
                shared += 1
            close(shared + 1)
            for depth in range(shared):
                arc, below = path[depth][1][-1], path[depth + 1]
                surplus = arc[1] - min(arc[1], count)
                if surplus:
                    arc[1] -= surplus
                    below[0] += surplus if below[0] >= 0 else 0
                    for further in below[1]:
                        further[1] += surplus
                count -= arc[1]
            for label in key[shared:]:
                path[-1][1].append([label, count, -1])
                path.append([-1, []])
                count = 0
            path[-1][0] = count
            last = key
        close(0)
        return out

    def entries(self) -> Iterator[tuple[Key, int]]:
        """All keys in ascending order with their counts."""
        stack = [((), 0, len(self.finals) - 1)]
        while stack:
            key, count, state = stack.pop()
            if self.finals[state] >= 0:
                yield key, count + self.finals[state]
            for arc in reversed(range(self.first[state], self.first[state + 1])):
                stack.append(((*key, self.labels[arc]), count + self.outputs[arc], self.targets[arc]))

    def union(self, *others: CountTransducer) -> CountTransducer:
        """All keys of these automata, with their counts added up."""
        together = merge(self.entries(), *(x.entries() for x in others), key=itemgetter(0))
        return self.build((key, sum(count for _, count in same)) for key, same in groupby(together, itemgetter(0)))

    def compose(self, wanted: CountTransducer) -> Iterator[tuple[Key, int]]:
        """The keys that ``wanted`` accepts too, with this automaton's counts."""
        stack = [((), 0, len(self.finals) - 1, len(wanted.finals) - 1)]
        while stack:
            key, count, state, other = stack.pop()
            if self.finals[state] >= 0 and wanted.finals[other] >= 0:
                yield key, count + self.finals[state]
            for arc in reversed(range(wanted.first[other], wanted.first[other + 1])):
                label, end = wanted.labels[arc], self.first[state + 1]
                own = bisect_left(self.labels, label, self.first[state], end)
                if own < end and self.labels[own] == label:
                    stack.append(((*key, label), count + self.outputs[own], self.targets[own], wanted.targets[arc]))
