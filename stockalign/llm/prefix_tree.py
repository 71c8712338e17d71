"""Prefix tree used to compare sets within a single task of the Jaccard similarity join."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple


class OrderedSet(NamedTuple):
    """A set of ``size`` elements that stores only those shared with other sets.

    Elements that always co-occur are grouped into ``runs``, sorted in the global order, and
    ``weights`` holds each run's element count. Sets with the same ``label`` are known to be connected.
    """

    label: int
    size: int
    runs: list[tuple[int, int]]
    weights: list[int]

    def remaining(self) -> list[int]:
        """Return the suffix sums of ``weights``, with a trailing 0."""
        return list(accumulate(reversed(self.weights), initial=0))[::-1]


class _Node:
    """A tree node for one run, with pruning bounds over all sets whose paths pass through it."""

    __slots__ = ("children", "ends", "labels", "max_remaining", "min_size")

    def __init__(self, size: int) -> None:
        self.children: dict[tuple[int, int], _Node] = {}
        self.ends: list[OrderedSet] = []
        self.labels: list[int] = []
        self.max_remaining, self.min_size = 0, size


class PrefixTree:
    """Indexes ordered sets by prefix and uses union-find to connect a probe to those meeting the Jaccard threshold."""

    def __init__(self, threshold: Fraction) -> None:
        # Jaccard >= a / b if and only if (a + b) * overlap >= a * (size + other size).
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        self._root = _Node(0)
        self._parents: dict[int, int] = {}

    def insert(self, entry: OrderedSet) -> None:
        """Add a set to the index."""
        node = self._root
        for run, remaining in zip(entry.runs, entry.remaining()[1:]):
            if run not in node.children:
                node.children[run] = _Node(entry.size)
            node = node.children[run]
            node.labels.append(entry.label)
            node.max_remaining, node.min_size = max(node.max_remaining, remaining), min(
                node.min_size, entry.size
            )
        node.ends.append(entry)

    def probe(self, probe: OrderedSet) -> None:
        """Merge the probe's connected component with those of all similar indexed sets."""
        for entry, _ in self.similar(probe, skip_connected=True):
            self._connect(probe.label, entry.label)

    def similar(
        self, probe: OrderedSet, skip_connected: bool = False
    ) -> Iterator[tuple[OrderedSet, int]]:
        """Yield each similar indexed set with the position in ``probe.runs`` of the first shared run.

        The overlap with a prefix is computed once for all sets that share it. A subtree is pruned if
        even its longest suffix cannot reach the overlap required by its smallest set or, with
        ``skip_connected``, if all of its sets are already in the probe's component.
        """
        runs, remaining = probe.runs, probe.remaining()
        stack = [(self._root, 0, 0, 0)]
        while stack:
            node, pos, overlap, first_shared = stack.pop()
            if (
                skip_connected
                and node.labels
                and self._all_connected(node.labels, probe.label)
            ):
                continue
            for entry in node.ends:
                if self._suffices(overlap, probe.size + entry.size):
                    yield entry, first_shared
            for run, child in reversed(node.children.items()):
                next_pos = bisect_left(runs, run, pos)
                next_overlap = overlap
                if next_pos < len(runs) and runs[next_pos] == run:
                    next_pos, next_overlap = (
                        next_pos + 1,
                        overlap + probe.weights[next_pos],
                    )
                if self._suffices(
                    next_overlap + min(remaining[next_pos], child.max_remaining),
                    probe.size + child.min_size,
                ):
                    stack.append(
                        (
                            child,
                            next_pos,
                            next_overlap,
                            first_shared if overlap else next_pos - 1,
                        )
                    )

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield (label, root) for each non-root label, where the root is the smallest label in its component."""
        return ((label, self._find(label)) for label in list(self._parents))

    def _suffices(self, overlap: int, total_size: int) -> bool:
        return self._per_overlap * overlap >= self._per_size * total_size

    def _all_connected(self, labels: list[int], label: int) -> bool:
        """Check that all ``labels`` are connected to ``label``, popping redundant ones for amortized constant time."""
        root = self._find(label)
        if self._find(labels[-1]) != root:
            return False
        while len(labels) > 1 and self._find(labels[-2]) == root:
            labels.pop()
        return len(labels) == 1

    def _connect(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self._find(left), self._find(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def _find(self, label: int) -> int:
        root = label
        while root in self._parents:
            root = self._parents[root]
        while label != root:
            self._parents[label], label = root, self._parents[label]
        return root
