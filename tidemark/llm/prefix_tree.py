"""A tree of ordered sets that finds the sets similar to a new one.

Sets that begin with the same elements share the nodes of that beginning, and
so the overlap counted there. A subtree is left out when the elements still
to come, in the new set or in the subtree, cannot make any of its sets
similar enough, or when all its sets are linked to the new one already.
"""

from __future__ import annotations

import numpy as np


def similar(shared: int, size_a: int, size_b: int, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` of the union, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


class Groups:
    """Disjoint groups of numbers; the least number names its group."""

    def __init__(self) -> None:
        self._up: dict[int, int] = {}

    def find(self, x: int) -> int:
        path = []
        while (up := self._up.get(x, x)) != x:
            path.append(x)
            x = up
        for p in path:
            self._up[p] = x
        return x

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.find(a), self.find(b)))
        self._up[b] = a


class _Node:
    __slots__ = ("part", "children", "members", "least", "most", "one", "mixed")

    def __init__(self, part: np.ndarray, size: int, member: int):
        self.part = part  # the elements between the parent's and the children's
        self.children: dict[int, _Node] = {}
        self.members: list[int] = []  # sets that end here
        self.least = self.most = size  # sizes of the sets in this subtree
        self.one, self.mixed = member, False  # a set of the subtree; whether groups differ in it


class PrefixTree:
    """Sets of ascending hashes; ``add`` links each new set into ``groups``."""

    def __init__(self, percent: int):
        self.percent = percent
        self.groups = Groups()
        self._root = _Node(np.zeros(0, np.uint64), 0, -1)
        self._sizes: dict[int, int] = {}

    def add(self, member: int, elements: np.ndarray) -> None:
        """Link ``member`` with all similar sets added before, then keep it."""
        self._link(member, elements)
        self._insert(member, elements)
        self._sizes[member] = len(elements)

    def _link(self, member: int, elements: np.ndarray) -> None:
        find, size, percent = self.groups.find, len(elements), self.percent
        stack = [(child, 0, 0, 0) for child in self._root.children.values()]
        while stack:
            node, shared, seen, depth = stack.pop()
            if not node.mixed and find(node.one) == find(member):
                continue
            most = shared + min(size - seen, node.most - depth)
            if (100 + percent) * most < percent * (size + node.least):
                continue
            part = node.part
            end = int(np.searchsorted(elements, part[-1], "right"))
            window = elements[seen:end]
            if len(window):
                at = np.searchsorted(window, part)
                shared += int(np.count_nonzero(window[np.minimum(at, len(window) - 1)] == part))
            depth += len(part)
            if node.members and similar(shared, size, depth, percent):
                for other in node.members:
                    self.groups.join(member, other)
            stack += [(child, shared, end, depth) for child in node.children.values()]

    def _insert(self, member: int, elements: np.ndarray) -> None:
        node, seen, size = self._root, 0, len(elements)
        while seen < size:
            first = int(elements[seen])
            child = node.children.get(first)
            if child is None:
                node.children[first] = leaf = _Node(elements[seen:], size, member)
                leaf.members.append(member)
                return
            n = min(len(child.part), size - seen)
            differs = np.flatnonzero(child.part[:n] != elements[seen : seen + n])
            common = int(differs[0]) if len(differs) else n
            if common < len(child.part):
                upper = _Node(child.part[:common], child.least, child.one)
                upper.most, upper.mixed = child.most, child.mixed
                upper.children[int(child.part[common])] = child
                child.part = child.part[common:]
                node.children[first] = child = upper
            child.least, child.most = min(child.least, size), max(child.most, size)
            child.mixed = child.mixed or self.groups.find(child.one) != self.groups.find(member)
            node, seen = child, seen + common
        node.members.append(member)
