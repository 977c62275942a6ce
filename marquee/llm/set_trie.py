"""A prefix tree over ordered sets that finds similar sets.

Sets are stored as paths of element ranks, common elements first, so that
similar sets share the upper part of their paths. A search carries the overlap
with a path down the tree, which serves every set below, and turns back when
even a full match of what remains could not reach the threshold.
"""

from __future__ import annotations

import numpy as np


def similar(common: int, one: int, other: int) -> bool:
    """Whether intersection over union is at least 0.8, in whole numbers."""
    return 9 * common >= 4 * (one + other)


class _Node:
    __slots__ = ("label", "children", "ends", "smallest", "longest", "member")

    def __init__(self, label: np.ndarray, size: int, length: int, member: int):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.ends: list[int] = []
        self.smallest = size  # of the sets below
        self.longest = length  # most ranks on a path below
        self.member: int | None = member  # any set below, while all of them are linked


class SetTrie:
    """Sets given once as ``arrays`` of elements with full ``sizes``; added and searched by number.

    Sets already known to be linked, directly or not, are not compared again.
    """

    def __init__(self, arrays: list[np.ndarray], sizes: list[int]):
        elements, places, counts = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
        ranks = np.empty(len(elements), np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(elements))
        shared = int((counts > 1).sum())  # elements of one set only come last and never match
        edges = np.cumsum([0, *map(len, arrays)])
        numbers = ranks[places]
        self.paths = [np.sort(numbers[a:b][numbers[a:b] < shared]) for a, b in zip(edges, edges[1:])]
        self.sizes = sizes
        self.present = np.zeros(shared, bool)
        self.parents = list(range(len(arrays)))
        self.root = _Node(np.zeros(0, np.int64), 1 << 60, 0, 0)
        self.root.member = None

    def find(self, member: int) -> int:
        while self.parents[member] != member:
            self.parents[member] = self.parents[self.parents[member]]
            member = self.parents[member]
        return member

    def union(self, one: int, other: int) -> None:
        self.parents[self.find(one)] = self.find(other)

    def add(self, number: int) -> None:
        path, size, node = self.paths[number], self.sizes[number], self.root
        length = len(path)
        while True:
            node.smallest = min(node.smallest, size)
            node.longest = max(node.longest, length)
            if node.member is not None and self.find(node.member) != self.find(number):
                node.member = None
            if not len(path):
                node.ends.append(number)
                return
            child = node.children.get(int(path[0]))
            if child is None:
                leaf = _Node(path, size, length, number)
                leaf.ends.append(number)
                node.children[int(path[0])] = leaf
                return
            both = min(len(path), len(child.label))
            differ = np.flatnonzero(path[:both] != child.label[:both])
            same = int(differ[0]) if len(differ) else both
            if same < len(child.label):  # split the edge where the paths part
                upper = _Node(child.label[:same], child.smallest, child.longest, 0)
                upper.member = child.member
                child.label = child.label[same:]
                upper.children[int(child.label[0])] = child
                node.children[int(path[0])] = child = upper
            path, node = path[same:], child

    def search(self, number: int) -> list[int]:
        """Sets similar to this one, one for each group of sets it was not linked with yet."""
        path, size, links = self.paths[number], self.sizes[number], []
        self.present[path] = True
        stack = [(self.root, 0, 0)]
        while stack:
            node, common, depth = stack.pop()
            if node.member is not None and self.find(node.member) == self.find(number):
                continue
            if len(node.label):
                common += int(np.count_nonzero(self.present[node.label]))
                depth += len(node.label)
                left = len(path) - int(np.searchsorted(path, node.label[-1], "right"))
                if not similar(common + min(left, node.longest - depth), size, node.smallest):
                    continue
            for other in node.ends:
                if similar(common, size, self.sizes[other]) and self.find(other) != self.find(number):
                    self.union(number, other)
                    links.append(other)
            stack.extend((child, common, depth) for child in node.children.values())
        self.present[path] = False
        return links
