"""A compacted trie of sequences that is entered at any depth by hashing.

A node stands for all prefixes on the edge that leads to it. It is found under one
of them, its handle: the prefix whose length is divisible by the highest power of
two. A sequence therefore finds the deepest node on its way by halving the range
of depths, in about log2 of its length lookups, however deep the trie is.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """Prefixes of ``keys`` with lengths in (low, depth]; ``ends`` holds what was
    inserted with sequences that end at ``depth``."""

    __slots__ = ("keys", "low", "depth", "children", "ends")

    def __init__(self, keys: list, low: int, depth: int):
        self.keys, self.low, self.depth = keys, low, depth
        self.children: dict[Any, Node] = {}
        self.ends: list = []


class ZFastTrie:
    """Sequences are given as ``keys``: key d - 1 identifies their first d elements."""

    def __init__(self):
        self.root = Node([], 0, 0)
        self.handles: dict[Any, Node] = {}

    def _enter(self, node: Node) -> None:
        self.handles[node.keys[two_fattest(node.low, node.depth) - 1]] = node

    def locate(self, keys: list) -> Node:
        """The deepest node that stands for a prefix of the sequence in full."""
        node, low, high = self.root, 0, len(keys)
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(keys[middle - 1])
            if found and found.depth <= len(keys) and found.keys[found.depth - 1] == keys[found.depth - 1]:
                node, low = found, found.depth
            else:
                high = middle - 1
        return node

    def insert(self, batch: Iterable[tuple[list, Any]]) -> None:
        """Add sequences, each with a value that is kept where it ends."""
        for keys, value in batch:
            node = self.locate(keys)
            if node.depth < len(keys):
                node = self._extended(node, keys)
            node.ends.append(value)

    def _extended(self, node: Node, keys: list) -> Node:
        """A new node for the whole sequence below ``node``, where it leaves the trie."""
        child = node.children.get(keys[node.depth])
        if child:  # the sequence leaves, or ends, on the way to this child
            low, high = node.depth + 1, min(child.depth, len(keys))
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if child.keys[middle - 1] == keys[middle - 1] else (low, middle - 1)
            del self.handles[child.keys[two_fattest(child.low, child.depth) - 1]]
            fork = Node(child.keys, node.depth, low)
            node.children[keys[node.depth]] = fork
            fork.children[child.keys[low]] = child
            child.low = low
            self._enter(fork)
            self._enter(child)
            node = fork
        if node.depth == len(keys):
            return node
        leaf = Node(keys, node.depth, len(keys))
        node.children[keys[node.depth]] = leaf
        self._enter(leaf)
        return leaf
