"""An adaptive radix tree over byte keys: compressed paths, and nodes that grow with their children."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Node:
    """A run of bytes that all keys below share, then one child per next byte.

    Up to 16 children are held as a sorted list of bytes beside a list of nodes. Up to 48 are found
    through a table of 256 small numbers, more directly by their byte.
    """

    __slots__ = ("run", "value", "bytes", "children", "count")

    def __init__(self, run: bytes, value: object = None) -> None:
        self.run = run
        self.value = value
        self.bytes: bytearray | None = bytearray()
        self.children: list[Node | None] = []
        self.count = 0

    def child(self, byte: int) -> Node | None:
        if self.count > 48:
            return self.children[byte]
        if self.count > 16:
            slot = self.bytes[byte]
            return self.children[slot - 1] if slot else None
        at = bisect_left(self.bytes, byte)
        return self.children[at] if at < self.count and self.bytes[at] == byte else None

    def replace(self, byte: int, node: Node) -> None:
        if self.count > 48:
            self.children[byte] = node
        elif self.count > 16:
            self.children[self.bytes[byte] - 1] = node
        else:
            self.children[bisect_left(self.bytes, byte)] = node

    def add(self, byte: int, node: Node) -> None:
        if self.count == 16:
            slots = bytearray(256)
            for slot, known in enumerate(self.bytes, 1):
                slots[known] = slot
            self.bytes = slots
        elif self.count == 48:
            self.children = [self.children[slot - 1] if slot else None for slot in self.bytes]
            self.bytes = None
        self.count += 1
        if self.count > 48:
            self.children[byte] = node
        elif self.count > 16:
            self.children.append(node)
            self.bytes[byte] = self.count
        else:
            at = bisect_left(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.children.insert(at, node)

    def in_order(self) -> list[Node]:
        """The children by ascending byte."""
        if self.count > 48:
            return [node for node in self.children if node is not None]
        if self.count > 16:
            return [self.children[slot - 1] for slot in self.bytes if slot]
        return self.children


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    low = 0
    while end - low > 1:
        middle = (low + end) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            end = middle
    return low


class RadixTree:
    """Byte keys with a value each."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        """Set the value of a key."""
        above, node, at = None, self.root, 0
        while True:
            same = _shared(node.run, key[at : at + len(node.run)])
            if same < len(node.run):  # the key leaves the run here: split it
                fork = Node(node.run[:same])
                fork.add(node.run[same], node)
                above.replace(node.run[0], fork)
                node.run = node.run[same:]
                node = fork
            at += same
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], Node(key[at:], value))
                return
            above, node = node, below

    def walk(self) -> Iterator[tuple[int, bytes, object]]:
        """Every run with the length of the path above it and its value, by ascending path."""
        waiting = [(0, self.root)]
        while waiting:
            start, node = waiting.pop()
            yield start, node.run, node.value
            end = start + len(node.run)
            waiting.extend((end, child) for child in reversed(node.in_order()))
