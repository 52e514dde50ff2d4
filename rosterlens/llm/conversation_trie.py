"""A prefix trie of conversations: which openings they share, and what sharing them saves.

Every turn gets an id of fixed width, so a conversation is a byte string and conversations with a common
opening have a common prefix. The distinct strings are range-sorted, and each task builds adaptive radix
trees over its range. A tree's bytes only matter where a turn ends: there it gives a node. Neighbouring
trees share the path between them; what that path counts twice is taken back before the parts of a
node are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored
from rosterlens.llm.radix_tree import RadixTree
from rosterlens.llm.turn_order import in_turn_order, joined_by_conversation

ID_BYTES = 20  # 4 for the text's length, 16 for a digest of role and text
TREE_BYTES = 4 << 20  # a task starts a new tree after so many bytes of paths
PARTS = "node binary, depth long, parent binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, first_path binary, last_path binary"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: the ids of a conversation's turns, one after the other.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null first,
    equal ones by role and text; a null role or text is empty. ``conversations`` adds the ``conv_id`` of
    conversations that may have no turns; their path is empty. An empty table gives no rows. A path
    takes 20 bytes a turn and is one value of a row.
    """
    length = F.lpad(F.hex(F.octet_length("text")), 8, "0")
    turn_id = F.concat(length, F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    lines = joined_by_conversation(in_turn_order(turns, turn_id=turn_id), "turn_id")
    if conversations is not None:
        lines = lines.unionByName(conversations.select("conv_id", F.lit("").alias("line")))
        lines = lines.groupBy("conv_id").agg(F.max("line").alias("line"))
    return lines.select("conv_id", F.unhex("line").alias("path"))


def path_node(path: str = "path"):
    """The trie node at which a path ends."""
    return F.unhex(F.md5(path))


def prefix_trie(paths: DataFrame, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) to whole conversations.

    Returns ``node`` (its key), ``depth`` (turns), ``parent``, and as long values: ``conv_id``, the smallest
    conversation that starts so; ``parent_conv_id``, that of the opening one turn shorter (null at depth
    0); ``n_convs``, how many start so; ``n_children``, openings one turn longer; ``n_leaves``, openings
    from here on that nothing continues; ``saved_tokens``, the bytes of text saved when each shared turn
    from here on is stored or computed once. Conversations with equal paths count one by one. No rows
    without conversations. A task builds its trees one after another, each over about ``tree_bytes`` of paths.
    """
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    ranged = distinct.repartitionByRange("path").sortWithinPartitions("path")
    parts = stored(ranged.mapInArrow(partial(_tree_parts, tree_bytes=tree_bytes), PARTS), "trie-parts")

    # One row per tree: the last path of a tree and the first of the next meet.
    before = F.lag("last_path").over(Window.orderBy("first_path"))
    seams = parts.where("first_path IS NOT NULL").select("first_path", before.alias("last_path")).where("last_path IS NOT NULL")
    counted_twice = seams.mapInArrow(_seam_parts, "node binary, " + ", ".join(f"{name} long" for name in SUMS))
    nodes = (
        parts.where("node IS NOT NULL")
        .drop("first_path", "last_path")
        .unionByName(counted_twice, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    )
    nodes = stored(nodes, "trie-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("node", "depth", "parent", "conv_id", "parent_conv_id", *SUMS)


def _tree_parts(batches: Iterator[pa.RecordBatch], tree_bytes: int) -> Iterator[pa.RecordBatch]:
    """The nodes of trees over sorted paths, each counted within its tree, and each tree's first and last path."""
    tree, size, first, path = RadixTree(), 0, None, None
    for batch in batches:
        for path, conv_id, n_convs in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            first = path if first is None else first
            tree.insert(path, (conv_id, n_convs))
            size += len(path) + 1
            if size >= tree_bytes:
                yield _tree_rows(tree, first, path)
                tree, size, first = RadixTree(), 0, None
    if first is not None:
        yield _tree_rows(tree, first, path)


def _tree_rows(tree: RadixTree, first: bytes, last: bytes) -> pa.RecordBatch:
    # One entry per node, parents before their children.
    keys, depths, above, text_bytes, smallest, members = [], [], [], [], [], []
    open_nodes: list[tuple[int, object]] = []  # the entry and the running digest at each depth of the current path

    def enter(depth: int, digest, size: int) -> None:
        del open_nodes[depth:]
        above.append(open_nodes[-1][0] if open_nodes else -1)
        open_nodes.append((len(keys), digest))
        keys.append(digest.digest())
        depths.append(depth)
        text_bytes.append(size)
        smallest.append(None)
        members.append(0)

    enter(0, hashlib.md5(), 0)
    path = bytearray()
    for start, run, value in tree.walk():
        del path[start:]
        path += run
        for depth in range(start // ID_BYTES + 1, len(path) // ID_BYTES + 1):
            turn = bytes(path[(depth - 1) * ID_BYTES : depth * ID_BYTES])
            digest = open_nodes[depth - 1][1].copy()
            digest.update(turn)
            enter(depth, digest, int.from_bytes(turn[:4], "big"))
        if value is not None:
            ended = open_nodes[len(path) // ID_BYTES][0]
            smallest[ended], members[ended] = value

    children, leaves, saved = [0] * len(keys), [0] * len(keys), [0] * len(keys)
    for node in range(len(keys) - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * text_bytes[node]
        parent = above[node]
        if parent >= 0:
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            members[parent] += members[node]
            smallest[parent] = min(x for x in (smallest[parent], smallest[node]) if x is not None)
    nothing = [None] * len(keys)
    columns = {
        "node": [*keys, None],
        "depth": [*depths, None],
        "parent": [*(keys[a] if a >= 0 else None for a in above), None],
        "conv_id": [*smallest, None],
        "n_convs": [*members, None],
        "n_children": [*children, None],
        "n_leaves": [*leaves, None],
        "saved_tokens": [*saved, None],
        "first_path": [*nothing, first],
        "last_path": [*nothing, last],
    }
    binary = {"node", "parent", "first_path", "last_path"}
    return pa.record_batch({name: pa.array(values, pa.binary() if name in binary else pa.int64()) for name, values in columns.items()})


def _seam_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What both of two neighbouring trees have counted on the path they share, with the sign turned."""
    for batch in batches:
        for first, last in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            digest, keys, sizes = hashlib.md5(), [hashlib.md5().digest()], [0]
            for start in range(0, min(len(first), len(last)), ID_BYTES):
                turn = first[start : start + ID_BYTES]
                if turn != last[start : start + ID_BYTES]:
                    break
                digest.update(turn)
                keys.append(digest.digest())
                sizes.append(int.from_bytes(turn[:4], "big"))
            shared = len(keys) - 1
            # A path that the next tree continues is no leaf, though its own tree took it for one.
            continued = -1 if len(last) == shared * ID_BYTES else 0
            saved, ahead = [], 0
            for size in reversed(sizes):
                ahead += size
                saved.append(ahead)
            counts = [[0] * len(keys), [-1] * shared + [0], [continued] * len(keys), saved[::-1]]
            yield pa.record_batch([pa.array(keys, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], ["node", *SUMS])
