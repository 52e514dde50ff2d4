"""Repairing the structure of chat conversations at the least cost.

A conversation is sound when it is empty, or an optional system turn followed by pairs of a user and an
assistant turn, with nothing blank, repeated or cut off. What a repair costs depends only on each turn's
role and fault, its signature. Signatures are read from the end: conversations that end alike share the
nodes of one automaton, and the cheapest way from a node to the end is worked out once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.turn_order import in_turn_order, joined_by_conversation

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"

REROLE, DELETE, INSERT, KEPT_TRUNCATED = 1, 2, 5, 5

# A signature has one letter per turn: its role (s, u, a, x for any other), upper case if truncated, or "-"
# if the turn must go. Before that, turns that must go are told apart by role: s, u, a, x become 1, 2, 3, 4.
MUST_GO = "-"

# The roles that may follow in a sound conversation, by state, and the state they lead to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The role that a new or changed turn gets, by state.
NEW_ROLE = ("u", "u", "a", "u")
NAMES = {"u": "user", "a": "assistant"}
# A conversation may end in states 0 and 3; from 1 and 2 the missing turns are inserted.
END_COSTS = (0, 2 * INSERT, INSERT, 0)
END_EDITS = ("", "II", "I", "")


class Node(NamedTuple):
    """All conversation ends whose repairs cost the same from every state, but for a constant."""

    costs: tuple[int, ...]  # to the end, by state, less the least of them
    least: int  # what the least cost grew by
    edits: tuple[tuple[str, int], ...]  # by state: the edits up to this turn, and the state after it


@lru_cache(maxsize=None)
def node_before(turn: str, ahead: tuple[int, ...]) -> Node:
    """The node of a turn in front of an end with the given costs.

    Costs from two states differ by a few insertions at most, so there are few nodes however many
    conversations there are.
    """
    role, extra = turn.lower(), KEPT_TRUNCATED if turn.isupper() else 0
    options = []
    for state in range(4):
        ways = [(DELETE + ahead[state], "D", state)]
        if turn != MUST_GO:
            changed = FOLLOWS[state][NEW_ROLE[state]]
            ways.append((REROLE + extra + ahead[changed], "R", changed))
            if role in FOLLOWS[state]:
                kept = FOLLOWS[state][role]
                ways.append((extra + ahead[kept], "K", kept))
        options.append(min(ways))
    best = [(cost, edit, after) for cost, edit, after in options]
    for _ in range(3):  # no cheapest repair inserts more than three turns in one place
        for state in range(4):
            cost, edits, after = best[FOLLOWS[state][NEW_ROLE[state]]]
            best[state] = min(best[state], (INSERT + cost, "I" + edits, after))
    least = min(cost for cost, _, _ in best)
    return Node(tuple(cost - least for cost, _, _ in best), least, tuple((edits, after) for _, edits, after in best))


def cheapest_repairs(backwards: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature, read from its end; sorted signatures share most of the work."""
    known, nodes, costs = "", [], [0]
    for signature in backwards:
        shared = len(commonprefix((known, signature)))
        del nodes[shared:], costs[shared + 1 :]
        for turn in signature[shared:]:
            nodes.append(node_before(turn, nodes[-1].costs if nodes else END_COSTS))
            costs.append(costs[-1] + nodes[-1].least)
        known, state, edits = signature, 0, []
        for node in reversed(nodes):
            done, state = node.edits[state]
            edits.append(done)
        yield costs[-1] + (nodes[-1].costs[0] if nodes else 0), "".join(edits) + END_EDITS[state]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null first, equal ones by
    role and text; a null role or text is empty. A turn has one fault at most: blank (nothing but spaces),
    duplicate (its role and text came earlier) or truncated (it does not end with a full stop, exclamation
    or question mark). Roles count by their first letter.

    Returns one row per conversation: ``conv_id``; ``gaps``, turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal``, neighbours whose roles cannot follow each
    other; ``cost``; and ``audit``, the edits in order. K keeps a turn (0, or 5 if truncated), R changes its role to
    user or assistant (1 more), D deletes it (2), I inserts an empty one (5). Blank and duplicate turns are
    always deleted. Of equally cheap repairs the first in alphabetical order is taken. An empty table gives no
    rows. A conversation's signature and audit take a byte a turn and are single values.
    """
    initial = F.substring("role", 1, 1)
    places = in_turn_order(
        turns,
        turn=F.col("turn"),
        role=F.when(initial.isin("s", "u", "a"), initial).otherwise("x"),
        blank=~F.col("text").rlike(WORD_CHARACTER),
        truncated=~F.col("text").rlike(COMPLETE),
        content=F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))),
    )
    repeated = places.groupBy("conv_id", "content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    judged = (
        places.join(repeated, ["conv_id", "content"], "left")
        .withColumn("duplicate", ~F.col("blank") & F.coalesce(F.col("place") > F.col("first"), F.lit(False)))
        .withColumn("truncated", F.col("truncated") & ~F.col("blank") & ~F.col("duplicate"))
        .withColumn(
            "letter",
            F.when(F.col("blank") | F.col("duplicate"), F.translate("role", "suax", "1234"))
            .when(F.col("truncated"), F.upper("role"))
            .otherwise(F.col("role")),
        )
    )
    count = lambda fault: F.sum(F.col(fault).cast("long")).alias(fault)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = judged.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))

    roles = F.translate("line", "SUAX1234", "suaxsuax")
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    lines = joined_by_conversation(judged, "letter").select(
        "conv_id",
        (F.length("line") - 1 - legal).cast("long").alias("illegal"),
        F.reverse(F.translate("line", "1234", MUST_GO * 4)).alias("backwards"),
    )
    ends = lines.select("backwards").distinct().repartitionByRange("backwards").sortWithinPartitions("backwards")
    repairs = ends.mapInArrow(_repair_rows, "backwards string, cost long, audit string")
    repaired = lines.join(repairs, "backwards").drop("backwards")
    return faults.join(repaired, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(cheapest_repairs(batch.column(0).to_pylist()))
        costs, audits = [f[0] for f in found], [f[1] for f in found]
        yield pa.record_batch([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["backwards", "cost", "audit"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``role`` and ``text``.

    ``repairs`` is the result of ``repair_conversations`` for the same turns. The turns of a conversation
    stand together in one partition, in order. They stream through the task next to their audit, so a long
    conversation takes time there but no memory.
    """
    texts = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("audit")
    )
    heads = repairs.select("conv_id", "audit")
    rows = texts.unionByName(heads, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return in_order.select("conv_id", "audit", "role", "text").mapInArrow(_apply_audits, f"conv_id {kind}, role string, text string")


def _apply_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, audit, at, state = None, "", 0, 0
    for batch in batches:
        out = []

        def insert_turns() -> None:
            nonlocal at, state
            while audit[at : at + 1] == "I":
                out.append((current, NAMES[NEW_ROLE[state]], ""))
                at, state = at + 1, FOLLOWS[state][NEW_ROLE[state]]

        for conv_id, head, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if head is not None:
                current, audit, at, state = conv_id, head, 0, 0
            else:
                edit, at = audit[at], at + 1
                if edit == "R":
                    role = NAMES[NEW_ROLE[state]]
                if edit != "D":
                    out.append((conv_id, role, text))
                    state = FOLLOWS[state][role[0]]
            # Insertions after a turn follow at once, so the last ones need no later row.
            insert_turns()
        columns = zip(*out, strict=True) if out else ([], [], [])
        types = [batch.schema.field(0).type, pa.string(), pa.string()]
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["conv_id", "role", "text"])
