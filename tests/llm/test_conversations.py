"""Prefix tries and repairs of made-up conversations, against plain searches over the same rows."""

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rosterlens.llm.conversation_repair import repair_conversations, repaired_turns
from rosterlens.llm.conversation_trie import conversation_paths, path_node, prefix_trie
from rosterlens.llm.radix_tree import RadixTree
from rosterlens.llm.turn_order import joined_sha256

SCHEMA = "conv_id long, turn long, role string, text string, place string, line int, node string"


@pytest.fixture(scope="module")
def rows():
    """Invented chat turns with missing values, repeats, unknown roles and a long conversation."""
    rng = random.Random(3)
    made = []
    for conv_id in range(150):
        for turn in range(120 if conv_id == 7 else rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hi.", "Hi.", "Yes!", "No, as", " \n", "", None, "Ünï?  ", "a" * 300])
            made.append((conv_id, None if rng.random() < 0.03 else turn + rng.randint(0, 1), role, text))
    return made


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA)


def in_order(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: sorted(found) for conv_id, found in conversations.items()}


def test_radix_tree_holds_all_keys_in_order():
    rng = random.Random(5)
    keys = {bytes(rng.choices(range(rng.choice([2, 20, 256])), k=rng.randint(0, 6))) for _ in range(5000)}
    tree = RadixTree()
    for key in rng.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    assert [value for _, _, value in tree.walk() if value is not None] == sorted(keys)


@pytest.mark.parametrize("tree_bytes", [1, 200, 1 << 20])
def test_trie_equals_counting_every_opening(turns, rows, tree_bytes):
    conversations = {c: [t[2:] for t in found] for c, found in in_order(rows).items()} | {1000: []}
    members = defaultdict(list)
    for conv_id, told in conversations.items():
        for depth in range(len(told) + 1):
            members[tuple(told[:depth])].append(conv_id)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, ids in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += children[opening] == 0
            saved[opening[:depth]] += (len(ids) - 1) * len(opening[-1][1].encode()) if opening else 0
    expected = Counter(
        (min(ids), len(o), min(members[o[:-1]]) if o else None, len(ids), children[o], leaves[o], saved[o]) for o, ids in members.items()
    )
    turnless = turns.sparkSession.createDataFrame([(1000,), (3,)], "conv_id long")
    paths = conversation_paths(turns, turnless)
    nodes = prefix_trie(paths, tree_bytes)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert Counter(map(tuple, nodes.select(columns).collect())) == expected
    ends = paths.select(path_node().alias("node")).distinct()
    assert ends.join(nodes, "node").count() == ends.count() == len({tuple(told) for told in conversations.values()})


def cheapest(told):
    """Shortest path over (turns used, last role), by cost and then by edits."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, used, last, out = heapq.heappop(waiting)
        if (used, last) in seen:
            continue
        seen.add((used, last))
        if used == len(told) and last in ("", "a"):
            return cost, edits, list(out)
        new = [role for role in follows[last] if role in names]
        for role in new:
            heapq.heappush(waiting, (cost + 5, edits + "I", used, role, (*out, (names[role], ""))))
        if used < len(told):
            role, text, fault = told[used]
            heapq.heappush(waiting, (cost + 2, edits + "D", used + 1, last, out))
            if fault not in ("blank", "duplicate"):
                kept = cost + 5 * (fault == "truncated")
                if role and role[0] in follows[last]:
                    heapq.heappush(waiting, (kept, edits + "K", used + 1, role[0], (*out, (role, text))))
                for other in new:
                    heapq.heappush(waiting, (kept + 1, edits + "R", used + 1, other, (*out, (names[other], text))))


def test_repairs_equal_a_shortest_path_search(turns, rows):
    expected, texts = {}, {}
    for conv_id, found in in_order(rows).items():
        numbers = [turn for known, turn, _, _ in found if known]
        seen, told = set(), []
        for _, _, role, text in found:
            letters = re.sub(r"[\x20\x09-\x0D]", "", text)
            fault = "blank" if not letters else "duplicate" if (role, text) in seen else None if letters[-1] in ".!?" else "truncated"
            seen.add((role, text))
            told.append((role, text, fault))
        counts = Counter(fault for _, _, fault in told)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(told, told[1:]))
        cost, edits, texts[conv_id] = cheapest(told)
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        expected[conv_id] = (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits)
    repairs = repair_conversations(turns).cache()
    assert {r[0]: tuple(r[1:]) for r in repairs.collect()} == expected
    repaired = defaultdict(list)
    for conv_id, role, text in repaired_turns(turns, repairs).collect():
        repaired[conv_id].append((role, text))
    assert repaired == {c: told for c, told in texts.items() if told}


def test_no_conversations_give_no_rows(turns):
    none = turns.where("false")
    assert prefix_trie(conversation_paths(none)).count() == 0
    repairs = repair_conversations(none)
    assert repairs.count() == repaired_turns(none, repairs).count() == 0


def test_joined_digests_equal_those_of_whole_texts(spark):
    parts = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 3).alias("key"), F.col("id").cast("string").alias("text"), "id")
    ordered = parts.repartition(2, "key").sortWithinPartitions("key", "id")
    whole = parts.groupBy("key").agg(F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ", ").alias("text"))
    expected = {r.key: r.sha256 for r in whole.select("key", F.sha2("text", 256).alias("sha256")).collect()}
    assert {r.key: r.sha256 for r in joined_sha256(ordered, "key", "text", ", ").collect()} == expected
