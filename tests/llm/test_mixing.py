"""Mixes of made-up sources, against a queue simulated document by document."""

import random
import re

import pytest

from rosterlens.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, size int, queue string"
WEIGHTS = {None: 2, "big": 1, "long": 3, "tiny": 5, "void": 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    made = []
    for doc_id in range(900):
        source = rng.choice(["big"] * 6 + ["long", None, "left out"])
        made.append((doc_id, source, rng.choice([None, "", " \t", " w\n" * rng.randint(1, 60)])))
    return made + [(2000 + i, "tiny", "one two  three") for i in range(9)] + [(3000, "void", " ")]


def test_mix_fills_every_target_to_within_a_document(spark, rows):
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    got = {r.id: r for r in mix_sources(documents, weights).collect()}
    words = {doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, _, text in rows}
    assert {i: r.size for i, r in got.items()} == words

    sizes = {s: sum(words[i] for i, source, _ in rows if source == s) for s in WEIGHTS}
    full, targets = set(), {}
    while True:  # share out, set what is above its bound to the bound, share the rest again
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        shared = sum(w for s, w in WEIGHTS.items() if s not in full)
        targets = {s: 3 * sizes[s] if s in full else rest * w / shared for s, w in WEIGHTS.items()}
        above = {s for s in WEIGHTS if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    assert {"tiny", "void"} < full < set(WEIGHTS)
    taken = dict.fromkeys([*WEIGHTS, "left out"], 0)
    for doc_id, source, _ in rows:
        assert got[doc_id].target == pytest.approx(targets.get(source, 0))
        assert got[doc_id].taken in {n * words[doc_id] for n in range(4)}
        taken[source] += got[doc_id].taken
    assert taken["left out"] == 0 and taken["tiny"] == 3 * sizes["tiny"]
    assert all(abs(taken[s] - targets[s]) <= 60 for s in WEIGHTS)
    assert 0 <= sum(sizes.values()) - sum(taken.values()) < 60

    again = mix_sources(documents.repartition(5), weights).collect()
    assert {r.id: r.taken for r in again} == {i: r.taken for i, r in got.items()}


def test_mix_of_nothing_is_empty(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    nothing = spark.createDataFrame([], SCHEMA)
    wordless = spark.createDataFrame([(1, "a", None, 1, None), (2, "a", " ", 1, None)], SCHEMA)
    assert mix_sources(nothing, weights).count() == 0
    assert [r.taken for r in mix_sources(wordless, weights).collect()] == [0, 0]
