"""The search for benchmark passages against a brute-force comparison of every window with every item."""

import random
from collections import Counter

import numpy as np
import pytest

from rosterlens.llm import decontamination
from rosterlens.llm.decontamination import RADIUS, drop_leaking, find_leaks, fingerprints

VOCABULARY = [f"w{i}" for i in range(60)]


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_by_brute_force(text, item, held):
    """The highest weighted similarity of any window of the item's length, repeats counted."""
    own, found = Counter(shingles(item)), shingles(text)
    size = min(own.total(), len(found))
    total = sum(n / held[s] for s, n in own.items())
    best = 0
    for start in range(len(found) - size + 1) if size else []:
        both = Counter(found[start : start + size]) & own
        shared = sum(n / held[s] for s, n in both.items())
        best = max(best, shared / (total * (1 + (size - both.total()) / own.total())))
    return best


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    items = [rng.choices(VOCABULARY, k=rng.randint(5, 50)) for _ in range(30)]
    items += [items[0], items[1][:-2] + ["end"], ["same"] * 12, ["few", "words"], []]
    texts = [[], ["few", "words"], ["same"] * 30]
    for _ in range(150):
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 4)):
            if copy:
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
        around = rng.choices(VOCABULARY, k=rng.choice([0, 3, 40]))
        texts.append(around + copy[rng.choice([0, 0, 2]) :] + around)
    return texts, items


@pytest.mark.parametrize("terms_at_once", [2_000_000, 200])
def test_leaks_equal_brute_force(spark, made_up, monkeypatch, terms_at_once):
    monkeypatch.setattr(decontamination, "TERMS_AT_ONCE", terms_at_once)
    texts, items = made_up
    held = Counter(s for item in {tuple(i) for i in items} for s in set(shingles(item)))
    best = {(t, i): best_by_brute_force(text, item, held) for t, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: round(found, 6) for pair, found in best.items() if found >= 0.75 - 1e-9}
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r["id"], r["item_id"]): round(r["similarity"], 6) for r in find_leaks(documents, benchmark).collect()}
    assert got == expected


def test_fingerprints_of_close_windows_are_close():
    words = np.random.default_rng(5).integers(0, 2**63, 300, dtype=np.uint64)
    edited = words.copy()
    edited[150] += np.uint64(12345)
    own, other = (fingerprints(w, np.arange(200), 100) for w in (words, edited))
    assert np.bitwise_count(own ^ other).max() <= RADIUS
    one = [fingerprints(words[i : i + 100].copy(), np.array([0]), 100)[0] for i in range(200)]
    assert own.tolist() == one


def test_empty_tables_hold_no_leaks(spark):
    documents = spark.createDataFrame([(1, "one two three four five six"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert drop_leaking(documents, benchmark.limit(0)).count() == 2
    assert find_leaks(documents.limit(0), benchmark).count() == 0
    assert [r["doc_id"] for r in drop_leaking(documents, benchmark).collect()] == [2]
