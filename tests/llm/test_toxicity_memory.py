"""Scoring takes a bounded amount of memory, whatever the texts look like. All texts are made up for the test."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rosterlens.llm import toxicity

LETTERS = "abcdefghiklmnoprstuwxyz"


def a_model() -> toxicity.ToxicityModel:
    # Offset 0 keeps every word above the floor, so each one's margin is worked out in full.
    return toxicity.ToxicityModel(np.random.default_rng(1).normal(0, 0.05, toxicity._GROUPS), 0.0)


def texts_of(n_texts: int, n_words: int, letters: int) -> list[str]:
    rng = random.Random(3)
    return [" ".join("".join(rng.choices(LETTERS, k=letters)) for _ in range(n_words)) for _ in range(n_texts)]


@pytest.mark.parametrize("texts", [texts_of(1000, 600, 7), texts_of(4, 800, 300), texts_of(1, 1, 300_000)], ids=["usual words", "long words", "one word"])
def test_scoring_memory_does_not_grow_with_the_batch_or_its_words(texts):
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    score = toxicity._score(a_model(), [])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in score(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 150e6


def test_a_word_taken_in_pieces_gets_the_margin_of_the_whole_word(monkeypatch):
    texts = pa.array([*texts_of(1, 1, 5_000), "Ünd " + "é-ß" * 900, *texts_of(1, 40, 9)])
    whole, words = a_model().text_margins(texts, toxicity.word_memory())
    examples = [word for text in texts.to_pylist() for word in text.split()]
    alike = toxicity.kernel(examples, examples)
    monkeypatch.setattr(toxicity, "LETTERS_AT_ONCE", 100)
    pieces, same_words = a_model().text_margins(texts, toxicity.word_memory())
    np.testing.assert_allclose(pieces, whole, rtol=1e-9)
    assert same_words == words
    np.testing.assert_allclose(toxicity.kernel(examples, examples), alike, rtol=1e-5)
