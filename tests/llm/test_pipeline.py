"""The corpus pipeline from end to end, over made-up documents whose fate is known."""

import random

import corpus_pipeline
from rosterlens.session import fresh_work_dir


def test_each_stage_removes_what_it_should_and_nothing_else(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(3, 7))) for _ in range(300)]
    # Every fourth document holds the "insult", an invented word.
    texts = {i: " ".join(rng.choices(words, k=12) + ["blockhead"] * (i % 4 == 0)) for i in range(600)}
    labels = [(i, 1, int(i % 4 == 0)) for i in texts]
    item = " ".join(rng.choices(words, k=30))
    texts |= {1000: texts[1], 1001: f"{texts[2]} {item} {texts[3]}", 1002: None, 1003: ""}
    folder = fresh_work_dir(spark, "test-pipeline")
    documents = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(left) == {i for i in range(600) if i % 4} | {1002, 1003}
    assert all(r["decoded"] == (texts[i] or "") for i, r in left.items())
    assert left[1002]["n_tokens"] == left[1003]["n_tokens"] == 0 < left[1]["n_tokens"]
