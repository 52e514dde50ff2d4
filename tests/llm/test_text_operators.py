"""Text operators on small made-up rows, against brute force, the libraries or an exact round trip."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.llm import toxicity
from rosterlens.llm.bpe import encode_and_decode
from rosterlens.llm.decontamination import drop_leaking, find_leaks
from rosterlens.llm.html_text import extract_text, page_text
from rosterlens.llm.licences import evaluate, scan_licences
from rosterlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rosterlens.llm.shards import byte_balanced_shards
from rosterlens.llm.token_store import find_slots, perfect_hash, read_documents, write_token_shards
from rosterlens.llm.url_trust import judge_pages
from rosterlens.llm.vector_duplicates import vector_duplicate_groups
from rosterlens.session import fresh_work_dir

SCHEMA = "doc_id long, text string, id string, bucket int, component string"
ODD = [None, "", " \n ", "one", "ONE", "two words", "日本語 テキスト é ▁ 😀", "a" * 5000, "x " * 3000]


def table(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(400)]
    out = list(ODD)
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(6, 80))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["id"]: r for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert drop_near_duplicates(table(spark, texts)).count() == len(set(group))
    assert near_duplicate_groups(table(spark, ["a b"]).where("false")).count() == 0


def test_near_copies_among_pages_of_one_template_are_linked(spark):
    # Pages of different pairs are 0.70 similar and the two of a pair 0.753, nearly all by the template.
    page = [f"t{i}" for i in range(74)]
    pages = [[*page, *(f"p{n // 2}w{i}" for i in range(3)), *(f"n{n}w{i}" for i in range(12))] for n in range(400)]
    got = near_duplicate_groups(table(spark, [" ".join(p) for p in pages])).collect()
    assert {r["id"]: r["component_id"] for r in got} == {n: n - n % 2 for n in range(400)}


def test_pieces_equal_the_library_and_decode_again(spark, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in encode_and_decode(table(spark, texts), path).collect():
        want = library.encode(texts[row["id"]] or "")
        assert row["token_ids"] == want and row["decoded"] == library.decode(want)


def test_token_shards_are_read_back_by_key(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_work_dir(spark, "test-tokens")
    write_token_shards(table(spark, texts), folder, path)
    keys = spark.range(-3, len(texts) + 3)
    got = {r["id"]: (r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in read_documents(keys, folder).collect()}
    want, start = {}, 0
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0]
        want[i], start = (start, ids), start + len(ids)
    assert got == want


@pytest.mark.parametrize("n", [0, 1, 2, 7, 5000])
def test_perfect_hash_fills_every_slot_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**62, n, dtype=np.uint64))
    assert sorted(find_slots(keys, *perfect_hash(keys), len(keys))) == list(range(len(keys)))


def test_leaks_are_found_exact_and_edited(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    item, other = rng.sample(words, 40), rng.sample(words, 20)
    edited = [*item[:20], "changed", *item[21:]]
    clean = rng.sample(words, 200)
    docs = table(spark, [" ".join(clean[:50] + x + clean[50:]) for x in (item, edited, other, [], item[:15])] + ODD)
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other).upper()), (9, "too short"), (10, None)], "item_id long, text string")
    found = {(r["id"], r["item_id"]): r for r in find_leaks(docs, items).collect()}
    assert set(found) == {(0, 7), (1, 7), (2, 8)}
    assert found[0, 7]["similarity"] == 1 and found[0, 7]["first_word"] == 50
    assert drop_leaking(docs, items).count() == docs.count() - 3


def test_edited_copies_of_a_repeated_item_are_found(spark):
    item = [f"w{i}" for i in range(40)]
    docs = table(spark, [" ".join([*item[:20], "changed", *item[21:]])])
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item))], "item_id long, text string")
    assert {(r["item_id"], round(r["similarity"], 3)) for r in find_leaks(docs, items).collect()} == {(1, 0.756), (2, 0.756)}


def test_a_document_that_is_an_item_without_its_end_is_found(spark):
    item = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = table(spark, [" ".join(item[:37]), " ".join(item[:20])])
    found = [(r["id"], r["first_word"], r["n_words"], round(r["similarity"], 3)) for r in find_leaks(docs, items).collect()]
    assert found == [(0, 0, 37, 0.917)]


def test_copies_of_very_long_items_are_found(spark):
    item = " ".join(f"w{i}" for i in range(70_000))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_leaks(table(spark, ["before " + item + " after"]), items).collect()
    assert [(r["first_word"], r["n_words"], r["similarity"]) for r in found] == [(1, 70_000, 1.0)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    rows = [(base[i % 30] + rng.normal(size=16) * (0.02 if i > 40 else 0.0)).tolist() for i in range(90)]
    labels = [i % 2 for i in range(90)]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    labels += [1, 1, 1, 1, 1]
    data = spark.createDataFrame([(i, v, lab) for i, (v, lab) in enumerate(zip(rows, labels))], "vec_id long, embedding array<float>, label int")
    units = np.array(rows[:90], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & np.equal.outer(labels[:90], labels[:90]) & ~np.eye(90, dtype=bool)
    got = {r["id"]: r for r in vector_duplicate_groups(data).collect()}
    assert [got[i]["n_links"] for i in range(95)] == [*linked.sum(axis=1), 0, 0, 0, 0, 0]
    assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in range(95))
    lowest = np.arange(90)
    for _ in range(90):
        lowest = np.minimum(lowest, np.where(linked, lowest, 90).min(axis=1))
    assert [got[i]["component_id"] for i in range(95)] == [*lowest, *range(90, 95)]


def test_shards_are_contiguous_and_balanced(spark, texts):
    rows = sorted(byte_balanced_shards(table(spark, texts), 4).collect(), key=lambda r: r["id"])
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    assert [r["text_crc32"] for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    fair, largest = sum(r["size"] for r in rows) / 4, max(r["size"] for r in rows)
    for shard in range(4):
        assert abs(sum(r["size"] for r in rows if r["shard"] == shard) - fair) <= largest
        assert [r["slot"] for r in rows if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in rows)))


def test_longest_rule_wins_and_distrust_flows_back(spark):
    pages = [
        (0, "https://A.com/x?q=1", None),
        (1, "http://bad.net/es/1", None),
        (2, "http://friend.org/", "<a href='http://bad.net/es/1'>x</a>"),
        (3, None, ""),
        (4, "no scheme", ""),
        (5, "http://com", ""),
        (6, "http://other.org/", "<a href=//bad.net/es/1>x</a>"),
    ]
    rules = {"com/": "allow", "a.com/x": "block", "net/es/": "block"}
    got = {r["id"]: r for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [got[i]["rule"] for i in range(7)] == ["a.com/x", "net/es/", None, None, None, None, None]
    assert [got[i]["verdict"] for i in range(7)] == ["block", "block", "block", "allow", "allow", "allow", "block"]
    assert (got[0]["host"], got[0]["path"], got[4]["host"]) == ("a.com", "/x", "")


def test_licences_and_expressions(spark):
    docs = table(spark, ["Under the MIT-License. under the mit license", "SPDX-License-Identifier: GPL-3.0-only OR MIT", *ODD])
    got = {r["id"]: r for r in scan_licences(docs).collect()}
    assert [n["word"] for n in got[0]["notices"]] == [0, 4] and got[0]["n_words"] == 8
    assert got[1]["freedom"] == 1 and got[2]["n_words"] == 0 and got[2]["freedom"] == 0
    assert evaluate("(MIT OR GPL-2.0-only) AND GPL-3.0-only")[1] == 0.4
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == (["gpl-2"], 0.7)
    assert evaluate("AND (") == ([], None)


def test_pages_are_laid_out_and_hidden_parts_left_out(spark):
    page = "<p>a<p>b<ul><li>x<li>y</ul><table><tr><th>Name<th>N<tr><td>long<td>1</table><i hidden>no</i><script>no</script>1 < 2 &amp; 3"
    assert page_text(page) == "a\n\nb\n\n- x\n- y\n\nName | N\nlong | 1\n\n1 < 2 & 3"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<" * 100), (4, "<div>" * 3000 + "deep")], "page_id long, html string")
    assert {r["id"]: r["text"] for r in extract_text(pages).collect()} == {1: None, 2: "", 3: "<" * 100, 4: "deep"}


def test_content_after_an_unclosed_head_is_visible():
    assert page_text("<head><title>T</title><p>Hello") == "Hello"
    assert page_text("<html><head>\n<meta charset=utf-8><title>T</title>\nHello <b>you</b>") == "Hello you"


def test_a_closing_tag_ends_the_innermost_element_only():
    assert page_text("<div hidden><div>a</div>b</div>c") == "c"
    inner = "<table><tr><td>in</td></tr></table>"
    assert page_text(f"<table><tr><td>{inner}</td><td>b</td></tr><tr><td>long</td><td>d</td></tr></table>") == "in   | b\nlong | d"


def test_text_between_the_cells_of_a_table_is_shown_before_it():
    assert page_text("<table>a<tr>b<td>c</td><i>d</i><td>e</td></tr></table>f") == "abd\n\nc | e\n\nf"
    assert page_text("<table><tr><form><td>a<td>b</form></table>") == "a | b"
    assert page_text("<table><tr><div><td>a</td></div><td>b</table>") == "a | b"
    assert page_text("<table><td>a<td>b<tr><td>c</table>") == "a | b\nc"


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    # Invented sentences; the "insult" is a made-up word.
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiounrst", k=rng.randint(3, 7))) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=12)
        rows.append((i, " ".join([*text, "blockhead"] if i % 4 == 0 else text), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    docs = table(spark, ["you Blockhead!", "you b l o c k h e a d", "you blockxhead", " ".join(words[:9]), *ODD])
    score = {r["id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(score[0], score[1], score[2]) >= 0.5 > max(v for i, v in score.items() if i > 2)
    blind = toxicity.fit_toxicity(labelled.where(F.col("toxic") == 0))
    assert {r["score"] < 0.5 for r in toxicity.score_toxicity(docs, blind).collect()} == {True}
