"""Ready-to-run jobs of the text operators over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.bpe import encode_and_decode
from rosterlens.llm.decontamination import find_leaks
from rosterlens.llm.html_text import extract_text
from rosterlens.llm.licences import scan_licences
from rosterlens.llm.mixing import mix_sources
from rosterlens.llm.near_duplicates import near_duplicate_groups
from rosterlens.llm.shards import byte_balanced_shards
from rosterlens.llm.token_store import read_documents, write_token_shards
from rosterlens.llm.toxicity import fit_on_labels, held_out, score_toxicity
from rosterlens.llm.url_trust import judge_pages
from rosterlens.llm.vector_duplicates import vector_duplicate_groups
from rosterlens.session import fresh_work_dir

SHARDS = 8
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# The licence notices whose places are counted in every scan.
COUNTED_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it stands for the group."""
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its slot there, with shards of nearly equal bytes."""
    placed = byte_balanced_shards(_documents(spark, data_dir), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that copies a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(_documents(spark, data_dir), benchmark).withColumnRenamed("id", "doc_id")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of pieces, with digests of its ids and of the text they decode to."""
    encoded = encode_and_decode(_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits and the verdict."""
    judged = judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)
    return judged.withColumnRenamed("id", "page_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links, its group and whether it stands for the group."""
    groups = vector_duplicate_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return groups.withColumnRenamed("id", "vec_id")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as read back by its key from newly written token shards."""
    documents = _documents(spark, data_dir)
    folder = fresh_work_dir(spark, "token-shards")
    write_token_shards(documents, folder, tokenizer_path("byte_bpe_50k.json"))
    found = read_documents(documents.select(F.col("doc_id").alias("id")), folder)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices: how many, where, which, and how freely it can be reused."""
    scanned = scan_licences(_documents(spark, data_dir))
    counted = F.filter("notices", lambda n: n["phrase"].isin(COUNTED_NOTICES))
    tagged = F.flatten(F.transform("expressions", lambda e: e["labels"]))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(counted).cast("long").alias("n_base"),
        F.array_min(counted["word"]).alias("first_word"),
        F.array_max(counted["word"]).alias("last_word"),
        listed(counted["label"]).alias("base_labels"),
        listed(F.concat(F.col("notices")["label"], tagged)).alias("labels"),
        F.col("freedom").alias("score"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of the held-out ones."""
    documents = _documents(spark, data_dir)
    model = fit_on_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scores = score_toxicity(documents, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "word")


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumnRenamed("id", "page_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in a mix of all sources, which weigh 1, 2, 3, 1, 2, 3 and so on in name order."""
    documents = _documents(spark, data_dir)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = documents.select("source").distinct().select("source", ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))
    mixed = mix_sources(documents, weights).withColumnRenamed("id", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
