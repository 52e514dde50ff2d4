"""From raw documents to training tokens: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. A lost job can therefore go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored
from rosterlens.llm.bpe import encode_and_decode
from rosterlens.llm.decontamination import drop_leaking
from rosterlens.llm.near_duplicates import drop_near_duplicates
from rosterlens.llm.queries import tokenizer_path
from rosterlens.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each remaining document, and the text they decode to."""
    encoded = encode_and_decode(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
