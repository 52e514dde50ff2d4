"""Balanced contiguous shards from running byte totals.

Rows are put in id order by range partitioning. Each partition's total size and row count are
summed up first; with the totals of the partitions before it, every row knows its place in the
whole data set, and the byte line is cut at equal targets. Only one row per partition ever meets
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored


def byte_balanced_shards(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` contiguous shards of nearly equal bytes.

    Returns one row per input row: ``id``, ``size`` (UTF-8 bytes of the text plus 1 for its
    separator), ``text_crc32``, ``shard`` (0 to ``shards`` - 1, ascending with the id) and
    ``slot`` (position within the shard, from 0 without gaps). A document goes where the middle of
    its bytes falls, so a shard's size differs from the target by at most one document.

    A null or empty text has size 1. Null ids come first; rows with equal ids are ordered by size
    and checksum. An empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    sized = documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    order = ["id", "size", "text_crc32"]
    ranged = stored(sized.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "sizes")

    totals = ranged.groupBy("block").agg(F.sum("size").alias("block_bytes"), F.count("*").alias("block_rows"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "block",
        F.coalesce(F.sum("block_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("block_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("block_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    here = Window.partitionBy("block").orderBy(*order)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranged.withColumn("end", F.sum("size").over(so_far))
        .withColumn("row", F.row_number().over(here))
        .join(offsets, "block")
        .withColumn("twice_middle", 2 * (F.col("bytes_before") + F.col("end")) - F.col("size"))
        .withColumn("shard", F.expr(f"CAST(twice_middle * {shards} div (2 * all_bytes) AS INT)"))
        .withColumn("row", F.col("rows_before") + F.col("row") - 1)
        .select("id", "size", "text_crc32", "shard", "row")
    )
    placed = stored(placed, "placed")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(firsts, "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
