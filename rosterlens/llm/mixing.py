"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish time is the
number of words its source has sent once the document is through, divided by the source's target.
Sorted by finish time, the queues interleave in proportion to their targets; the mix ends where the
budget of words is used up. Everything here is Spark SQL, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored

WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Adds ``target``: the words that each source gives to a mix as large as all sources together.

    ``sources`` has one row per source with ``source_size`` and ``weight``. Words are shared out by
    weight, but no source gives more than ``most_repeats`` times its size; what is above goes to the
    other sources by weight, until none is above. Sources reach their bound in the order of bound /
    weight, so one running total over that order finds where the sharing settles. One row per
    source meets in one task.
    """
    everything = Window.partitionBy()
    by_bound = Window.orderBy("full_at", "source")
    target = F.least(F.col("bound").cast("double"), F.col("settled.level") * F.col("weight"))
    return (
        sources.withColumn("bound", F.col("source_size") * most_repeats)
        .withColumn("full_at", F.col("bound") / F.col("weight"))
        .withColumn("queue", F.row_number().over(by_bound))
        .withColumn("spent", F.coalesce(F.sum("bound").over(by_bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("sharing", F.sum("weight").over(by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("spent")) / F.col("sharing"))
        # The first source whose bound is not below the level, and all after it, share at that level.
        .withColumn("settled", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("queue", "level"))).over(everything))
        .select("source", "source_size", "queue", F.coalesce(target, F.col("bound").cast("double")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    most_repeats: int = 3,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How often each document goes into a mix of all sources with the given weights.

    ``weights`` has one row per ``source`` (null for documents without one) with a positive
    ``weight``; documents of other sources are left out of the mix and get nothing. The mix is as
    large as all documents of the weighted sources. Small sources repeat, each document at most
    ``most_repeats`` times.

    Returns one row per document: ``id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted from its source), ``taken`` (words in the mix, repeats counted) and ``finish``
    (the virtual time of its first copy; sorted by it, the mix is evenly interleaved).

    Each source's taken words differ from its target by about one document. The shuffle is a hash
    of the id, so reruns agree. A null or empty text has size 0 and is never taken. Rows with equal
    ids are ordered by size; an empty table gives no rows; other columns are ignored.
    """
    # Inside a struct, a null source is a value like any other and can be joined.
    sized = documents.select(
        F.col(id_column).alias("id"),
        F.struct(F.col(source_column).alias("name")).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    order = ["shuffled", "id", "size"]
    dealt = sized.withColumn("shuffled", F.xxhash64("id")).repartitionByRange("source", *order)
    queued = stored(dealt.withColumn("block", F.spark_partition_id()), "mix-queues")

    # A source that spans several blocks goes on counting where the block before it ended.
    of_source = Window.partitionBy("source")
    earlier = of_source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        queued.groupBy("source", "block")
        .agg(F.sum("size").alias("block_size"))
        .withColumn("sent_before", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
        .withColumn("source_size", F.sum("block_size").over(of_source))
        .drop("block_size")
    )
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.struct(F.col("source").alias("name")).alias("source"), "weight"), "source")
    targets = source_targets(weighted, most_repeats).drop("source_size")

    here = Window.partitionBy("block", "source").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = stored(
        queued.withColumn("sent", F.sum("size").over(here))
        .join(starts.join(targets, "source", "left"), ["source", "block"])
        .withColumn("sent", F.col("sent") + F.col("sent_before"))
        .select("id", "source.name", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "queue", "sent"),
        "mix-places",
    )

    def place(copy):
        """Where a copy stands in the mix: finish time, then source, then words sent."""
        sent = F.col("sent") + (copy - 1) * F.col("source_size")
        return F.struct((sent / F.col("target")).alias("finish"), F.col("queue").alias("queue"), sent.alias("sent"))

    copies = F.sequence(F.lit(1), F.lit(most_repeats))
    sent_at_all = (F.col("size") > 0) & (F.col("target") > 0)
    mix = placed.where(sent_at_all).select("size", F.explode(F.transform(copies, place)).alias("place"))
    last = _last_within_budget(mix, placed.where("target > 0").agg(F.sum("size")).first()[0] or 0)
    taken = F.lit(0)
    if last is not None:
        end = F.struct(*[F.lit(value).alias(name) for name, value in last.asDict().items()])
        taken = F.when(sent_at_all, F.size(F.filter(copies, lambda copy: place(copy) <= end))).otherwise(0)
    return placed.select(
        "id",
        F.col("name").alias("source"),
        "size",
        "source_size",
        "target",
        (F.col("size") * taken).cast("long").alias("taken"),
        F.when(sent_at_all, F.col("sent") / F.col("target")).alias("finish"),
    )


def _last_within_budget(mix: DataFrame, budget: int):
    """The place of the last copy that fits into the budget, with all copies in order of their places.

    The copies are range-sorted; totals of the ranges tell in which one the budget ends, so only
    that range is added up row by row.
    """
    ranged = stored(mix.repartitionByRange("place").withColumn("block", F.spark_partition_id()), "mix-order")
    totals = ranged.groupBy("block").agg(F.sum("size").alias("block_size"))
    up_to = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = totals.select("block", (F.sum("block_size").over(up_to) - F.col("block_size")).alias("before"))
    last_block = ends.where(F.col("before") < budget).orderBy(F.col("block").desc()).first()
    if last_block is None:
        return None
    so_far = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ranged.where(F.col("block") == last_block["block"]).withColumn("total", last_block["before"] + F.sum("size").over(so_far))
    found = within.where(F.col("total") <= budget).agg(F.max("place").alias("place")).first()["place"]
    if found is None:  # the range's first copy is already too long: the mix ends with the range before it
        found = ranged.where(F.col("block") < last_block["block"]).agg(F.max("place").alias("place")).first()["place"]
    return found
