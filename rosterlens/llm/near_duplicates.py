"""Near-duplicate documents by MinHash: who belongs to which group of near copies.

One pass hashes every document's 5-word shingles into a one-permutation MinHash: the hash range
is cut into bins and each bin keeps its smallest hash. Empty bins borrow from a filled bin drawn
independently for each of them (optimal densification), which keeps short texts comparable. Bands
of bins make buckets. Inside a bucket, documents are first compared with a few central documents
only, which joins most copies by a number of pairs that grows with the bucket and not with its square.
Buckets that still hold several groups are then settled by an exact search over their documents. Every
pair is confirmed on the full shingle sets, and confirmed links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import slices, stored, text_bytes
from rosterlens.llm.components import connected_components
from rosterlens.llm.shingles import mix, text_shingles

BINS = 128
BAND_BINS = 4  # 32 bands of 4 bins: two sets at 0.75 share no band once in 200,000 pairs
MIN_SIMILARITY = 0.75

_seeds = np.random.Generator(np.random.PCG64(7))
_BIN_BITS = np.uint64(64 - (BINS.bit_length() - 1))
# For each bin, all bins in an order of its own, itself first: an empty bin takes the first filled one.
_BORROW = np.stack([[own, *_seeds.permutation(np.delete(np.arange(BINS), own))] for own in range(BINS)])
_BAND_VALUES = _seeds.integers(1, 2**63, BAND_BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SALT = _seeds.integers(1, 2**63, BINS // BAND_BINS, dtype=np.uint64)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """The bucket keys of one document, from its sorted distinct shingle hashes."""
    bins = (shingles >> _BIN_BITS).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values = np.zeros(BINS, np.uint64)
    values[bins[first]] = shingles[first]
    if len(first) < BINS:
        filled = np.zeros(BINS, bool)
        filled[bins[first]] = True
        values = values[_BORROW[np.arange(BINS), filled[_BORROW].argmax(axis=1)]]
    return mix((values.reshape(-1, BAND_BINS) * _BAND_VALUES).sum(axis=1, dtype=np.uint64) + _BAND_SALT)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, digests, bands = [], [], []
            for shingles in text_shingles(*text_bytes(part.column("text"))):
                distinct = np.unique(shingles)
                sizes.append(len(distinct))
                digests.append(xxhash.xxh3_128_digest(distinct) if len(distinct) else None)
                bands.append(band_hashes(distinct).view(np.int64) if len(distinct) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the documents whose digest is the wanted one."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = [np.unique(s) for s in text_shingles(*text_bytes(part.column("text")))]
            wanted = part.column("digest").to_pylist()
            keep = [i for i, s in enumerate(found) if xxhash.xxh3_128_digest(s) == wanted[i]]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(keep, pa.int64()))]
                + [pa.array([found[i].view(np.int64) for i in keep], pa.list_(pa.int64()))],
                ["id", "shingles"],
            )


def _bucket_members(classes: DataFrame) -> DataFrame:
    """``(bucket, id, weight)`` for the buckets that hold two documents or more.

    The weight of a document is how many neighbours it meets over all its buckets. The original
    of a group of edited copies meets the most, so it becomes the centre its copies are compared to.
    """
    entries = classes.select(F.explode("bands").alias("bucket"), "id")
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(crowded, "bucket"), "buckets")
    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    return stored(members.select("bucket", "id").join(weights, "id"), "buckets")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    whole = F.size("a_set") + F.size("b_set") - common
    close = F.least(F.size("a_set"), F.size("b_set")) >= F.lit(threshold) * F.greatest(F.size("a_set"), F.size("b_set"))
    met = pairs.join(right, "b").join(left, "a").where(close).where(common >= F.lit(threshold) * whole)
    return met.select(*pairs.columns)


def _links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)`` for pairs of documents that are near copies, enough of them to join most groups.

    The first round compares every member of a bucket with the heaviest one. A linked document then
    goes by the name of its heaviest neighbour. In the second round, buckets in which more than one
    name is left draw four centres each, anew in every bucket: similar documents share many buckets,
    so pairs that met in none of the first centres meet in one of these.
    """
    links, rest = None, members.withColumn("part", F.col("id"))
    for draws in ([F.col("weight")], [F.xxhash64("bucket", "id", F.lit(k)) for k in range(4)]):
        tops = [F.max(F.struct(draw.alias("draw"), "id", "weight", "part")) for draw in draws]
        one_name = F.lit(False) if links is None else F.min("part") == F.max("part")
        centres = rest.groupBy("bucket").agg(F.array(*tops).alias("tops"), one_name.alias("done")).where(~F.col("done"))
        here, top = F.struct("weight", "id"), F.struct("top.weight", "top.id")
        pairs = (
            rest.join(centres, "bucket")
            .select("id", "weight", "part", F.explode("tops").alias("top"))
            .where(F.col("part") != F.col("top.part"))
            .select(F.least(here, top).alias("low"), F.greatest(here, top).alias("high"))
            .select(F.col("low.id").alias("a"), F.col("high.id").alias("b"), F.col("high.weight").alias("weight"))
            .distinct()
        )
        found = stored(_confirmed(pairs, sets, threshold), "pairs")
        links = found if links is None else links.union(found)
        names = links.groupBy("a").agg(F.max(F.struct("weight", "b"))["b"].alias("name"))
        rest = members.join(names.withColumnRenamed("a", "id"), "id", "left").select(
            *members.columns, F.coalesce("name", "id").alias("part")
        )
    return links.select("a", "b")


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(id, part)``: the documents of buckets that hold more than one group, and their groups."""
    named = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("part")
    )
    split = named.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return named.join(split.select("bucket"), "bucket").select("id", "part").distinct()


def _candidates(rest: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)`` for all pairs of documents of different parts that can be similar enough.

    With the shingles of every document in one common order, two similar sets share one among the
    first of both. Rare shingles come first, so what many documents have in common makes few pairs.
    """
    terms = sets.join(rest, "id").select("id", "part", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = terms.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    ordered = (
        terms.join(held, "shingle")
        .groupBy("id", "part", "size")
        .agg(F.sort_array(F.collect_list(F.struct("held", "shingle")))["shingle"].alias("shared"))
    )
    # Shingles of one document only are the rarest and take the first places.
    place = F.col("size") - F.size("shared") + F.col("at")
    needed = F.ceil(F.lit(threshold) * F.col("size") - F.lit(1e-9))
    first = (
        ordered.select("*", F.posexplode("shared").alias("at", "shingle"))
        .select("shingle", "id", "part", "size", (F.col("size") - place).alias("left"))
        .where(F.col("left") >= needed)
    )
    first = stored(first, "first-shingles")
    # The largest part of a shingle is met by the others only, never by itself.
    parts = first.groupBy("shingle", "part").agg(F.count("*").alias("n")).groupBy("shingle")
    main = parts.agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    one = first.join(main.select("shingle", "main"), "shingle").where("part != main").alias("one")
    both = F.col("one.size") + F.col("two.size")
    able = F.least("one.left", "two.left") * F.lit(1 + threshold) >= F.lit(threshold) * both - F.lit(1e-9)
    met = one.join(first.alias("two"), (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.part") != F.col("two.part")) & able)
    return met.select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")).distinct()


def _groups(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)`` of all documents that have a near copy."""
    groups = stored(connected_components(_links(members, sets, threshold)), "groups")
    rest = stored(_unsettled(members, groups), "unsettled")
    found = stored(_confirmed(_candidates(rest, sets, threshold), sets, threshold), "pairs")
    if found.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found))


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Group documents that are near copies of each other.

    Two documents are linked when the Jaccard similarity of their sets of 5-word shingles is at
    least ``threshold``; a group is everything that links reach. Returns one row per input row:
    ``id``, ``n_shingles`` (size of the set), ``component_id`` (smallest id of the group) and
    ``kept`` (true for the one document that stands for the group).

    A text without words, empty or null, has no shingles and is linked with nothing. Repeated
    texts are one group, whatever their number. Rows that share an id count as one document. A
    row with a null id keeps a null ``component_id`` and is kept. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(
        rows.mapInArrow(_sign, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, digest binary, bands array<long>"),
        "signatures",
    )
    # Equal shingle sets are one class from here on, so copies cost nothing however many there are.
    classes = (
        signed.where("digest IS NOT NULL AND id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("digest", "first.id", "first.bands")
    )
    classes = stored(classes, "classes")
    members = _bucket_members(classes)
    wanted = classes.join(members.select("id").distinct(), "id", "left_semi").select("id", "digest")
    sets = stored(
        rows.join(wanted, "id").mapInArrow(_sets, f"id {rows.schema['id'].dataType.simpleString()}, shingles array<long>"),
        "shingle-sets",
    )
    groups = _groups(members, sets, threshold).withColumnRenamed("node", "id")
    names = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (
        signed.drop("bands")
        .join(names, "digest", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)))
        .select("id", "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near copies: one of each group stays, with all its columns."""
    groups = near_duplicate_groups(documents, id_column, text_column)
    dropped = groups.where(~F.col("kept")).select(F.col("id").alias(id_column)).distinct()
    return documents.join(dropped, id_column, "left_anti").select(*documents.columns)
