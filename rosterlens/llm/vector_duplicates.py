"""Near-duplicate embeddings: Euclidean locality-sensitive hashing, then exact cosines.

For vectors of length 1, a high cosine means a short distance. Random projections are cut into equal
steps; several of them together name a bucket, and several tables of buckets make sure that close
vectors meet. All cosines inside a bucket are computed as one matrix product, so links are counted
and joined where they are found and pairs are never written out. Large buckets are dealt out in
blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored
from rosterlens.llm.components import connected_components

MIN_COSINE = 0.98
TABLES = 24
PROJECTIONS = 12
STEP = 2.0  # ten times the distance at a cosine of 0.98: such pairs miss all tables once in 60,000
BLOCK_ROWS = 512


def _unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, from a column of arrays of one length."""
    rows = np.stack([np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), rows


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """One bucket per table for each vector."""
    draw = np.random.Generator(np.random.PCG64(units.shape[1]))
    directions = draw.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((units @ directions + draw.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64)
    places = draw.integers(1, 2**62, PROJECTIONS) * 2 + 1
    return (steps.reshape(len(units), TABLES, PROJECTIONS) * places).sum(axis=2) * 64 + np.arange(TABLES)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            groups: dict[int, list[int]] = {}
            for row, size in enumerate(batch.column("size").to_pylist()):
                groups.setdefault(size, []).append(row)
            for rows in groups.values():
                part = batch.take(pa.array(rows))
                keys = bucket_keys(_unit_rows(part.column("vector"))[0])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TABLES), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), lists], ["id", "label", "keys"])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``key``, regrouped so that no group is spread over two batches."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0] if batch.num_rows else rest
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield batch.slice(0, last)
        rest = batch.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, "task"):
            tasks = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
            ids, copies = batch.column("id").to_numpy(), batch.column("copies").to_numpy()
            blocks, table = batch.column("block").to_numpy(), batch.column("table_no").to_numpy()
            first, second = batch.column("first_block").to_numpy(), batch.column("second_block").to_numpy()
            found = []
            for at, end in zip(cuts, cuts[1:]):
                units, _ = _unit_rows(batch.column("vector").slice(at, end - at))
                keys = bucket_keys(units)[:, : table[at]]
                linked = units @ units.T >= threshold
                if first[at] != second[at]:  # pairs within a block belong to the block's own task
                    linked &= blocks[at:end, None] != blocks[None, at:end]
                for earlier in keys.T:  # a pair counts in the first table where it meets
                    linked &= earlier[:, None] != earlier[None, :]
                np.fill_diagonal(linked, False)
                touched = np.flatnonzero(linked.any(axis=1))
                if not len(touched):
                    continue
                linked, names = linked[np.ix_(touched, touched)], ids[at:end][touched]
                lowest = names.copy()
                while True:
                    lower = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
                    if (lower == lowest).all():
                        break
                    lowest = lower
                found.append((names, linked @ copies[at:end][touched], lowest))
            if found:
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "lowest"])

    return run


def vector_duplicate_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = MIN_COSINE,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``, and group what links reach.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id of the group) and ``kept`` (true for the one that stands for it).

    Vectors that are null, empty, all zero or hold null or non-finite numbers link with nothing, and
    neither do rows with a null label or id. Vectors of different lengths are never linked. Equal
    vectors are one class with a count, so any number of copies costs one comparison. Rows that share
    an id count as one if their vectors are equal. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    sound = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    marked = rows.withColumn("digest", F.when(F.coalesce(sound, F.lit(False)), F.sha2(F.to_json(F.struct("label", "vector")), 256)))
    classes = stored(
        marked.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies")),
        "vector-classes",
    )
    distinct = stored(
        marked.join(classes.select("digest", "id", "copies"), ["digest", "id"])
        .dropDuplicates(["id", "digest"])
        .select("id", "label", "vector", "copies", F.size("vector").alias("size")),
        "vectors",
    )
    entries = distinct.mapInArrow(_hash, f"id long, label {rows.schema['label'].dataType.simpleString()}, keys array<long>")
    entries = entries.select("id", F.posexplode("keys").alias("table_no", "key"), "label").select(
        "id", "table_no", F.xxhash64("label", "key").alias("bucket")
    )
    entries = stored(entries, "vector-buckets")
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    dealt = (
        entries.join(crowded, "bucket")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
        .withColumn("task", F.xxhash64("bucket", "first_block", "second_block"))
        .select("id", "table_no", "task", "block", "first_block", "second_block")
    )
    found = stored(
        dealt.join(distinct.select("id", "vector", "copies"), "id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compare(threshold), "id long, links long, lowest long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    named = (
        classes.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return marked.select("id", "digest").join(named, "digest", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
