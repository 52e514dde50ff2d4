"""Conversations in turn order, dealt out so that no task holds a whole long conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored


def in_turn_order(turns: DataFrame, **features: Column) -> DataFrame:
    """``conv_id``, ``piece``, ``place`` and the given features of every turn.

    Turns are range-sorted by conversation and turn (null first; equal turns by role, then text), so
    one conversation may span several pieces. ``place`` ascends over all turns of the table.
    """
    whole = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    return stored(
        whole.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("place"), *[c.alias(n) for n, c in features.items()]),
        "turns",
    )


def joined_by_conversation(places: DataFrame, symbol: str) -> DataFrame:
    """``conv_id`` and ``line``: the symbols of a conversation's turns, joined in order.

    Symbols of one piece are joined first, so a long conversation meets as a few texts, not as rows.
    """
    in_order = lambda place: F.array_join(F.array_sort(F.collect_list(F.struct(place, "line")))["line"], "")
    pieces = places.withColumnRenamed(symbol, "line").groupBy("conv_id", "piece").agg(in_order("place").alias("line"))
    return pieces.groupBy("conv_id").agg(in_order("piece").alias("line"))


def joined_sha256(rows: DataFrame, key: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: lowercase hex SHA-256 of each key's texts, joined with the separator.

    The rows of a key must stand together in one partition, in the order to join. They stream through
    the hash, so a key with very many texts takes no memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or name != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = name, hashlib.sha256(part.encode())
                else:
                    digest.update((separator + part).encode())
            yield _digest_rows(done, batch.schema.field(0))
        if digest is not None:
            yield _digest_rows([(current, digest.hexdigest())], batch.schema.field(0))

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, text).mapInArrow(digests, f"`{key}` {kind}, sha256 string")


def _digest_rows(done: list[tuple], key: pa.Field) -> pa.RecordBatch:
    names, digests = [d[0] for d in done], [d[1] for d in done]
    return pa.record_batch([pa.array(names, key.type), pa.array(digests, pa.string())], [key.name, "sha256"])
