"""Token ids in binary shard files with a minimal perfect hash index for keyed access.

Documents are tokenized and written in ascending id order. Each task writes one shard:

- ``<name>.ids``: the bare token ids, little-endian, 2 bytes each if the vocabulary allows it, else 4.
- ``<name>.index.npz``: the index. A displacement per small bucket of keys sends every key to a slot
  of its own, with exactly as many slots as keys; the slot holds the key's fingerprint and the
  offset and length of its ids. Keys themselves are not stored.

A table of shards (name, key range, sizes) is written last, by Spark's own committing writer. Files of
failed or repeated tasks have names that it does not list, so they are never read.
"""

from __future__ import annotations

import functools
import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.batches import slices
from rosterlens.llm.shingles import mix

BUCKET_KEYS = 4
SLICE_BYTES = 16 << 20  # text taken at once; larger slices repeat more of their words
ROW_BYTES = 1 << 19  # of different words that the tokenizer gets in one call
REMEMBERED_BYTES = 16 << 20  # of different words whose ids a worker keeps from slice to slice
SPARE = 0.25  # slots beyond the keys while buckets are placed; keys that land there move into gaps
SHARDS_SCHEMA = "name string, first_key long, last_key long, n_keys long, n_tokens long, width int"


def _slots(keys: np.ndarray, displacement: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys + displacement * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)


def _buckets(keys: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements and moves that send n different keys to the slots 0 to n - 1, one each.

    Full buckets are placed first, while most slots are free. All buckets of one size try their next
    displacement together; those that fit take their slots, first come first served.
    """
    n = len(keys)
    room = int(n * (1 + SPARE)) + 1
    displacement = np.zeros(n // BUCKET_KEYS + 1, np.uint64)
    buckets = _buckets(keys, len(displacement))
    sizes = np.bincount(buckets, minlength=len(displacement))
    order, starts = np.argsort(buckets, kind="stable"), np.cumsum(sizes) - sizes
    taken = np.zeros(room, bool)
    for size in range(int(sizes.max(initial=0)), 0, -1):
        waiting, attempt = np.flatnonzero(sizes == size), np.zeros(1, np.uint64)
        while len(waiting):
            slots = np.sort(_slots(keys[order[starts[waiting][:, None] + np.arange(size)]], attempt, room), axis=1)
            fits = np.flatnonzero(~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1))
            # Of buckets that want the same slot only the first may take it.
            wanted, first = np.unique(slots[fits], return_index=True)
            wins = np.bincount(first // size, minlength=len(fits)) == size
            taken[slots[fits[wins]]] = True
            displacement[waiting[fits[wins]]] = attempt
            waiting = np.delete(waiting, fits[wins])
            attempt += np.uint64(1)
    moves = np.zeros(room - n, np.int64)
    moves[taken[n:]] = np.flatnonzero(~taken[:n])
    return displacement, moves


def find_slots(keys: np.ndarray, displacement: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """The slot of each key; a key that was not indexed gets some slot, which its fingerprint gives away."""
    slots = _slots(keys, displacement[_buckets(keys, len(displacement))], size + len(moves))
    return np.where(slots < size, slots, moves[np.maximum(slots - size, 0)])


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(0x632BE59BD9B4E019)) >> np.uint64(32)).astype(np.uint32)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path there. Hadoop writes local paths as ``file:/path``."""
    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), "/" + os.path.abspath(folder.removeprefix("file:")).lstrip("/")


def _opens(raw: np.ndarray) -> np.ndarray:
    """Bytes that start a character which is surely no white space: visible ASCII or a two-byte letter."""
    return (raw > 32) & (raw < 127) | (raw >= 0xC3) & (raw < 0xE0)


def _closes(raw: np.ndarray) -> np.ndarray:
    """Bytes that end such a character."""
    ends = (raw > 32) & (raw < 127)
    ends[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
    return ends


def _cut_places(raw: np.ndarray) -> np.ndarray:
    """Places before a single blank between visible characters: a token never reaches across them."""
    places = np.flatnonzero(raw[1:-1] == 32) + 1
    return places[_closes(raw)[places - 1] & _opens(raw)[places + 1]]


class TextTokenizer:
    """Whole texts to ids with a byte-level BPE vocabulary of the tokenizers library.

    Texts are cut at places that no token can cross and every different fragment is tokenized once. The ids
    of the first fragments met, up to a bound, are kept for later texts.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.widths = np.array([len(name) for name in names], np.int64)  # one character stands for one byte
        self.known = pa.array([], pa.large_string())
        self.known_lengths, self.known_ids = np.empty(0, np.int64), np.empty(0, self.dtype)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        filled = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = pa.concat_arrays([filled]).buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
        if offsets[-1] == 0:
            return [np.empty(0, self.dtype) for _ in range(len(texts))]
        raw = np.frombuffer(data, np.uint8)[: offsets[-1]]
        cut = np.zeros(len(raw) + 1, bool)
        cut[offsets] = cut[_cut_places(raw)] = True
        bounds = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), data]
        fragments = pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers[1:]).dictionary_encode()

        lengths, flat = self._look_up(fragments.dictionary)
        first = np.cumsum(lengths) - lengths
        used = fragments.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths[used])])
        ids = flat[np.repeat(first[used] - ends[:-1], lengths[used]) + np.arange(ends[-1])]
        return np.split(ids, ends[np.searchsorted(bounds, offsets[1:-1])])

    def _look_up(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each different fragment has, and all those ids, one fragment after another."""
        at = np.array(pc.fill_null(pc.index_in(fragments, value_set=self.known), -1), np.int64)
        new = at < 0
        fresh = fragments.filter(pa.array(new))
        fresh_lengths, fresh_ids = self._tokenize(fresh)
        all_lengths, all_ids = np.concatenate([self.known_lengths, fresh_lengths]), np.concatenate([self.known_ids, fresh_ids])
        at[new] = len(self.known) + np.arange(len(fresh))
        if self.known.nbytes + fresh.nbytes <= REMEMBERED_BYTES:
            self.known = pa.concat_arrays([self.known, fresh])
            self.known_lengths, self.known_ids = all_lengths, all_ids
        lengths, starts = all_lengths[at], (np.cumsum(all_lengths) - all_lengths)[at]
        before = np.cumsum(lengths) - lengths
        return lengths, all_ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]

    def _tokenize(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(fragments):
            return np.empty(0, np.int64), np.empty(0, self.dtype)
        # Fragments between two cut places are tokenized in one row; the few others one by one.
        _, offs, text = fragments.buffers()
        offs, text = np.frombuffer(offs, np.int64)[: len(fragments) + 1], text.to_pybytes()
        sizes, seen = np.diff(offs), np.frombuffer(text, np.uint8)
        inner = (sizes > 1) & (seen[offs[:-1]] == 32)
        start, last = offs[:-1][inner], offs[1:][inner] - 1
        inner[inner] = _opens(seen)[start + 1] & _closes(seen)[last]
        row, ends = seen[: offs[-1]][np.repeat(inner, sizes)].tobytes(), np.cumsum(sizes[inner])
        stops = [0, *ends[np.flatnonzero(np.diff(ends // ROW_BYTES, append=-1))].tolist()] if len(ends) else [0]
        rows = [row[at:end].decode() for at, end in zip(stops, stops[1:])]
        found = [np.array(self.tokenizer.encode(r, add_special_tokens=False).ids, np.int64) for r in rows]
        ids = np.concatenate([np.empty(0, np.int64), *found])
        id_ends = np.searchsorted(np.cumsum(self.widths[ids]), ends, "right") if len(ids) else []
        others = fragments.filter(pa.array(~inner)).to_pylist()
        alone = [e.ids for e in self.tokenizer.encode_batch(others, add_special_tokens=False)]
        lengths = np.zeros(len(sizes), np.int64)
        lengths[inner] = np.diff(id_ends, prepend=0)
        lengths[~inner] = [len(x) for x in alone]
        flat = np.empty(lengths.sum(), self.dtype)
        own = np.repeat(inner, lengths)
        flat[own] = ids
        flat[~own] = np.concatenate([np.empty(0, np.int64), *(np.array(x, np.int64) for x in alone)])
        return lengths, flat


@functools.lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str) -> TextTokenizer:
    return TextTokenizer(tokenizer_file)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every whole text and write the ids, each text closed by ``end_id``, in ascending id order.

    ``folder`` is a new folder that all executors reach. Returns the table of shards. A null or empty
    text is one ``end_id``. Rows with a null id are left out, as nothing could find them. Of rows that
    share an id, all are written and the index leads to the first. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        store, path = _open(folder)
        name, keys, lengths = uuid.uuid4().hex, [], []
        out = None
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}.ids")
                end = np.array([end_id], tokenizer.dtype)
                for ids in tokenizer.ids(part.column("text")):
                    out.write(ids.tobytes())
                    out.write(end.tobytes())
                    lengths.append(len(ids) + 1)
                keys.append(part.column("id").cast(pa.int64()).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        keys, lengths = np.concatenate(keys), np.array(lengths, np.int64)
        offsets = np.cumsum(lengths) - lengths
        known, first = np.unique(keys, return_index=True)
        known = known.astype(np.int64).view(np.uint64)
        displacement, moves = perfect_hash(known)
        by_slot = np.argsort(find_slots(known, displacement, moves, len(known)))
        order = first[by_slot]
        index = io.BytesIO()
        np.savez(
            index,
            displacement=displacement,
            moves=moves,
            fingerprint=fingerprints(known)[by_slot],
            offset=offsets[order],
            length=lengths[order],
        )
        with store.open_output_stream(f"{path}/{name}.index.npz") as file:
            file.write(index.getvalue())
        row = [name, int(keys.min()), int(keys.max()), len(known), int(lengths.sum()), tokenizer.dtype.itemsize]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, types, strict=True)],
            ["name", "first_key", "last_key", "n_keys", "n_tokens", "width"],
        )

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.where("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, SHARDS_SCHEMA).write.parquet(f"{folder}/shards.parquet")
    return read_shards(documents.sparkSession, folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The table of shards, with the number of ids in all shards before each."""
    shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards.parquet")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class ShardReader:
    """Constant-time access to the ids of one shard by document key."""

    def __init__(self, folder: str, name: str, width: int):
        self.store, self.path = _open(folder)
        self.file = f"{self.path}/{name}.ids"
        self.dtype = np.dtype(f"<u{width}")
        with self.store.open_input_file(f"{self.path}/{name}.index.npz") as file:
            with np.load(io.BytesIO(file.read())) as index:
                self.index = {k: index[k] for k in index.files}

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and length of each key's ids, in ids; length 0 if the shard does not hold the key."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = find_slots(keys, self.index["displacement"], self.index["moves"], len(self.index["length"]))
        known = self.index["fingerprint"][slots] == fingerprints(keys)
        return self.index["offset"][slots], np.where(known, self.index["length"][slots], 0)


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Look documents up by key: ``id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``keys`` has a column ``id``. ``start`` counts the ids of all documents before this one, and
    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers. The keys are put in order, so
    a task opens only the few shards whose ranges it meets. Unknown and null keys give no row; repeated
    keys give a row each.
    """
    # One row per write task: names and ranges only.
    shards = read_shards(keys.sparkSession, folder).orderBy("first_key").toPandas()
    firsts = shards["first_key"].to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, reader, file = -1, None, None
        for batch in batches:
            ids = batch.column("id").to_numpy()
            owner = np.maximum(np.searchsorted(firsts, ids, "right") - 1, 0)
            for own in np.unique(owner).tolist():
                if own != number:
                    shard, number = shards.iloc[own], own
                    reader = ShardReader(folder, shard["name"], int(shard["width"]))
                    file = reader.store.open_input_file(reader.file)
                rows = np.flatnonzero(owner == own)
                offsets, lengths = reader.places(ids[rows])
                rows, offsets, lengths = rows[lengths > 0], offsets[lengths > 0], lengths[lengths > 0]
                width = reader.dtype.itemsize
                for some in np.array_split(np.arange(len(rows)), (int(lengths.sum()) >> 20) + 1):
                    payloads = [
                        np.frombuffer(file.read_at(n * width, at * width), reader.dtype).astype("<u4").tobytes()
                        for n, at in zip(lengths[some].tolist(), offsets[some].tolist(), strict=True)
                    ]
                    columns = [ids[rows[some]], offsets[some] + int(shard["tokens_before"]), lengths[some]]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c.astype(np.int64)) for c in columns), pa.array(payloads, pa.binary())],
                        ["id", "start", "n_tokens", "token_ids"],
                    )

    wanted = keys.select(F.col("id").cast("long").alias("id")).where("id IS NOT NULL")
    if shards.empty:
        return wanted.where("false").selectExpr("id", "id AS start", "id AS n_tokens", "CAST(NULL AS BINARY) AS token_ids")
    # As many tasks as shards: the keys are small, but the ids they lead to are not.
    ordered = wanted.repartitionByRange(len(shards), "id").sortWithinPartitions("id")
    return ordered.mapInArrow(run, "id long, start long, n_tokens long, token_ids binary")
