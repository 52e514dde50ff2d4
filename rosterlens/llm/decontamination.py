"""Find passages of benchmark items in documents, also when they were edited.

For each item, windows of the item's length slide over the text. A window has a SimHash fingerprint of its
words. An index over blocks of fingerprint bits finds every item whose fingerprint differs in few bits, and
the weighted similarity of the full shingle sets then decides.

Edits can change more bits than that, above all in short items, and a document shorter than an item has no
window of its length. A window that lacks all of an item's rarest shingles cannot reach the threshold, so an
index over these adds the items that fingerprints miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import slices, stored, text_bytes
from rosterlens.llm.shingles import SHINGLE_WORDS, shingle_hashes, word_hashes, word_spans

MIN_SIMILARITY = 0.75
TERMS_AT_ONCE = 2_000_000  # benchmarks with more shingles are searched in blocks of this size, one pass each
RADIUS = 15  # of 64 bits; then at least one of eight bytes differs in one bit or none
WORDS_AT_ONCE = 1 << 16  # fingerprints are counted over stretches of this length, which bounds their memory

_FLIPS = np.array([0, *(1 << np.arange(8))])
_BYTE_PLACES = np.arange(8) * 256


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)


def fingerprints(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words at ascending ``starts``: the majority of each hash bit."""
    prints = []
    for some in np.split(starts, np.flatnonzero(np.diff(starts // WORDS_AT_ONCE)) + 1):
        first, moved = some[0], some[-1] - some[0]
        stretches = (words[a : min(a + WORDS_AT_ONCE, first + length)] for a in range(first, first + length, WORDS_AT_ONCE))
        counts = np.zeros((moved + 1, 64), np.int32)
        counts[0] = sum(_bits(stretch).sum(axis=0, dtype=np.int32) for stretch in stretches)
        # Each step adds the word that enters the window and takes away the one that leaves it.
        counts[1:] += _bits(words[first + length : first + length + moved])
        counts[1:] -= _bits(words[first : first + moved])
        majority = np.cumsum(counts, axis=0)[some - first] * 2 > length
        prints.append(np.packbits(majority, axis=1).view(np.uint64).ravel())
    return np.concatenate(prints)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item and distinct shingle, with the item's fingerprint; items of the same words have the same key."""
    names = ["item_id", "text_key", "fingerprint", "shingle", "times"]
    for batch in batches:
        for part in slices(batch, "text"):
            raw, starts = text_bytes(part.column("text"))
            begin, end, counts = word_spans(raw, starts)
            words, at = word_hashes(raw, begin, end), 0
            found = shingle_hashes(words, counts)
            for item, n_words, shingles in zip(part.column("item_id").to_pylist(), counts.tolist(), found, strict=True):
                if n_words >= SHINGLE_WORDS:
                    distinct, times = np.unique(shingles, return_counts=True)
                    key = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
                    whole = fingerprints(words, np.array([at]), n_words).view(np.int64)
                    columns = [np.full(len(distinct), x) for x in (item, key, whole[0])] + [distinct.view(np.int64), times]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
                at += n_words


class Benchmark:
    """The items to look for, from one row per item and shingle.

    A shingle weighs 1/n when n different texts hold it: what many items share tells little.
    """

    def __init__(self, terms: pa.Table, threshold: float):
        ids, keys, prints, shingles, times, held = (
            terms[name].to_numpy() for name in ("item_id", "text_key", "fingerprint", "shingle", "times", "held")
        )
        shingles = shingles.view(np.uint64)
        order = np.lexsort((shingles, keys, ids))
        ids, keys, prints, self.shingles, self.times = ids[order], keys[order], prints[order], shingles[order], times[order]
        self.weights = 1 / held[order]
        starts = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(keys) != 0))[: len(ids)])
        self.bounds = np.append(starts, len(ids))
        self.ids = ids[starts]
        self.threshold = threshold
        self.sizes = np.zeros(len(starts), np.int64)
        self.totals = np.zeros(len(starts))
        first, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for item, (a, b) in enumerate(zip(self.bounds[:-1], self.bounds[1:], strict=True)):
            mass = self.weights[a:b] * self.times[a:b]
            self.sizes[item], self.totals[item] = self.times[a:b].sum(), mass.sum()
            # Without these rarest shingles, less than the threshold's share of the weight is left.
            rarest = np.argsort(-self.weights[a:b], kind="stable")
            before = np.cumsum(mass[rarest]) - mass[rarest]
            first.append(a + rarest[before <= (1 - threshold) * self.totals[item] + 1e-6])
            owners.append(np.full(len(first[-1]), item))
        first, owners = self.shingles[np.concatenate(first)], np.concatenate(owners)
        order = np.argsort(first, kind="stable")
        self.first, self.owners = first[order], owners[order]
        self.known = np.unique(self.shingles)
        # Bits of a coarse filter: most shingles of a document are settled by one look-up.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.known >> np.uint64(42)] = True
        # What an item lacks counts against a window, so this share of the window's shingles must be known.
        self.share = max(0.0, 2 - 1 / threshold)
        # For each window size, the byte values (and those one flip away) that its items have at each byte.
        self.prints = prints[starts].view(np.uint64)
        self.window_sizes, rank = np.unique(self.sizes, return_inverse=True)
        near = self.prints.view(np.uint8).reshape(-1, 8)[:, :, None] ^ _FLIPS
        places = (rank[:, None, None] * 2048 + _BYTE_PLACES[:, None] + near).ravel()
        order = np.argsort(places, kind="stable")
        self.places, self.placed = places[order], order // (8 * len(_FLIPS))

    def near_items(self, words: np.ndarray, known: np.ndarray) -> set[int]:
        """Items whose fingerprint is within the radius of a window of their length.

        ``known`` tells which shingles of the text some item holds. Windows with too few of them cannot
        reach the threshold and get no fingerprint.
        """
        held, items = np.append(0, np.cumsum(known)), set()
        for rank in np.flatnonzero((self.window_sizes <= len(known)) & (self.window_sizes * self.share <= held[-1])).tolist():
            size = int(self.window_sizes[rank])
            starts = np.flatnonzero(held[size:] - held[:-size] >= self.share * size)
            for some in np.array_split(starts, len(starts) // 4096 + 1) if len(starts) else []:
                prints = fingerprints(words, some, size + SHINGLE_WORDS - 1)
                values = (rank * 2048 + _BYTE_PLACES + prints.view(np.uint8).reshape(-1, 8)).ravel()
                low, high = np.searchsorted(self.places, values), np.searchsorted(self.places, values, "right")
                met = high - low
                window = np.repeat(np.repeat(prints, 8), met)
                item = self.placed[np.repeat(low - np.cumsum(met) + met, met) + np.arange(met.sum())]
                items.update(np.unique(item[np.bitwise_count(self.prints[item] ^ window) <= RADIUS]).tolist())
        return items

    def missed_items(self, shingles: np.ndarray) -> set[int]:
        """Every item that can reach the threshold, found by its rarest shingles."""
        hits = np.unique(shingles)
        low, high = np.searchsorted(self.first, hits), np.searchsorted(self.first, hits, "right")
        return {i for a, b in zip(low, high, strict=True) for i in self.owners[a:b].tolist()}

    def best_window(self, item: int, shingles: np.ndarray) -> tuple[int, int, float]:
        """``(first word, words, similarity)`` of the window most similar to an item, repeats counted.

        Shingles that the item lacks weigh as much as the item's own do on average.
        """
        a, b = self.bounds[item], self.bounds[item + 1]
        size = min(int(self.sizes[item]), len(shingles))
        last = len(shingles) - size
        at = np.minimum(np.searchsorted(self.shingles[a:b], shingles), b - a - 1)
        place = np.flatnonzero(self.shingles[a:b][at] == shingles)
        order = np.argsort(at[place], kind="stable")
        place, at = place[order], at[place][order]
        # A shingle counts only in windows that do not hold the item's number of it before this place.
        back = np.arange(len(at)) - self.times[a:b][at]
        full = (back >= 0) & (at[np.maximum(back, 0)] == at)
        begin = np.maximum(np.where(full, place[np.maximum(back, 0)] + 1, 0), place - size + 1)
        end = np.maximum(np.minimum(place, last) + 1, begin)
        weights, n = self.weights[a:b][at], len(shingles) + 1
        common = np.cumsum(np.bincount(begin, minlength=n) - np.bincount(end, minlength=n))[: last + 1]
        both = np.cumsum(np.bincount(begin, weights, n) - np.bincount(end, weights, n))[: last + 1]
        whole = self.totals[item] * (1 + (size - common) / self.sizes[item])
        similarity = np.round(both / whole, 9)
        start = int(similarity.argmax())
        return start, size + SHINGLE_WORDS - 1, float(similarity[start])

    def leaks(self, words: np.ndarray, shingles: np.ndarray) -> list[tuple[int, int, int, float]]:
        """``(item, first word, words, similarity)`` of the best window for each item found in a text."""
        known = self.seen[shingles >> np.uint64(42)]
        hits = np.flatnonzero(known)
        if not len(hits):
            return []
        at = np.minimum(np.searchsorted(self.known, shingles[hits]), len(self.known) - 1)
        known[hits] = self.known[at] == shingles[hits]
        items = self.near_items(words, known) | self.missed_items(shingles[known])
        found = [(i, *self.best_window(i, shingles)) for i in sorted(items)]
        return [leak for leak in found if leak[3] >= self.threshold]


def _search(benchmark: Benchmark):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw, starts = text_bytes(part.column("text"))
                begin, end, counts = word_spans(raw, starts)
                words = word_hashes(raw, begin, end)
                texts = np.split(words, np.cumsum(counts)[:-1])
                found = zip(texts, shingle_hashes(words, counts), strict=True)
                rows = [(row, *leak) for row, text in enumerate(found) for leak in benchmark.leaks(*text)]
                if rows:
                    row, item, first, length, similarity = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(pa.array(row)),
                            pa.array([benchmark.ids[i] for i in item], pa.int64()),
                            pa.array(first, pa.int64()),
                            pa.array(length, pa.int64()),
                            pa.array(similarity, pa.float64()),
                        ],
                        ["id", "item_id", "first_word", "n_words", "similarity"],
                    )

    return run


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Passages of documents that copy a benchmark item, exactly or with edits.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document and item: ``id``,
    ``item_id``, ``first_word`` (from 0), ``n_words`` and ``similarity`` of the best passage.

    Items with fewer than five words, empty or null texts among them, are too short to tell a copy
    and are not searched; null and empty documents hold nothing. Repeated items are reported once
    each. Other columns are ignored. Items are sent to the tasks in blocks of a bounded size, with one
    pass over the documents for each block, whose result is stored before the next one; weights are those
    of the whole benchmark. Of equally similar passages, the first is reported.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, first_word long, n_words long, similarity double"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    spelled = items.distinct().mapInArrow(_spell, "item_id long, text_key long, fingerprint long, shingle long, times long").distinct()
    held = spelled.select("shingle", "text_key").distinct().groupBy("shingle").agg(F.count("*").alias("held"))
    terms = stored(spelled.join(held, "shingle"), "benchmark-terms")
    blocks = -(-terms.count() // TERMS_AT_ONCE) or 1
    found = []
    for block in range(blocks):
        some = terms.where(F.pmod(F.xxhash64("item_id", "text_key"), F.lit(blocks)) == block).toArrow()
        found.append(stored(rows.mapInArrow(_search(Benchmark(some, threshold)), schema), "leaks"))
    return reduce(DataFrame.union, found)


def drop_leaking(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no passage of a benchmark item, with all their columns.

    Null, empty and repeated documents are judged like all others; an empty benchmark drops nothing. A
    document with a null id stays.
    """
    leaking = find_leaks(documents, benchmark, id_column, text_column).select(F.col("id").alias(id_column)).distinct()
    return documents.join(leaking, id_column, "left_anti").select(*documents.columns)
