"""Byte-pair encoding of whole texts with a SentencePiece model, in vectorised merge rounds.

The texts of a slice are one flat array of characters. They are cut wherever no piece of the
vocabulary holds the two characters around the cut, since no merge can cross such a place. Each
different fragment is encoded once: all fragments' symbols lie in one array, each round finds every
fragment's best-ranked pair, merges it, and drops fragments in which no pair is left.
"""

from __future__ import annotations

import codecs
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import slices

SPACE = "▁"  # stands for a blank in the vocabulary
NO_RANK = np.int32(2**31 - 1)


def _each_byte_replaced(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _each_byte_replaced)


class PieceModel:
    """The vocabulary of a SentencePiece BPE model, laid out for array lookups.

    Reads the pieces and scores through the sentencepiece library; encoding and decoding are done
    here. The model must use byte fallback and keep text as it is but for one blank put in front.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = reader.vocab_size()
        pieces = [reader.id_to_piece(i) for i in range(size)]
        self.bytes_from = next(i for i in range(size) if reader.is_byte(i))
        if not all(reader.is_byte(self.bytes_from + b) for b in range(256)):
            raise ValueError("the model has no byte fallback")
        plain = [
            i
            for i in range(size)
            if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))
        ]
        ids = {pieces[i]: i for i in plain}
        scores = np.array([reader.get_score(i) for i in plain])
        ranks = np.full(size, NO_RANK, np.int32)
        ranks[plain] = np.unique(-scores, return_inverse=True)[1]

        self.letters = np.full(0x110000, -1, np.int32)  # a character's own piece
        classes = sorted({c for piece in ids for c in piece})
        self.classes = np.zeros(0x110000, np.int32)  # a character's row in the neighbour table
        self.classes[[ord(c) for c in classes]] = np.arange(1, len(classes) + 1)
        self.neighbours = np.zeros((len(classes) + 1, len(classes) + 1), bool)
        left, right, whole = [], [], []
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
                continue
            rows = self.classes[[ord(c) for c in piece]]
            self.neighbours[rows[:-1], rows[1:]] = True
            for cut in range(1, len(piece)):
                if piece[:cut] in ids and piece[cut:] in ids:
                    left.append(ids[piece[:cut]])
                    right.append(ids[piece[cut:]])
                    whole.append(i)
        self.size = size
        keys = np.array(left, np.int64) * size + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_whole = keys[order], np.array(whole, np.int32)[order]
        self.ranks = ranks
        # A pair is steady if nothing built upon it ranks before it: then all its places can merge at once.
        self.steady = np.ones(size, bool)
        for part in (left, right):
            early = ranks[whole] <= ranks[part]
            self.steady[np.array(part)[early]] = False

        spellings = [b"" if reader.is_control(i) else pieces[i].replace(SPACE, " ").encode() for i in range(size)]
        spellings[self.bytes_from : self.bytes_from + 256] = [bytes([b]) for b in range(256)]
        if reader.unk_id() >= 0:
            spellings[reader.unk_id()] = " ⁇ ".encode()
        self.spellings = pa.array(spellings, pa.large_binary())
        self.blank_first = np.array([len(s) > 0 and not reader.is_byte(i) and s[0] == 32 for i, s in enumerate(spellings)])
        self.silent = np.array([not s for s in spellings])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece each pair of symbols makes, or -1."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_whole[at], np.int32(-1))

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each fragment's symbols until no pair is left; returns symbols and their fragments, sorted."""
        done_symbols, done_owner = [], []
        wholes = np.full(len(symbols), -1, np.int32)
        wholes[:-1] = self.merged(symbols[:-1], symbols[1:])
        wholes[:-1][owner[1:] != owner[:-1]] = -1
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(symbols))
            rank = np.where(wholes >= 0, self.ranks[wholes], NO_RANK)
            best = np.minimum.reduceat(rank, starts)
            live = best != NO_RANK
            if not live.all():
                keep = np.repeat(live, lengths)
                done_symbols.append(symbols[~keep])
                done_owner.append(owner[~keep])
                symbols, owner, wholes, rank = symbols[keep], owner[keep], wholes[keep], rank[keep]
                best, lengths = best[live], lengths[live]
                if not len(symbols):
                    break
            places = np.flatnonzero(rank == np.repeat(best, lengths))
            opening = np.flatnonzero(np.diff(owner[places], prepend=-1))
            leftmost = np.zeros(len(places), bool)
            leftmost[opening] = True
            # Of touching places every other one merges, counted from the left of their run.
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            offset = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
            sure = np.logical_and.reduceat(self.steady[wholes[places]], opening)
            sure = np.repeat(sure, np.diff(opening, append=len(places)))
            places = places[leftmost | (sure & (offset % 2 == 0))]

            symbols[places] = wholes[places]
            stays = np.ones(len(symbols), bool)
            stays[places + 1] = False
            now = places - np.arange(len(places))
            symbols, owner, wholes = symbols[stays], owner[stays], wholes[stays]
            near = np.zeros(len(symbols), bool)
            near[now] = near[np.maximum(now - 1, 0)] = True
            touched = np.flatnonzero(near)
            after = np.minimum(touched + 1, len(symbols) - 1)
            fresh = self.merged(symbols[touched], symbols[after])
            wholes[touched] = np.where((owner[touched] == owner[after]) & (after > touched), fresh, -1)
        if not done_symbols:
            return symbols, owner
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them without begin or end ids."""
        spelled = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        raw = "".join(spelled).encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(raw, np.uint32)
        if not len(codes):
            return [np.empty(0, np.int32) for _ in texts]
        ends = np.cumsum([len(s) for s in spelled])
        rows = self.classes[codes]
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = ~self.neighbours[rows[:-1], rows[1:]]
        cut[ends] = True
        bounds = np.flatnonzero(cut)

        buffers = [None, pa.py_buffer((bounds * 4).astype(np.int64)), pa.py_buffer(raw)]
        fragments = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
        _, offsets, data = fragments.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(fragments.dictionary) + 1] // 4
        codes = np.frombuffer(data, np.uint32)[: offsets[-1]]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

        symbols = self.letters[codes]
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):  # characters without a piece are spelled in bytes; they are fragments of their own
            spelled_bytes = [chr(c).encode("utf-8", "surrogatepass") for c in codes[unknown].tolist()]
            widths = np.ones(len(symbols), np.int64)
            widths[unknown] = [len(b) for b in spelled_bytes]
            known = np.repeat(symbols >= 0, widths)
            symbols, owner = np.repeat(symbols, widths), np.repeat(owner, widths)
            symbols[~known] = np.frombuffer(b"".join(spelled_bytes), np.uint8).astype(np.int32) + self.bytes_from
        symbols, owner = self.merge(symbols, owner)

        first = np.searchsorted(owner, np.arange(len(offsets)))
        used = fragments.indices.to_numpy(zero_copy_only=False)
        lengths = np.diff(first)[used]
        token_ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = symbols[np.repeat(first[used] - token_ends[:-1], lengths) + np.arange(token_ends[-1])]
        text_ends = token_ends[np.searchsorted(bounds, ends)]
        return np.split(ids, text_ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids: their spellings joined, without the blank put in front of the text."""
        ids = np.asarray(ids, np.int64)
        heard = np.flatnonzero(~self.silent[ids])
        if not len(heard):
            return ""
        _, offsets, data = self.spellings.take(pa.array(ids)).buffers()
        spelling = data.to_pybytes()[: np.frombuffer(offsets, np.int64)[len(ids)]]
        return spelling.decode("utf-8", "replace-each-byte")[int(self.blank_first[ids[heard[0]]]) :]


@functools.lru_cache(maxsize=2)
def _model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def encode_and_decode(
    documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text with a SentencePiece BPE model and decode the ids again.

    Returns one row per input row: ``id``, ``token_ids`` (array of int) and ``decoded`` (text).
    The ids are those of the sentencepiece library without begin and end ids, and so is the decoded
    text. A null or empty text has no ids and decodes to an empty text. ``model_file`` is a path that
    every Python worker can open. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = model.encode(pc.fill_null(part.column("text"), "").to_pylist())
                starts = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(ids).astype(np.int32)))
                decoded = pa.array([model.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), lists, decoded], ["id", "token_ids", "decoded"]
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, decoded string")
