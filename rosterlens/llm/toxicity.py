"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the groups of four letters they share as subsequences: letters may have others
between them, at a price. So an insult still resembles itself with letters put in between or with an
ending never seen before. Landmark words (Nyström) turn the kernel into a few hundred features, on which
a linear support vector machine is trained. Its decision is a sum over letter groups, so scoring a
corpus is one table look-up per group and the cost does not depend on the number of landmarks.

Labels are per text, and a text is as toxic as its worst word. So the machine is trained on labelled texts that
each stand with the word it finds worst in them: it learns from the texts, finds their worst words with
what it has learned, and learns again. It starts from words that toxic texts hold and clean texts do not.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import slices, stored, text_bytes
from rosterlens.llm.shingles import word_hashes, word_spans

TRAINING_TEXTS = 20_000  # labelled texts a model is fitted on at most
LANDMARKS = 512
CLEAN_WORDS = 4_000  # words of clean texts, drawn by hash, that are examples in every turn
DISGUISED = 100  # of the most common insults that are also learned with a letter put in or left out
TURNS = 3  # of learning and finding worst words
GAP_PRICE = 0.6  # factor for each letter that a group leaves out
REACH = 6  # letters a group of four spans at most
LETTERS_AT_ONCE = 1 << 16  # bytes of words whose letter groups are in memory together; longer words are taken in pieces
KERNEL_ROWS = 8_192  # letter groups whose landmark weights are in memory together
MEMORY_BITS = 20  # a task remembers the margins of about a million words; others are judged again
FLOOR = -1.0  # words beyond the margin of the clean side all count the same

_SYMBOLS = 40
# ASCII letters are symbols 1 to 26 in either case, bytes of other letters share 27 to 38, the rest is left out.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:192] = 27 + np.arange(64) % 12
_SMALL_SYMBOL = _SYMBOL.astype(np.uint8)
_GROUPS = _SYMBOLS**4
_STEPS = [(a, b, c) for c in range(3, REACH) for b in range(2, c) for a in range(1, b)]


def word_groups(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter groups of words as ``(word, group, weight)``.

    Anything but letters is skipped, and each word starts and ends with a mark.
    """
    sizes = end - begin
    owner = np.repeat(np.arange(len(begin)), sizes + 2)
    first = np.cumsum(sizes + 2) - sizes - 2
    symbols = np.full(len(owner), _SYMBOLS - 1)
    inner = np.ones(len(owner), bool)
    inner[first] = inner[first + sizes + 1] = False
    symbols[inner] = _SYMBOL[raw[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]]
    return _groups_from(owner[symbols > 0], symbols[symbols > 0], len(symbols))


def _groups_from(owner: np.ndarray, symbols: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups that begin at one of the first ``starts`` symbols."""
    words, groups, weights = [], [], []
    for a, b, c in _STEPS:
        n = min(starts, max(0, len(symbols) - c))
        same = np.flatnonzero(owner[:n] == owner[c : n + c])
        words.append(owner[same])
        pairs = symbols[same] * _SYMBOLS + symbols[same + a]
        groups.append((pairs * _SYMBOLS + symbols[same + b]) * _SYMBOLS + symbols[same + c])
        weights.append(np.full(len(same), GAP_PRICE ** (c - 3)))
    return np.concatenate(words), np.concatenate(groups), np.concatenate(weights)


def word_parts(sizes: np.ndarray) -> list[np.ndarray]:
    """Runs of words with about ``LETTERS_AT_ONCE`` bytes each; a longer word is a run of its own."""
    large = sizes > LETTERS_AT_ONCE
    cuts = (np.diff(np.cumsum(sizes) // LETTERS_AT_ONCE) > 0) | large[1:] | large[:-1]
    return np.split(np.arange(len(sizes)), np.flatnonzero(cuts) + 1)


def distinct_groups(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's distinct letter groups with their summed weights, for one run of ``word_parts``."""
    if len(begin) == 1 and end[0] - begin[0] > LETTERS_AT_ONCE:
        symbols = _SMALL_SYMBOL[raw[begin[0] : end[0]]]
        symbols = np.pad(symbols[symbols > 0], 1, constant_values=_SYMBOLS - 1)
        sums = np.zeros(_GROUPS)
        for at in range(0, len(symbols), LETTERS_AT_ONCE):
            piece = symbols[at : at + LETTERS_AT_ONCE + REACH - 1].astype(np.int64)
            _, groups, weights = _groups_from(np.zeros(len(piece), np.int64), piece, LETTERS_AT_ONCE)
            sums += np.bincount(groups, weights, _GROUPS)
        groups = np.flatnonzero(sums)
        return np.zeros(len(groups), np.int64), groups, sums[groups]
    owner, groups, weights = word_groups(raw, begin, end)
    keys, at = np.unique(owner * _GROUPS + groups, return_inverse=True)
    return keys // _GROUPS, keys % _GROUPS, np.bincount(at, weights)


def letter_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash per word, the same for words that differ only in case or in what is no letter."""
    symbols = _SMALL_SYMBOL[raw]
    before = np.concatenate([[0], np.cumsum(symbols > 0)])
    return word_hashes(symbols[symbols > 0], before[begin], before[end])


def word_memory() -> tuple[np.ndarray, np.ndarray]:
    """An empty table of word hashes and margins. Each word has one place, which the latest one takes."""
    return np.ones(1 << MEMORY_BITS, np.uint64), np.zeros(1 << MEMORY_BITS)


def _packed(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw, starts = text_bytes(pa.array(words, pa.string()))
    return raw, starts[:-1], starts[1:]


def kernel_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct groups of words as ``(word, group, weight)``, each word scaled to length 1."""
    raw, begin, end = _packed(words)
    parts = word_parts(end - begin)
    found = [distinct_groups(raw, begin[part], end[part]) for part in parts]
    owner = np.concatenate([part[own] for part, (own, _, _) in zip(parts, found, strict=True)])
    groups, weights = (np.concatenate([x[i] for x in found]) for i in (1, 2))
    lengths = np.sqrt(np.bincount(owner, weights**2, len(words)))
    return owner, groups, weights / lengths[owner]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """How alike each word and each landmark are, from 0 to 1."""
    owner, groups, weights = kernel_features(landmarks)
    known = np.unique(groups)
    table = np.zeros((len(known), len(landmarks)), np.float32)
    table[np.searchsorted(known, groups), owner] = weights
    out = np.zeros((len(words), len(landmarks)))
    owner, groups, weights = kernel_features(words)
    shared = np.isin(groups, known)
    owner, groups, weights = owner[shared], np.searchsorted(known, groups[shared]), weights[shared]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for some in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // KERNEL_ROWS)) + 1):
        if len(some):
            at, end = starts[some[0]], starts[some[-1] + 1] if some[-1] + 1 < len(starts) else len(owner)
            out[owner[starts[some]]] = np.add.reduceat(table[groups[at:end]] * weights[at:end, None], starts[some] - at)
    return out


def train_svm(features: np.ndarray, signs: np.ndarray, cost: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps on the margin's violators."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.ones(x.shape[1])
    ridge[-1] = 1e-6

    def loss(w: np.ndarray) -> float:
        return ridge @ w**2 + cost @ np.maximum(0, 1 - signs * (x @ w)) ** 2

    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        violators = signs * (x @ w) < 1
        part, weight = x[violators], cost[violators, None]
        step = np.linalg.solve(np.diag(ridge) + part.T @ (part * weight), (part * weight).T @ signs[violators]) - w
        size = 1.0
        while size > 1e-4 and loss(w + size * step) > loss(w):
            size /= 2
        w = w + size * step
        if size * np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: a value per letter group, an offset, and the scale that turns margins into scores."""

    groups: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def word_margins(self, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How far on the toxic side each word lies; ``FLOOR`` at least."""
        return np.concatenate([self._part_margins(raw, begin[part], end[part]) for part in word_parts(end - begin)])

    def _part_margins(self, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        margins = np.full(len(begin), FLOOR)
        if len(begin) == 1 and end[0] - begin[0] > LETTERS_AT_ONCE:
            _, groups, weights = distinct_groups(raw, begin, end)
            value = weights @ self.groups[groups] / max(np.sqrt(weights @ weights), 1e-9)
            return np.maximum(margins, value + self.offset)
        owner, groups, weights = word_groups(raw, begin, end)
        values = np.bincount(owner, weights * self.groups[groups], len(begin))
        # Repeated groups only make a word longer, so this bound settles nearly all words.
        length = np.sqrt(np.bincount(owner, weights**2, len(begin)))
        bound = np.where(values > 0, values / np.maximum(length, 1e-9), 0) + self.offset
        near = np.flatnonzero(bound > FLOOR)
        if len(near):
            keep = np.isin(owner, near) if len(near) < len(begin) else slice(None)
            keys, at = np.unique(owner[keep] * _GROUPS + groups[keep], return_inverse=True)
            length = np.sqrt(np.bincount(keys // _GROUPS, np.bincount(at, weights[keep]) ** 2, len(begin)))
            margins[near] = np.maximum(values[near] / np.maximum(length[near], 1e-9) + self.offset, FLOOR)
        return margins

    def text_margins(self, column: pa.Array, memory: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, list[str | None]]:
        """The margin of each text's worst word, and that word. ``memory`` keeps margins from call to call."""
        raw, starts = text_bytes(column)
        begin, end, counts = toxic_units(raw, starts)
        margins, worst = np.full(len(counts), FLOOR), [None] * len(counts)
        if not len(begin):
            return margins, worst
        hashes, (known, values) = letter_hashes(raw, begin, end), memory
        places = (hashes >> np.uint64(64 - MEMORY_BITS)).astype(np.int64)
        every, new = values[places], np.flatnonzero(known[places] != hashes)
        if len(new):
            different, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            found = self.word_margins(raw, begin[new[first]], end[new[first]])
            every[new] = found[same]
            # Sorted hashes have sorted places: the last word of each place stays, with its own margin.
            own = (different >> np.uint64(64 - MEMORY_BITS)).astype(np.int64)
            last = np.flatnonzero(np.diff(own, append=-1))
            known[own[last]], values[own[last]] = different[last], found[last]
        filled = np.flatnonzero(counts)
        first = (np.cumsum(counts) - counts)[filled]
        margins[filled] = np.maximum.reduceat(every, first)
        for row, at in zip(filled.tolist(), first.tolist(), strict=True):
            if margins[row] > FLOOR:
                place = at + int(every[at : at + counts[row]].argmax())
                worst[row] = raw[begin[place] : end[place]].tobytes().decode("utf-8", "replace")
        return margins, worst

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * margins + self.shift)))


def toxic_units(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words to judge; letters written one by one (``i d i o t``) are taken together as one word."""
    begin, end, counts = word_spans(raw, starts)
    if not len(begin):
        return begin, end, counts
    text = np.repeat(np.arange(len(counts)), counts)
    single = end - begin == 1
    joined = np.zeros(len(begin), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    heads = np.flatnonzero(~joined)
    lasts = np.append(heads[1:], len(begin)) - 1
    return begin[heads], end[lasts], np.bincount(text[heads], minlength=len(counts))


def disguised(word: str) -> list[str]:
    """An insult as it may be hidden: with a stray letter put in, or a letter left out."""
    inner = range(1, len(word))
    return [word[:i] + "x" + word[i:] for i in inner] + [word[:i] + word[i + 1 :] for i in inner[:-1]]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            raw, starts = text_bytes(part.column("text"))
            begin, end, counts = toxic_units(raw, starts)
            data = raw.tobytes().lower()
            spans = zip(begin.tolist(), end.tolist(), strict=True)
            words, toxic = [], []
            for n, label in zip(counts.tolist(), part.column("toxic").to_pylist(), strict=True):
                own = {data[a:b] for a, b in itertools.islice(spans, n)}
                words.extend(w.decode("utf-8", "replace") for w in own)
                toxic.extend([label] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int64())], ["word", "toxic"])


def fit_toxicity(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model on texts labelled 0 or 1 (columns ``id``, ``text``, ``toxic``).

    At most about ``texts`` of them are used, chosen by a hash of the id, and stored once. Word counts are made
    in Spark; only example words and one margin per training text reach the driver. Without toxic texts
    every text scores below 0.5, and without clean ones above.
    """
    labelled = labelled.where("toxic IN (0, 1)")
    chosen = _hashed_share(labelled, texts).select("text", F.col("toxic").cast("long").alias("toxic"))
    return _fit(stored(chosen, "toxic-sample"))


def _hashed_share(labelled: DataFrame, texts: int) -> DataFrame:
    """About ``texts`` of the rows, or all if there are no more, always the same ones."""
    share = min(1.0, texts / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))


def _fit(sample: DataFrame) -> ToxicityModel:
    sizes = dict(sample.groupBy("toxic").count().collect())
    rate = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 2)
    blind = ToxicityModel(np.zeros(_GROUPS), FLOOR, 0.0, float(np.log(rate / (1 - rate))))
    if len(sizes) < 2:
        return blind
    words = stored(
        sample.mapInArrow(_distinct_words, "word string, toxic long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean")),
        "toxic-words",
    )
    # Words at least 30 times as frequent in toxic texts, and in three of them or more.
    odds = sizes[0] / sizes[1]
    suspects = words.where((F.col("bad") >= 3) & (F.col("bad") * odds >= 30 * (F.col("clean") + 0.5)))
    bad = suspects.orderBy(F.desc("bad"), "word").toPandas()
    clean = words.where("clean > 0").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS).toPandas()
    if bad.empty or clean.empty:
        return blind

    # The most common insults are also learned in disguise, at a lower weight.
    common = bad[:DISGUISED]
    hidden = [(form, n / 4) for word, n in zip(common["word"], common["bad"], strict=True) for form in disguised(word)]
    fixed = [*zip(bad["word"], bad["bad"], strict=True), *hidden, *((word, -n) for word, n in zip(clean["word"], clean["clean"], strict=True))]
    known: dict[str, float] = {}  # worst words met so far: toxic less clean texts that stand with the word
    for _ in range(TURNS):
        examples = [*(word for word, _ in fixed), *known]
        counts = np.array([*(n for _, n in fixed), *known.values()], float)
        mistaken = sorted((word for word in known if known[word] < 0), key=known.get)
        landmarks = list(dict.fromkeys([*bad["word"][: LANDMARKS // 2], *mistaken[: LANDMARKS // 4], *clean["word"]]))[:LANDMARKS]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        spread = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
        w, offset = train_svm(kernel(examples, landmarks) @ spread, np.sign(counts), np.sqrt(np.abs(counts)))
        owner, groups, weights = kernel_features(landmarks)
        model = ToxicityModel(np.bincount(groups, weights * (spread @ w)[owner], _GROUPS), offset)
        judged = sample.withColumn("id", F.lit(0)).mapInArrow(_score(model, ["toxic"]), "id int, toxic long, margin double, score double, word string")
        seen = judged.select("toxic", "margin", F.lower("word").alias("word")).toPandas()
        balance = seen.assign(n=2.0 * seen["toxic"] - 1).groupby("word")["n"].sum()
        known |= balance[balance != 0].to_dict()
    slope, shift = _calibrate(seen["margin"].to_numpy(), seen["toxic"].to_numpy(float))
    return ToxicityModel(model.groups, model.offset, slope, shift)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of toxic texts."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = x.T @ (labels - p) - 0.01 * w
        w = w + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), pull), -2, 2)
    return float(max(w[0], 0)), float(w[1])


def _score(model: ToxicityModel, kept: list[str]):
    # Few letter groups have a value, so only those are sent to the tasks.
    valued = np.flatnonzero(model.groups)
    values, rest = model.groups[valued], replace(model, groups=valued[:0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memory = replace(rest, groups=np.bincount(valued, values, _GROUPS)), word_memory()
        for batch in batches:
            for part in slices(batch, "text"):
                margins, worst = model.text_margins(part.column("text"), memory)
                own = [part.column(c) for c in ["id", *kept]]
                columns = [pa.array(margins), pa.array(model.score(margins)), pa.array(worst, pa.string())]
                yield pa.RecordBatch.from_arrays([*own, *columns], ["id", *kept, "margin", "score", "word"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``id``, ``score`` (0 to 1, higher is more toxic) and ``word``, the worst one.

    A null, empty or wordless text gets the score of a text without any suspicious word, and a null
    ``word``. Equal texts get equal scores. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, margin double, score double, word string"
    return rows.mapInArrow(_score(model, []), schema).drop("margin")


def held_out(id_column: str = "doc_id"):
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def fit_on_labels(documents: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model on about ``texts`` labelled documents that are not held out (``labels``: ``doc_id``, ``toxic``).

    The ids are chosen before the texts are read. There are few enough of them to be broadcast, so no text
    is shuffled.
    """
    marks = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("toxic").cast("long").alias("toxic"))
    chosen = F.broadcast(_hashed_share(marks.distinct(), texts))
    return _fit(stored(documents.select(F.col("doc_id").alias("id"), "text").join(chosen, "id").drop("id"), "toxic-sample"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below ``threshold``, with all their columns.

    Null and empty texts stay, and so does everything when no label is toxic. Rows with equal ids stay or go
    together. An empty table stays empty.
    """
    scores = score_toxicity(documents, fit_on_labels(documents, labels))
    toxic = scores.where(F.col("score") >= threshold).select(F.col("id").alias("doc_id")).distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(*documents.columns)
