"""Licence scan of whole texts: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton runs over each text's words and finds all notice phrases and identifier
tags in a single pass, whatever their number. The expression behind a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, is put into postfix order
by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import slices

# Notice phrases in lower-case words, and the licence each one names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely a text under a licence can be reused: 1 asks for a notice at most, 0 forbids reuse.
FREEDOM = {
    "cc0": 1.0,
    "public-domain": 1.0,
    "mit": 1.0,
    "bsd": 1.0,
    "apache-2": 1.0,
    "mpl-2": 0.7,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gpl-2": 0.4,
    "gpl-3": 0.4,
    "agpl-3": 0.3,
    "cc-by-nc": 0.1,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.2

_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}
_FAMILIES = [
    ("apache-2", "apache-2"),
    ("agpl-3", "agpl-3"),
    ("lgpl", "lgpl"),
    ("gpl-2", "gpl-2"),
    ("gpl-3", "gpl-3"),
    ("mpl-2", "mpl-2"),
    ("bsd", "bsd"),
    ("cc0", "cc0"),
    ("cc-by-nc", "cc-by-nc"),
    ("cc-by-sa", "cc-by-sa"),
]


def licence_label(identifier: str) -> str:
    """The label of a licence identifier: its family, or else the identifier in lower case."""
    name = identifier.lower()
    return next((label for start, label in _FAMILIES if name.startswith(start)), name)


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order; reading stops at the first thing that does not fit."""
    out, waiting, operand_next = [], [], True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _STRENGTH and not operand_next:
            while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif operand_next and token not in "()" and word not in _STRENGTH:
            out.append(token)
            operand_next = False
        else:
            break
    while operand_next and waiting:
        operand_next = waiting.pop() == "("  # brackets without content, then the operator without its right side
    out.extend(w for w in reversed(waiting) if w != "(")
    return out


def evaluate(expression: str) -> tuple[list[str], float | None]:
    """The labels in a licence expression, and how freely it lets a text be reused.

    ``or`` lets the reader choose the freer side, ``and`` binds to the stricter one, and ``with``
    adds an exception that lifts its licence halfway to full freedom.
    """
    labels, values = [], []
    for token in postfix(expression):
        if token not in _STRENGTH:
            values.append((licence_label(token), FREEDOM.get(licence_label(token), UNKNOWN_FREEDOM)))
            labels.append(values[-1][0])
            continue
        (right_label, right), (left_label, left) = values.pop(), values.pop()
        if token == "with":
            labels.remove(right_label)
            values.append((left_label, (left + 1) / 2))
        else:
            values.append((left_label, max(left, right) if token == "or" else min(left, right)))
    return labels, values[-1][1] if values else None


def _automaton(notices: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*notices, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton, notices: dict[str, str]) -> tuple[int, list, list]:
    """Word count, notices ``(word, phrase, label)`` and expressions ``(expression, labels, freedom)`` of a text."""
    words = text.encode("utf-8", "replace").translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, tagged, at, word = [], False, 0, 0
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line))
    for start, phrase in hits:
        word += line.count(" ", at, start)
        at = start
        if phrase == TAG:
            tagged = True
        else:
            places.append({"word": word, "phrase": phrase, "label": notices[phrase]})
    expressions = []
    for match in _TAG_LINE.finditer(text) if tagged else ():
        labels, freedom = evaluate(match[1])
        if labels:
            expressions.append({"expression": match[1].strip(), "labels": labels, "freedom": freedom})
    return len(words), places, expressions


SCAN_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "expressions array<struct<expression: string, labels: array<string>, freedom: double>>, freedom double"
)


def scan_licences(
    documents: DataFrame, notices: dict[str, str] = NOTICES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find the licences that each whole text names.

    Returns one row per input row: ``id``, ``n_words``, ``notices`` (every place of a notice phrase,
    with the number of its first word), ``expressions`` (those behind ``SPDX-License-Identifier:``
    tags) and ``freedom`` (0 to 1: how freely the text can be reused under all it names; 0 if it
    names nothing). Words are letters, digits and everything outside ASCII, with A-Z lower-cased;
    punctuation between the words of a phrase does not matter.

    A null or empty text has no words and no licence. A broken expression counts as far as it can
    be read. Repeated rows give equal results; other columns are ignored.
    """
    id_type = documents.select(F.col(id_column).alias("id")).schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(notices)
        types = {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
        notice_type = pa.list_(pa.struct(types))
        tag_type = pa.list_(
            pa.struct({"expression": pa.string(), "labels": pa.list_(pa.string()), "freedom": pa.float64()})
        )
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "").to_pylist()
                counts, places, tags = zip(*(scan_text(t, automaton, notices) for t in texts), strict=True)
                freedom = [
                    min([FREEDOM.get(p["label"], UNKNOWN_FREEDOM) for p in ps] + [t["freedom"] for t in ts], default=0.0)
                    for ps, ts in zip(places, tags, strict=True)
                ]
                columns = [pa.array(counts, pa.int64()), pa.array(places, notice_type), pa.array(tags, tag_type)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *columns, pa.array(freedom, pa.float64())],
                    ["id", "n_words", "notices", "expressions", "freedom"],
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, {SCAN_SCHEMA}")
