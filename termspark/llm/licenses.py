"""Licence notices in documents, found by their rarest words and checked by position.

One scan counts in how many documents each template word occurs. Every
template is then indexed by its rarest words and their positions. A second
scan looks up these words in each text: a hit proposes where the template
would begin, hits that agree are one proposal, and the template is compared
with the words there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import session
from termspark.llm import words
from termspark.llm.frequencies import document_frequencies, numbers
from termspark.sources import storage

#: Phrases that decide on their own, and the label of each.
BASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Phrases that name one licence and its version, and so are notices by themselves.
NAMES = [
    ("apache-2.0", "apache license version 2 0"),
    ("cc-by-4.0", "commons attribution 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("gpl-2.0", "general public license version 2"),
    ("gpl-3.0", "general public license version 3"),
    ("mpl-2.0", "mozilla public license v 2 0"),
]

#: Label, wording of a usual notice, and the phrase that must stand in it word by word.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-4.0", "creative commons attribution 4 0 international license", "commons attribution 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "with or without fee"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "mit license copyright c", "mit license"),
    ("mit", "mit license mit copyright c", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    *((label, name, name) for label, name in NAMES),
]


@dataclass
class Vocabulary:
    """The words of all templates and phrases, numbered in the order of their hashes."""

    templates: list[tuple[str, str, str]]

    def __post_init__(self) -> None:
        texts = [*BASE, *(t for _, t, _ in self.templates), *(k for _, _, k in self.templates)]
        found = sorted((words.hash_of(w), w) for w in {w for t in texts for w in t.split()})
        self.hashes = np.array([h for h, _ in found], np.uint64)
        self.number = {w: i for i, (_, w) in enumerate(found)}

    def numbers(self, text: str) -> np.ndarray:
        return np.array([self.number[w] for w in text.split()])

    def read(self, chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word in a chunk, -1 for others, and each text's first word."""
        starts, ends, first = chunk.words(words.ALPHANUMERIC)
        return numbers(chunk.hashes(starts, ends), self.hashes), first


def _starts(numbers: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after another."""
    at = np.flatnonzero(numbers[: max(len(numbers) - len(phrase) + 1, 0)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[numbers[at + k] == phrase[k]]
    return at


def _scan(
    vocabulary: Vocabulary, documents: np.ndarray, anchors: int, threshold: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    postings: dict[int, list[tuple[int, int]]] = {}
    templates = [(label, vocabulary.numbers(t), vocabulary.numbers(k)) for label, t, k in vocabulary.templates]
    for t, (_, template, _) in enumerate(templates):
        rarest = sorted(set(template.tolist()), key=lambda w: (documents[w], w))[:anchors]
        for place, word in enumerate(template.tolist()):
            if word in rarest:
                postings.setdefault(word, []).append((t, place))
    phrases = [(label, vocabulary.numbers(phrase)) for phrase, label in BASE.items()]

    def notices(text: np.ndarray) -> dict[str, float]:
        """Labels of the templates found in one text, with the share of their words that match."""
        proposed = set()
        for at in np.flatnonzero(np.isin(text, list(postings))).tolist():
            proposed.update((t, at - place) for t, place in postings[int(text[at])])
        found: dict[str, float] = {}
        for t, begin in proposed:
            label, template, key = templates[t]
            part = text[max(begin, 0) : max(begin + len(template), 0)]
            if len(_starts(part, key)):
                wanted = template[max(-begin, 0) :][: len(part)]
                share = float((part == wanted).sum() / len(template))
                if share >= threshold:
                    found[label] = max(share, found.get(label, 0.0))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for chunk in words.chunks(rows.column(rows.num_columns - 1), lower=True):
                found, first = vocabulary.read(chunk)
                places: dict[int, list[tuple[str, int]]] = {}
                for label, phrase in phrases:
                    at = _starts(found, phrase)
                    owner = np.searchsorted(first, at, "right") - 1
                    inside = at + len(phrase) <= first[owner + 1]
                    for d, p in zip(owner[inside].tolist(), (at - first[owner])[inside].tolist()):
                        places.setdefault(d, []).append((label, p))
                anchored = np.flatnonzero(np.isin(found, list(postings)))
                out = []
                candidates = set(np.unique(np.searchsorted(first, anchored, "right") - 1).tolist())
                for d in range(len(chunk)):
                    base = places.get(d, [])
                    notice = notices(found[first[d] : first[d + 1]]) if d in candidates else {}
                    labels = {label for label, _ in base}
                    out.append(
                        (
                            len(base),
                            min((p for _, p in base), default=None),
                            max((p for _, p in base), default=None),
                            ",".join(sorted(labels)),
                            ",".join(sorted(labels | set(notice))),
                            1.0 if base else max(notice.values(), default=0.0),
                        )
                    )
                n_base, low, high, base_labels, labels, score = zip(*out)
                yield words.batch(
                    rows,
                    chunk,
                    {
                        "n_words": np.diff(first),
                        "n_base": pa.array(n_base, pa.int64()),
                        "first_word": pa.array(low, pa.int64()),
                        "last_word": pa.array(high, pa.int64()),
                        "base_labels": pa.array(base_labels, pa.string()),
                        "labels": pa.array(labels, pa.string()),
                        "score": pa.array(score, pa.float64()),
                    },
                )

    return run


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str, str]] = TEMPLATES,
    anchors: int = 3,
    threshold: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Label every document with the licences its text names.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z lower-cased. The phrases of ``BASE`` count wherever their words stand
    one after another. A template is found where its key phrase stands and at
    least ``threshold`` of its words match by position; ``anchors`` is the
    number of its rarest words that are looked up.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of base phrases), ``first_word`` and ``last_word`` (the first and last such
    place, null if none), ``base_labels``, ``labels`` (with the templates')
    and ``score``: 1 with a base phrase, else the best template's share.

    Null and empty texts have no words, no labels and score 0. Repeated rows
    get equal results. Other columns are ignored.
    """
    session.ship_package(docs.sparkSession)
    vocabulary = Vocabulary(templates)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    documents = document_frequencies(texts.select("text"), vocabulary.hashes)
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long,"
        " last_word long, base_labels string, labels string, score double"
    )
    return texts.mapInArrow(_scan(vocabulary, documents, anchors, threshold), schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return find_licenses(storage.load_table(spark, tables_dir, "documents"))
