"""Personal data in texts: fixed formats, and looser ones that boosted trees tell from look-alikes.

Fixed rules find addresses and numbers written in the usual way. Generators
then propose every span that might be personal data as well: each run of
neighbouring digit groups, and words around an "at". Trees score the proposals
by their format and by the text around them. They learn from made-up values
and look-alikes that are written into passages of the corpus itself.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termspark import session
from termspark.llm.boosting import BoostedTrees
from termspark.llm.personal_examples import examples
from termspark.sources import storage

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Where numbers can be: from a digit on, digits and what may stand between them.
NUMERIC = re.compile(r"[0-9][\x20().0-9+-]*+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GROUP = re.compile(r"[0-9]+")

#: An "at" apart from its neighbours; starting with fixed characters makes the search fast.
AT = [re.compile(rf"{at}(?<=[\x20(\[{{<]{at})(?=[\x20)\]}}>])") for at in ("at", "AT", "@")]
OPEN, CLOSE = re.compile(r"\x20?[(\[{<]\x20?\Z|\x20\Z"), re.compile(r"\x20?[)\]}>]\x20?|\x20")
DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[(\[{<]\x20?(?:dot|DOT|\.)\x20?[)\]}>]\x20?|\x20(?:dot|DOT)\x20)[A-Za-z0-9-]{1,63})+")
NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")

#: Words that announce a kind of number or address, and signs that announce other numbers.
LABELS = {
    "phone": "tel telephone phone call fax mobile cell ring whatsapp telefon handy móvil teléfono",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "email": "email mail contact write reach address correo kontakt",
    "other": "order invoice isbn issn version ref reference serial part page date no nr id item total # $ € £",
}
LABEL_OF = {word: place for place, named in enumerate(LABELS.values()) for word in named.split()}
LABEL = re.compile(r"[^\W\d_]+|[#$€£]")
Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _zones(text: str) -> Iterator[tuple[int, int]]:
    for zone in NUMERIC.finditer(text):
        if zone.end() - zone.start() >= 7:
            yield zone.start() - (text[zone.start() - 1 : zone.start()] == "+"), zone.end()


def base_spans(text: str) -> list[Span]:
    """Start, end and kind of everything written in a usual format, by start."""
    found, free, last_at = [], 0, 0
    for m in HOST.finditer(text):
        before = text[max(free, last_at) : m.start()]
        start = m.start() - len(before) + len(before.rstrip(LOCAL))
        last_at = m.start() + 1
        if start < m.start():
            found.append((start, m.end(), "email"))
            free = m.end()
    for zone in _zones(text):
        for m in IP.finditer(text, *zone):
            parts = [p.lstrip("0") for p in m.groups()]
            if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text, *zone):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text, *zone):
            if 10 <= sum(map(len, GROUP.findall(m[0]))) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _side(text: str, at: int, step: int) -> int:
    """What a span touches: nothing or white space, white space and then a digit, a letter, or anything else."""
    if not 0 <= at < len(text):
        return 0
    if text[at].isspace():
        beyond = at + step
        return 1 if 0 <= beyond < len(text) and text[beyond].isdigit() else 0
    return 2 if text[at].isalnum() else 3


def _around(text: str, start: int, end: int) -> list[int]:
    """Whether words of each kind stand before a span, or a sign of another number after it; and what it touches."""
    before = {LABEL_OF.get(word) for word in LABEL.findall(text[max(0, start - 30) : start].lower())}
    after = {LABEL_OF.get(word) for word in LABEL.findall(text[end : end + 12].lower())}
    return [
        *(place in before for place in range(len(LABELS))),
        len(LABELS) - 1 in after,
        _side(text, start - 1, -1),
        _side(text, end, 1),
    ]


def number_candidates(text: str) -> Iterator[tuple[int, int, list[float]]]:
    """Every run of up to eight neighbouring digit groups with 7 to 19 digits, and its features."""
    for zone in _zones(text):
        groups = [m.span() for m in GROUP.finditer(text, *zone)]
        for first, (start, _) in enumerate(groups):
            digits = 0
            for last in range(first, min(first + 8, len(groups))):
                end = groups[last][1]
                digits += end - groups[last][0]
                if digits > 19 or end - start > 40:
                    break
                if digits < 7:
                    continue
                opens = start - (text[start - 1 : start] == "(")
                begin = opens - (text[opens - 1 : opens] == "+")
                inside = text[begin:end]
                sizes = [b - a for a, b in groups[first : last + 1]]
                gaps = [text[a:b] for (_, a), (b, _) in zip(groups[first:last], groups[first + 1 : last + 1])]
                plain = "".join(text[a:b] for a, b in groups[first : last + 1])
                yield begin, end, [
                    digits,
                    len(sizes),
                    max(sizes),
                    min(sizes),
                    sizes[0],
                    sizes[-1],
                    inside.startswith("+"),
                    inside.count("+"),
                    inside.count("(") - inside.count(")"),
                    inside.count("("),
                    len(set(gaps)),
                    max(map(len, gaps), default=0),
                    inside.count("."),
                    inside.count("-"),
                    inside.count(" "),
                    passes_luhn(plain),
                    plain.startswith("0"),
                    plain[:2] in ("19", "20"),
                    *_around(text, begin, end),
                ]


def address_candidates(text: str) -> Iterator[tuple[int, int, list[float]]]:
    """Every name and host joined by a spelled-out or bracketed "at", and its features."""
    for at in (m for pattern in AT for m in pattern.finditer(text)):
        opening, closing = OPEN.search(text[max(0, at.start() - 3) : at.start()]), CLOSE.match(text, at.end())
        host = DOMAIN.match(text, closing.end())
        name_end = at.start() - len(opening[0])
        name = host and NAME.search(text[max(0, name_end - 64) : name_end])
        if name:
            start, end, last = name_end - len(name[0]), host.end(), re.split(r"[^A-Za-z0-9-]+", host[0])[-1]
            yield start, end, [
                opening[0] != " ",
                at[0] == "@",
                "dot" in host[0].lower(),
                any(c in host[0] for c in "([{<"),
                len(name[0]),
                any(c.isdigit() for c in name[0]),
                any(c in "._" for c in name[0][1:-1]),
                name[0] == name[0].lower(),
                len(host[0]),
                len(last),
                last == last.lower(),
                last.isdigit(),
                *_around(text, start, end),
            ]


GENERATORS = {"email": address_candidates, "card": number_candidates, "phone": number_candidates}


@dataclass
class Detector:
    """Trees and thresholds of each kind."""

    trees: dict[str, BoostedTrees]
    limits: dict[str, float]

    @classmethod
    def learn(cls, passages: list[str], precision: float = 0.99) -> Detector:
        """Learn from values written into three quarters of the passages; set each threshold so that, in
        the others, ``precision`` of the chosen spans are exactly right. What else the passages hold may
        be personal data too, so it is no example."""
        trees, limits = {}, {}
        texts = list(examples(passages))
        for kind, generator in GENERATORS.items():
            rows, labels, part = [], [], []
            for number, (text, first, last, true) in enumerate(texts):
                for start, end, features in generator(text):
                    if start < last and end > first:
                        rows.append(features)
                        labels.append((start, end, kind) in true)
                        part.append(number % 4)
            rows, labels, held_out = np.array(rows, float), np.array(labels, float), np.array(part) == 0
            trees[kind] = BoostedTrees().fit(rows[~held_out], labels[~held_out])
            scores = trees[kind].score(rows[held_out])
            order = np.argsort(-scores)
            right = np.cumsum(labels[held_out][order]) / np.arange(1, len(order) + 1)
            good = np.flatnonzero(right >= precision)
            limits[kind] = max(float(scores[order[good[-1]]]), 0.0) if len(good) else np.inf
        return cls(trees, limits)

    def find(self, text: str, taken: list[Span]) -> list[Span]:
        """The likeliest proposals above their kind's threshold that overlap neither ``taken`` nor each other."""
        proposals = []
        for generator in dict.fromkeys(GENERATORS.values()):
            found = list(generator(text))
            if found:
                rows = np.array([features for *_, features in found], float)
                for kind in (k for k, g in GENERATORS.items() if g is generator):
                    scores = self.trees[kind].score(rows)
                    chosen = np.flatnonzero(scores >= self.limits[kind])
                    proposals += [(-scores[i], *found[i][:2], kind) for i in chosen.tolist()]
        if not proposals:
            return []
        free = np.ones(len(text), bool)
        for start, end, _ in taken:
            free[start:end] = False
        new = []
        for _, start, end, kind in sorted(proposals):
            if free[start:end].all():
                free[start:end] = False
                new.append((start, end, kind))
        return new


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(detector: Detector) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counts, hashes, joined, found = [], [], [], []
            for text in rows.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                new = detector.find(text, base)
                spans = sorted(base + new, key=lambda s: (s[0], KINDS.index(s[2])))
                kinds = [kind for *_, kind in base]
                counts.append([kinds.count(kind) for kind in KINDS])
                hashes.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                joined.append(_joined(spans))
                after = itertools.accumulate((end for _, end, _ in spans), max, initial=0)
                found.append([{"start": a, "end": b, "kind": kind, "after": c} for (a, b, kind), c in zip(spans, after)])
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))]
            span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("after", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *columns, pa.array(hashes, pa.string()), pa.array(joined, pa.string()), pa.array(found, pa.list_(span))],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "found"],
            )

    return run


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passages: int = 4000, precision: float = 0.99
) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in every text.

    The trees learn on about ``passages`` passages of 200 characters, taken from
    texts that a hash of the text picks; every text is then searched whole.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone`` (spans in usual formats), ``base_sha256`` (of
    these), ``spans`` (all spans as ``kind:start:end``, by start) and ``found``
    (all spans as an array, each with the largest end of those before it, as
    redaction needs it). Positions count characters, the end exclusive.

    Null and empty texts have no spans. Repeated rows get equal results. With
    no texts to learn from, the trees learn from the made-up values alone.
    Other columns are ignored.
    """
    session.ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    total = texts.count()
    spot = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - 200, F.lit(1)))
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= passages / max(total, 1) * 1_000_003)
    # One passage per distinct text, so that many copies of one don't add up.
    sample = picked.select(F.substring("text", (spot + 1).cast("int"), F.lit(200)).alias("passage")).distinct()
    detector = Detector.learn(sorted(row.passage for row in sample.collect()), precision)
    kind = texts.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    found = "found array<struct<start: bigint, end: bigint, kind: string, after: bigint>>"
    return texts.mapInArrow(_scan(detector), f"doc_id {kind}, {counts}, base_sha256 string, spans string, {found}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(storage.load_table(spark, tables_dir, "documents"))
