"""Plain Python versions of text measures, one text at a time."""

from __future__ import annotations

import re
from collections import Counter

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text: str | None) -> dict[str, int]:
    text = text or ""
    words = SPACE_WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if SPACE_WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": duplicates,
        "n_repeat_words": len(repeated),
    }


LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """The number of words, and the places and labels of base phrases."""
    words = LICENSE_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places)


ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.I | re.A
)


def secret_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, order of kind, kind, end) of every base span."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)
