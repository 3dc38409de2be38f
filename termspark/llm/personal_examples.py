"""Made-up personal data and look-alikes, written into passages of real text to learn from."""

from __future__ import annotations

import random
from collections.abc import Iterator

Span = tuple[int, int, str]
INTRODUCTIONS = {
    "phone": ["tel", "phone:", "call", "Telefon", "mobile"],
    "card": ["card", "visa", "credit card:", "Karte"],
    "email": ["mail", "e-mail:", "contact", "write to"],
    "": ["order", "invoice no", "ISBN", "version", "ref", "total", "page", "id"],
}


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choices("0123456789", k=n))


def _luhn(digits: str) -> str:
    """The digits with a last one that makes the checksum right."""
    total = sum(int("0246813579"[int(d)]) for d in digits[::-2]) + sum(map(int, digits[-2::-2]))
    return digits + str(-total % 10)


def _phone(rng: random.Random) -> str:
    a, b, c = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
    code = str(rng.randrange(1, 99))
    gap = rng.choice(" .-")
    return rng.choice([
        f"+{code} ({a}) {b}-{c}",
        f"+{code} ({a}) {b}-{c}",
        f"+{code}{gap}{a}{gap}{b}{gap}{c}",
        f"+{code}{a}{b}{c}",
        f"({a}) {b}-{c}",
        f"{a}{gap}{b}{gap}{c}",
    ])


def _unchecked(rng: random.Random) -> str:
    """As long as a card number, but with a wrong checksum."""
    right = _luhn(_digits(rng, rng.choice([13, 14, 15, 15, 15, 17])))
    return right[:-1] + str((int(right[-1]) + rng.randrange(1, 10)) % 10)


def _grouped(rng: random.Random, digits: str) -> str:
    gap = rng.choice(["", "", " ", "-", "."])
    return gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))


def _card(rng: random.Random) -> str:
    return _grouped(rng, _luhn(rng.choice("3456") + _digits(rng, rng.choice([13, 14, 14, 14]))))


def _word(rng: random.Random) -> str:
    return "".join(rng.choices("aeiounrstlmdk", k=rng.randrange(3, 9)))


def _email(rng: random.Random) -> str:
    name = rng.choice([_word(rng), f"{_word(rng)}.{_word(rng)}", f"{_word(rng)}{rng.randrange(99)}"])
    at = rng.choice([" (at) ", "(at)", " [at] ", "[at]", " at ", " @ ", " {at} "])
    dot = rng.choice([".", " dot "] if at == " at " else [".", " dot ", "[dot]", " (dot) "])
    if at == " at ":
        dot = " dot "
    return f"{name}{at}{_word(rng)}{dot}{rng.choice(['com', 'org', 'net', 'de', 'fr', 'es', 'io'])}"


def _lookalike(rng: random.Random) -> str:
    n = lambda low, high: str(rng.randrange(low, high))
    return rng.choice([
        _grouped(rng, _unchecked(rng)),
        _unchecked(rng),
        _digits(rng, rng.randrange(7, 13)),
        f"{n(1900, 2030)}-{n(10, 13)}-{n(10, 29)} {n(10, 24)}:{n(10, 60)}",
        f"{n(1900, 2030)}-{n(1900, 2030)}",
        f"{n(1, 29)}.{n(1, 13)}.{n(1900, 2030)}",
        f"978-{n(0, 9)}-{n(10, 99)}-{_digits(rng, 6)}-{n(0, 9)}",
        f"{n(1, 999)}.{_digits(rng, 3)}.{_digits(rng, 3)}",
        f"{n(1, 90)}.{_digits(rng, 5)} {n(1, 90)}.{_digits(rng, 5)}",
        f"{n(0, 20)}.{n(0, 20)}.{_digits(rng, 4)}.{n(0, 99)}",
        " ".join(n(1, 9999) for _ in range(5)),
        f"{_word(rng)} at {_word(rng)}. {_word(rng).title()}",
        f"{_word(rng)} at {_word(rng)}.{_word(rng).title()}",
        f"{_word(rng)} @ {n(1, 99)}.{n(10, 99)}",
        f"{n(1, 9999)} at {n(1, 99)}.{n(10, 99)}.{n(10, 99)}",
    ])


def _address(rng: random.Random) -> str:
    return ".".join(str(rng.randrange(256)) for _ in range(4))


def examples(passages: list[str], least: int = 4000, seed: int = 7) -> Iterator[tuple[str, int, int, set[Span]]]:
    """Passages with values written into them, where these begin and end, and the spans that are personal data.

    Values stand between words, often after a word that announces them, and
    sometimes next to another number.
    """
    rng = random.Random(seed)
    writers = [("phone", _phone), ("card", _card), ("email", _email), ("", _lookalike), ("", _lookalike)]
    beside = [("phone", _phone), ("card", _card), ("", _unchecked), ("", _address), ("", _address)]
    passages = passages or [""]
    for number in range(max(least, len(passages))):
        passage = passages[number % len(passages)]
        at = rng.choice([i for i, c in enumerate(passage) if c == " "] or [0])
        values = [rng.choice(writers)]
        if rng.random() < 0.3:
            values.insert(rng.randrange(2), rng.choice(beside))
        text, true = passage[:at], set()
        if rng.random() < 0.4:
            text += " " + rng.choice(INTRODUCTIONS[values[0][0]])
        first = len(text)
        for kind, write in values:
            value = write(rng)
            if kind:
                true.add((len(text) + 1, len(text) + 1 + len(value), kind))
            text += " " + value
        yield f"{text} {passage[at:].lstrip(' ')}", first, len(text), true
