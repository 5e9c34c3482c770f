"""A small table of labelled lines for the personal-data tagger. Every value in it is made up: the
numbers and addresses are drawn at random or lie in ranges kept free for examples."""

from __future__ import annotations

import random
import re

from marquee.llm.personal_data import luhn

#: Forms of each kind; 0 stands for any digit, _ for a short name. ``none`` are numbers of other kinds.
FORMS = {
    "email": ("_.00@mail.example.com", "_@example.org", "_._@the-mail.example.com", "_(at)example.com", "_ (at) example.com", "_ [at] example (dot) com", "_00@example.net"),
    "ip": ("00.00.000.00", "000.000.0.0", "00.00.00.00"),
    "card": ("0000000000000000", "0000 0000 0000 0000", "0000-0000-0000-0000", "0000.0000.0000.0000", "000000000000000"),
    "phone": ("+0 (000) 555-0000", "+00 000 5550000", "(000) 555-0000", "000-555-0000", "000.555.0000", "+0 000-555-0000", "00000 555000", "000/5550000"),
    "none": ("00", "000", "0000", "0000-00-00", "00:00", "0.00", "00,000", "0.0.0", "00%", "#0000", "_00", "00000000", "0000000000", "0000000000000000000000", "key=00d00f00e0000a"),
}
WORDS = ("the", "of", "and", "with", "from", "line", "There", "Over", "it.", "then,", "call", "card", "mail", "or", "été", "für", "señor", "|", "at", "A", "end.", "NOTE!!", "this***", "was&&&")


def _value(kind: str, form: str, draw: random.Random) -> str:
    while True:
        value = re.sub("[0_]", lambda m: str(draw.randrange(1, 10)) if m[0] == "0" else draw.choice(("ana", "li", "omar", "kim")), form)
        if kind != "card" or luhn(re.sub("[^0-9]", "", value)):
            return value


def labelled_lines(count: int = 600) -> list[tuple[str, list[tuple[str, str]]]]:
    """Lines of words with up to two values in between, drawn by a fixed rule."""
    draw, lines = random.Random(5), []
    for _ in range(count):
        text, values = [], []
        for _ in range(draw.choice((0, 1, 1, 2, 2))):
            text += draw.choices(WORDS, k=draw.choice((0, 0, 1, 2, 4)))
            kind = draw.choice(tuple(FORMS))
            value = _value(kind, draw.choice(FORMS[kind]), draw)
            text.append(value + draw.choice(("", "", "", ".", ",")))
            values += [(kind, value)] if kind != "none" else []
        lines.append((" ".join([*text, *draw.choices(WORDS, k=draw.choice((0, 1, 3, 6)))]), values))
    return [line for line in lines if line[0]]
