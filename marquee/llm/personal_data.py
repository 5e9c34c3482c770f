"""Personal data in whole texts: exact patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers in
their usual form. The random field reads every line as a sequence of tokens, described by word shapes
(``+1`` and ``+44`` are both ``+0``), and adds numbers and addresses in other forms: phone numbers
without a country code, a card right behind a phone number, addresses with ``(at)``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.map_text import with_columns_from_text
from marquee.llm.tagger import ChainModel, decode, train_chain
from marquee.llm.text_arrays import WHITE_SPACE, Block, words

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
#: Tags of the random field: none, then the first and the further tokens of each kind.
N_TAGS = 1 + 2 * len(KINDS)

# Runs are entered only at their start and matched without giving anything back, which finds the same
# as a plain search, in linear time.
_LOCAL = r"[A-Za-z0-9._%+-]"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL, _EMAIL_NEXT = re.compile(rf"(?<!{_LOCAL}){_LOCAL}++{_DOMAIN}"), re.compile(rf"{_LOCAL}++{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the leftmost matches of each kind that pass its check."""
    found, at = [], 0
    while "@" in text:
        match = _EMAIL_NEXT.match(text, at) or _EMAIL.search(text, at)
        if not match:
            break
        found.append((*match.span(), 0))
        at = match.end()
    found += [(*m.span(), 1) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(*m.span(), 2) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


#: What a token that the random field marks must look like, once punctuation around it is gone.
_PLAUSIBLE = (
    lambda t: re.fullmatch(rf"{_LOCAL}+ ?(@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(( ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]+)+", t) is not None,
    lambda t: re.fullmatch(r"[0-9]+(\.[0-9]+){3}", t) is not None and _is_ip(t),
    lambda t: re.fullmatch(r"[0-9]([ .-]?[0-9])+", t) is not None and _is_card(t),
    lambda t: re.fullmatch(r"(\+|00)?[ ().0-9/-]+", t) is not None and 10 <= len(_digits(t)) <= 15,
)


def _shape_table() -> np.ndarray:
    """Lower case, upper case and digits as one letter each; other ASCII stays, the rest is lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = table[128:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


_SHAPE = _shape_table()


class Tokens(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    shape: np.ndarray  # hash of the shape, repeats of a class taken once
    digits: np.ndarray  # number of digits, 20 at most
    line: np.ndarray  # first token of each line


def tokens(block: Block) -> Tokens:
    found = words(block, WHITE_SPACE)
    shapes = _SHAPE[block.data]
    keep = np.ones(len(shapes), bool)
    keep[1:] = shapes[1:] != shapes[:-1]
    keep[block.offsets[:-1][block.offsets[:-1] < len(keep)]] = True
    places = np.concatenate(([0], np.cumsum(keep)))
    shape = words(Block(0, 0, shapes[keep], places[block.offsets]), WHITE_SPACE, fold_case=False).hash
    digits = np.concatenate(([0], np.cumsum(shapes == ord("0"))))
    lines = np.concatenate(([0], np.cumsum(block.data == ord("\n"))))[found.start]
    first = np.ones(len(found.row), bool)
    first[1:] = (found.row[1:] != found.row[:-1]) | (lines[1:] != lines[:-1])
    return Tokens(found.start, found.end, found.row, shape, np.minimum(digits[found.end] - digits[found.start], 20), np.flatnonzero(first))


class PersonalDataModel(NamedTuple):
    shapes: np.ndarray
    chain: ChainModel

    def features(self, t: Tokens) -> list[np.ndarray]:
        """The token's shape and number of digits, and the shapes before and behind it in its line;
        0 stands for a shape that training didn't have, 1 for the end of a line."""
        place = np.minimum(np.searchsorted(self.shapes, t.shape), len(self.shapes) - 1)
        own = np.where(self.shapes[place] == t.shape, place + 2, 0)
        before, behind = np.roll(own, 1), np.roll(own, -1)
        before[t.line] = 1
        behind[np.append(t.line[1:], len(own)) - 1] = 1
        return [own, t.digits, before, behind]

    def tags(self, t: Tokens) -> np.ndarray:
        if not len(t.start):
            return np.zeros(0, np.int8)
        emissions = self.chain.emissions(self.features(t)).astype(np.float32)
        return decode(emissions, t.line, np.diff(t.line, append=len(t.start)), self.chain.transitions.astype(np.float32))


def train_personal_data_model(examples: list[tuple[str, list[tuple[str, str]]]]) -> PersonalDataModel:
    """Fit the random field on labelled lines: a text and the (kind, value) pairs in it, in order."""
    data = [text.encode() for text, _ in examples]
    offsets = np.concatenate(([0], np.cumsum([len(d) for d in data])))
    t = tokens(Block(0, len(data), np.frombuffer(b"".join(data), np.uint8), offsets))
    tags = np.zeros(len(t.start), np.int64)
    for row, (text, values) in enumerate(examples):
        at = 0
        for kind, value in values:
            at = text.index(value, at)
            start, at = offsets[row] + len(text[:at].encode()), at + len(value)
            inside = np.flatnonzero((t.end > start) & (t.start < offsets[row] + len(text[:at].encode())))
            tags[inside] = 2 + 2 * KINDS.index(kind)
            tags[inside[0]] -= 1
    shapes, times = np.unique(t.shape, return_counts=True)
    empty = PersonalDataModel(shapes[times > 1], ChainModel([], np.zeros((N_TAGS, N_TAGS))))
    n = len(empty.shapes) + 2
    chain = train_chain(empty.features(t), [n, 21, n, n], tags, t.line, np.diff(t.line, append=len(tags)), N_TAGS)
    return empty._replace(chain=chain)


def find_spans(block: Block, model: PersonalDataModel) -> list[list[tuple[int, int, int, bool]]]:
    """For each row (start, end, kind, base) in code points, by start and kind. What the random field
    marks is added where it doesn't touch a match of the patterns and has the form of its kind."""
    t, rows = tokens(block), len(block.offsets) - 1
    tags = model.tags(t)
    data, marked = block.data, {}
    for i in np.flatnonzero(tags % 2 == 1).tolist():
        j = i + 1
        while j < len(tags) and tags[j] == tags[i] + 1 and t.row[j] == t.row[i]:
            j += 1
        marked.setdefault(int(t.row[i]), []).append((int(t.start[i]), int(t.end[j - 1]), (int(tags[i]) - 1) // 2))
    numbers = np.concatenate(([0], np.cumsum((data == ord("@")) | (_SHAPE[data] == ord("0")))))[block.offsets]
    found: list[list[tuple[int, int, int, bool]]] = [[] for _ in range(rows)]
    for row in sorted({*np.flatnonzero(np.diff(numbers)).tolist(), *marked}):
        low = int(block.offsets[row])
        raw = data[low : block.offsets[row + 1]].tobytes()
        text = raw.decode("utf-8", "replace")
        spans = [(*s, True) for s in pattern_spans(text)]
        begins, ends = [s[0] for s in spans], [-1, *accumulate((s[1] for s in spans), max)]
        letters = np.cumsum((data[low : block.offsets[row + 1]] & 0xC0) != 0x80) if row in marked else None
        for start, end, kind in marked.get(row, []):
            a, value = int(letters[start - low]) - 1, raw[start - low : end - low].decode("utf-8", "replace")
            left = value.lstrip(".,;:!?\"'<>")
            a, value = a + len(value) - len(left), left.rstrip(".,;:!?\"'<>")
            b = a + len(value)
            if value and _PLAUSIBLE[kind](value) and ends[bisect_left(begins, b)] <= a:
                spans.append((a, b, kind, False))
        found[row] = sorted(spans, key=lambda s: (s[0], s[2], s[1]))
    return found


def redacted(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """A text with each span, or group of overlapping ones, replaced by the kind of the first."""
    out, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``documents`` with ``spans``, the personal data in ``text`` (kind, start, end in code points,
    and whether a pattern found it), and ``redacted``, the text without it. A null text has no spans and
    stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def find(block):
            found = find_spans(block, shared.value)
            data, flat = block.data, [s for spans in found for s in spans]
            columns = [pa.array([KINDS[s[2]] for s in flat], pa.string()), pa.array([s[0] for s in flat], pa.int32()), pa.array([s[1] for s in flat], pa.int32()), pa.array([s[3] for s in flat], pa.bool_())]
            structs = pa.StructArray.from_arrays(columns, ["kind", "start", "end", "base"])
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
            texts = [redacted(data[a:b].tobytes().decode("utf-8", "replace"), s) if s else None for s, a, b in zip(found, block.offsets[:-1], block.offsets[1:])]
            return [pa.ListArray.from_arrays(offsets, structs), pa.array(texts, pa.string())]

        return find

    found = with_columns_from_text(documents, prepare, f"spans {SPANS}, redacted string")
    return found.withColumn("redacted", F.coalesce("redacted", "text"))
