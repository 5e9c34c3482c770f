"""Unigram subword lattices: the probability of a word over all its segmentations.

Every way to cut a word into vocabulary pieces is a path through a lattice; its probability is the
product of its pieces'. The forward recursion sums over all paths in log space. Words of about the same
length advance together, so texts written without spaces cost little more for each character than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marquee.llm.text_arrays import mix, powers

#: The mark that a vocabulary puts before the first piece of a word.
WORD_START = "▁"
#: A longer word is taken in sections of this many characters: of its segmentations, those count that
#: have a boundary between all sections.
SECTION = 512
#: Characters handled at once.
BLOCK = 1 << 19
_PRIME = int(powers(2)[1])
_TOP = np.uint64(44)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any substring follows; codes: code point x word."""
    weighted = mix(codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes))[: len(codes), None]
    return np.concatenate((np.zeros((1, codes.shape[1]), np.uint64), np.cumsum(weighted, axis=0)))


class Edges(NamedTuple):
    """The pieces of one length in a block of words: at ``start * words + word``, in this order."""

    length: int
    at: np.ndarray
    place: np.ndarray  # -1: an unknown code point
    score: np.ndarray
    bounds: list[int]  # those of each start


class Lattice:
    """Pieces with log probabilities. A code point that is no piece costs its UTF-8 bytes, each
    with the log probability ``unknown``."""

    def __init__(self, pieces: list[str], scores: np.ndarray, unknown: float):
        hashes = np.array([_hashes(np.array([list(map(ord, p))], np.uint64).T)[-1, 0] for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes, self.scores = hashes[self.order], np.asarray(scores, np.float64)[self.order]
        self.lengths, self.unknown = sorted({1, *map(len, pieces)}), unknown
        # A hash is looked up by its first bits, then by going through the few that share them.
        top = (self.hashes >> _TOP).astype(np.int64)
        shared = np.bincount(top, minlength=1 << 20)
        self.likely, self.most = shared > 0, int(shared.max())
        self.first = (np.cumsum(shared) - shared).astype(np.int32)
        inverse = np.full(SECTION, pow(_PRIME, -1, 1 << 64), np.uint64)
        self.inverse = np.concatenate((np.ones(1, np.uint64), np.cumprod(inverse)))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of pieces, and the pieces' places."""
        top = (hashes >> _TOP).astype(np.int32)
        at = np.flatnonzero(self.likely[top])
        hashes, place = hashes[at], self.first[top[at]]
        for _ in range(self.most - 1):
            place = np.minimum(place + (self.hashes[place] < hashes), len(self.hashes) - 1)
        real = self.hashes[place] == hashes
        return at[real], place[real]

    def _edges(self, codes: np.ndarray) -> list[Edges]:
        """All pieces in a block of words, single characters first."""
        (size, width), prefix, found = codes.shape, _hashes(codes), []
        for length in self.lengths:
            if length > size:
                break
            starts = size + 1 - length
            at, place = self._find(((prefix[length:] - prefix[:-length]) * self.inverse[:starts, None]).ravel())
            score = self.scores[place]
            if length == 1:  # every character has an edge of its own
                c, known, known_score = codes.ravel(), (at, place), score
                score = (1 + (c > 0x7F).astype(np.int64) + (c > 0x7FF) + (c > 0xFFFF)) * self.unknown
                at, place = np.arange(len(c)), np.full(len(c), -1)
                place[known[0]], score[known[0]] = known[1], known_score
            found.append(Edges(length, at, place, score, np.searchsorted(at, np.arange(starts + 1) * width).tolist()))
        return found

    def _blocks(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of about the same length: their places, lengths and code points (code point x word)."""
        marked = [WORD_START + w for w in words]
        sections = [w[i : i + SECTION] for w in marked for i in range(0, len(w), SECTION)]
        owner = np.repeat(np.arange(len(words)), [-(-len(w) // SECTION) for w in marked])
        lengths = np.array([len(s) for s in sections], np.int64)
        step = 1 << np.maximum(np.log2(np.maximum(lengths, 1)).astype(np.int64) - 3, 0)
        sizes = np.minimum(-(-lengths // step) * step, SECTION)
        for size in np.unique(sizes).tolist():
            alike = np.flatnonzero(sizes == size)
            for i in range(0, len(alike), BLOCK // size):
                some = alike[i : i + BLOCK // size]
                text = "".join(sections[j].ljust(size, "\0") for j in some)
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(some), size)
                yield owner[some], lengths[some], np.ascontiguousarray(codes.T)

    @staticmethod
    def _forward(size: int, width: int, edges: list[Edges]) -> np.ndarray:
        """The log probability of each word's beginnings."""
        single, *longer = edges
        forward = np.zeros((size + 1, width))
        for end in range(1, size + 1):
            own = forward[end - 1] + single.score[(end - 1) * width : end * width]
            for length, at, _, score, bounds in longer:
                if length > end:
                    break
                some = slice(bounds[end - length], bounds[end - length + 1])
                if some.start < some.stop:
                    rows = at[some] - (end - length) * width
                    own[rows] = np.logaddexp(own[rows], forward[end - length, rows] + score[some])
            forward[end] = own
        return forward

    @staticmethod
    def _backward(size: int, lengths: np.ndarray, edges: list[Edges]) -> np.ndarray:
        """The log probability of each word's endings."""
        (single, *longer), width = edges, len(lengths)
        backward = np.full((size + 1, width), -np.inf)
        backward[size, lengths == size] = 0
        for start in range(size - 1, -1, -1):
            own = np.where(lengths == start, 0.0, backward[start + 1] + single.score[start * width : (start + 1) * width])
            for length, at, _, score, bounds in longer:
                if start + length > size:
                    break
                some = slice(bounds[start], bounds[start + 1])
                if some.start < some.stop:
                    rows = at[some] - start * width
                    own[rows] = np.logaddexp(own[rows], backward[start + length, rows] + score[some])
            backward[start] = own
        return backward

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """The natural log of each word's probability, summed over its segmentations."""
        out = np.zeros(len(words))
        for owner, lengths, codes in self._blocks(words):
            forward = self._forward(*codes.shape, self._edges(codes))
            out += np.bincount(owner, forward[lengths, np.arange(len(lengths))], len(words))
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times; the last value is
        that of bytes in unknown code points. Pieces are in the order given to the constructor."""
        out = np.zeros(len(self.hashes) + 1)
        for owner, lengths, codes in self._blocks(words):
            (size, width), edges = codes.shape, self._edges(codes)
            forward, backward = self._forward(size, width, edges), self._backward(size, lengths, edges)
            whole, weight = backward[0], counts[owner]
            for length, at, place, score, _ in edges:
                rows = at % width
                share = weight[rows] * np.exp(forward.ravel()[at] + score + backward.ravel()[at + length * width] - whole[rows])
                share = np.where(place < 0, share * score / self.unknown, share)
                out += np.bincount(np.where(place < 0, len(out) - 1, place), share, len(out))
        ordered = out.copy()
        ordered[self.order] = out[:-1]
        return ordered
