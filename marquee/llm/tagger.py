"""A linear-chain conditional random field over numbered features, in numpy batches.

Sequences are token ranges of one feature matrix. All recursions advance every sequence of a batch by
one token at a time, longest sequences first, so that those that have ended drop out. For decoding, long
sequences are cut into pieces that advance together, which changes nothing in the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class ChainModel(NamedTuple):
    weights: list[np.ndarray]  # for each feature: value x tag
    transitions: np.ndarray  # tag x next tag

    def emissions(self, features: list[np.ndarray]) -> np.ndarray:
        return sum(w[f] for w, f in zip(self.weights, features))


def _by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many are still going on at each step."""
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max()) if len(lengths) else 0
    return order, len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")


def _best_between(emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """For each sequence the score of the best path from each first tag to each last one."""
    order, going = _by_step(lengths)
    best = np.full((transitions.shape[0], *transitions.shape[:1], len(starts)), -np.inf)
    own = np.arange(len(transitions))
    best[own, own] = emissions[starts[order]].T
    for step in range(1, len(going)):
        now = best[:, :, : going[step]]
        now[:] = (now[:, :, None] + transitions[:, :, None]).max(axis=1) + emissions[starts[order[: going[step]]] + step].T
    found = np.empty((len(starts), *transitions.shape))
    found[order] = best.transpose(2, 0, 1)
    return found


def decode(emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, piece: int = 512) -> np.ndarray:
    """The best tag of each token, in about ``piece`` steps however long the sequences are.

    Sequences of more than two pieces are cut. The best paths between all first and last tags of the pieces give the
    tags at each cut; with these fixed, the pieces are sequences of their own.
    """
    count = np.where(lengths > 2 * piece, -(-lengths // piece), 1)
    if (count == 1).all():
        return viterbi(emissions, starts, lengths, transitions)
    line = np.repeat(np.arange(len(starts)), count)
    number = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[line] + number * piece
    size = np.where(number + 1 < count[line], piece, starts[line] + lengths[line] - begin)
    long = count[line] > 1
    between = _best_between(emissions, begin[long], size[long], transitions)
    emissions, at = emissions.copy(), 0

    def fix(token: int, tag: int) -> None:
        own = emissions[token, tag]
        emissions[token] = -np.inf
        emissions[token, tag] = own

    for k in np.flatnonzero(count > 1):
        best, steps = between[at].max(axis=0), []
        for own in between[at + 1 : at + count[k]]:
            entry = best[:, None] + transitions
            whole = entry.max(axis=0)[:, None] + own
            steps.append((entry.argmax(axis=0), whole.argmax(axis=0)))
            best = whole.max(axis=0)
        last = int(best.argmax())
        for cut in range(len(steps), 0, -1):
            before, first = steps[cut - 1]
            token, tag = starts[k] + cut * piece, int(first[last])
            last = int(before[tag])
            fix(token, tag)
            fix(token - 1, last)
        at += count[k]
    return viterbi(emissions, begin, size, transitions)


def viterbi(emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best tag of each token."""
    order, going = _by_step(lengths)
    tags = np.zeros(len(emissions), np.int8)
    if not len(going):
        return tags
    first = np.concatenate(([0], np.cumsum(going)))
    place = np.concatenate([starts[order[:n]] + step for step, n in enumerate(going)])  # tokens by step
    best = np.ascontiguousarray(emissions[place].T)
    for step in range(1, len(going)):
        before, now = first[step - 1], slice(first[step], first[step + 1])
        best[:, now] += (best[:, None, before : before + going[step]] + transitions[:, :, None]).max(axis=0)
    found = np.zeros(len(place), np.int8)
    for step in range(len(going) - 1, -1, -1):
        scores = best[:, first[step] : first[step + 1]]
        if step + 1 < len(going):  # those that go on must lead to the tag chosen behind them
            n = going[step + 1]
            scores[:, :n] += transitions[:, found[first[step + 1] : first[step + 2]]]
        found[first[step] : first[step + 1]] = scores.argmax(axis=0)
    tags[place] = found
    return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train_chain(
    features: list[np.ndarray], sizes: list[int], tags: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_tags: int, rounds: int = 100, penalty: float = 2e-3
) -> ChainModel:
    """Maximise the likelihood of ``tags`` with a squared penalty, by adaptive gradient steps."""
    model = ChainModel([np.zeros((n, n_tags)) for n in sizes], np.zeros((n_tags, n_tags)))
    parameters = [*model.weights, model.transitions]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    order, going = _by_step(lengths)
    at = starts[order]
    inner = np.setdiff1d(np.arange(len(tags)), starts)
    for turn in range(1, rounds + 1):
        emissions = model.emissions(features)
        forward, backward = emissions.copy(), np.zeros_like(emissions)
        for step in range(1, len(going)):
            now = at[: going[step]] + step
            forward[now] += _log_sum(forward[now - 1][:, :, None] + model.transitions, 1)
        for step in range(len(going) - 1, 0, -1):
            now = at[: going[step]] + step
            backward[now - 1] = _log_sum(model.transitions + (emissions[now] + backward[now])[:, None, :], 2)
        total = np.repeat(_log_sum(forward[starts + lengths - 1], 1), lengths)
        surplus = np.exp(forward + backward - total[:, None])
        surplus[np.arange(len(tags)), tags] -= 1
        pairs = np.exp(forward[inner - 1][:, :, None] + model.transitions + (emissions[inner] + backward[inner])[:, None, :] - total[inner][:, None, None]).sum(axis=0)
        np.subtract.at(pairs, (tags[inner - 1], tags[inner]), 1)
        gradients = []
        for f, w in zip(features, model.weights):
            g = np.zeros_like(w)
            np.add.at(g, f, surplus)
            gradients.append(g)
        for k, (p, g) in enumerate(zip(parameters, [*gradients, pairs])):
            g = g / len(starts) + penalty * p
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p -= 0.2 * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-6)
    return model
