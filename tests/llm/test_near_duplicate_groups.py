"""Large groups of near duplicates: compared in blocks, in proportion to their size (all texts are made up)."""

import itertools
import random
import time

import numpy as np
import pytest

from marquee.llm import near_duplicates as nd


def varied(draw, base, most, vocabulary=10**6):
    words = list(base)
    for _ in range(draw.randrange(most + 1)):
        words[draw.randrange(len(words))] = f"x{draw.randrange(vocabulary)}"
    return " ".join(words)


def least_ids(texts, size=5):
    words = {i: t.split() for i, t in texts}
    sets = {i: {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} for i, w in words.items()}
    least = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in least:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


@pytest.mark.parametrize("most_changes", [1, 3])
def test_blocks_lose_no_link(spark, monkeypatch, most_changes):
    """With up to three changes many copies are linked to some others only, across blocks."""
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 20)
    draw = random.Random(most_changes)
    base = [f"w{draw.randrange(400)}" for _ in range(90)]
    texts = [(i, varied(draw, base, most_changes)) for i in range(160)]
    texts += [(200 + i, " ".join(f"v{draw.randrange(400)}" for _ in range(60))) for i in range(10)]
    found = nd.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == least_ids(texts)


def test_signatures_of_long_sets_are_ranked_in_pieces(monkeypatch):
    hashes = np.random.default_rng(1).integers(0, 2**54, 5000).astype(np.uint64)
    offsets = np.array([0, 0, 7, 4000, 4000, 5000])
    whole = nd.signatures(hashes, offsets)
    monkeypatch.setattr(nd, "RANKED", 300)
    assert (nd.signatures(hashes, offsets) == whole).all()


def test_time_follows_the_number_of_near_copies(spark):
    draw = random.Random(2)
    base = [f"w{draw.randrange(400)}" for _ in range(60)]
    took = []
    for n in (500, 3000, 12_000):  # the first compiles the plans
        table = spark.createDataFrame([(i, varied(draw, base, 1)) for i in range(n)], "doc_id long, text string").repartition(8)
        began = time.monotonic()
        assert nd.near_duplicates(table).where("kept").count() < n / 20
        took.append(time.monotonic() - began)
    assert took[2] < 8 * took[1], took  # pairs would take 16 times as long
