"""Repeated passages, ranked search and periodic runs against plain implementations, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from marquee.llm import periodic_runs, ranked_search, repeated_passages
from marquee.llm.jobs import periodic_run_digests
from marquee.llm.periodic_runs import collapse_runs
from marquee.llm.ranked_search import ranked_search as search
from marquee.llm.repeated_passages import remove_repeated_passages

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, chunk string, row int, range int, `hashes` int, term int, n_words string, best string"


def table(spark, rows, parts=5):
    return spark.createDataFrame([(i, text, "x", 1, 2, 3, 4, "y", "z") for i, text in rows], SCHEMA).repartition(parts)


def word_list(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


@pytest.fixture(scope="module")
def shared_passages():
    """Texts that share passages of all lengths, at all offsets; some empty, null, long, repeated or periodic."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(60)}" for _ in range(4000)]
    rows = []
    for i in range(250):
        words = []
        for _ in range(draw.randrange(6)):
            at = draw.randrange(3900)
            words += base[at : at + draw.randrange(5, 60)] + [f"u{draw.randrange(10**6)}" for _ in range(draw.randrange(20))]
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(words) if words else draw.choice([None, "", " \n"])))
    return rows + [(250, "a b " * 300), (251, rows[7][1]), (252, " ".join(base)), (253, "ünï " * 25), (None, " ".join(base[:50]) + " end")]


@pytest.mark.parametrize("chunk_bytes", [3000, 4 << 20])
def test_passages_that_occur_earlier_go(spark, shared_passages, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk_bytes)
    seen, expected = set(), {}
    for i, text in sorted(shared_passages, key=lambda r: (r[0] is None, r[0])):
        words = word_list(text)
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(window)
        expected[i] = len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c)
    found = remove_repeated_passages(table(spark, shared_passages)).collect()
    assert len(found) == len(shared_passages)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert 0 < sum(n for _, n, _ in expected.values()) < sum(n for n, _, _ in expected.values())


def test_rows_of_one_id_keep_a_passage_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    found = remove_repeated_passages(table(spark, [(1, text)] * 3 + [(2, text)])).collect()
    assert sorted(r.n_removed for r in found) == [0, 30, 30, 30]
    assert [r.n_removed for r in found if r.doc_id == 2] == [30]


def test_repeated_passages_stay_in_place_between_steps(spark, shared_passages):
    plan = remove_repeated_passages(table(spark, shared_passages))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 3
    assert plan.count("Exchange hashpartitioning(chunk") == 2  # those of the hits and the later windows


def scores(documents, query, k=20):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(terms(text))) for i, text in documents]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held, ranked = Counter(t for _, c in counted for t in c), []
    for i, count in counted:
        if not count:
            continue
        length = 75 + 25 * sum(count.values()) * n // total
        weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
        score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 12 * length)) for t in terms(query))
        if score > 0:
            ranked.append((-score, math.inf if i is None else i))
    return [(rank + 1, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:k])]


@pytest.mark.parametrize("query_chars", [60, 2_000_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_chars):
    monkeypatch.setattr(ranked_search, "MAX_QUERY_CHARS", query_chars)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 16)
    draw = random.Random(8)
    word = lambda: f"T{int(draw.paretovariate(0.7)) % 500}"
    documents = [(i, " ".join(word() for _ in range(draw.randrange(1, 120)))) for i in range(600)]
    documents += [(600, None), (601, ""), (602, "--- ..."), (603, documents[5][1]), (604, documents[5][1].lower()), (None, documents[5][1]), (605, "t1 " * 30_000)]
    queries = [(1, "t1 T2, t77 t77"), (2, None), (3, ""), (4, "nowhere"), (5, documents[5][1]), (6, "t3-t4_t499"), (7, "é t1")]
    items = spark.createDataFrame([(i, t, 1, 2) for i, t in queries], "item_id long, text string, term int, item int")
    found = {}
    for r in search(table(spark, documents), items).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    expected = {i: scores(documents, text) for i, text in queries}
    assert {i: sorted(rows) for i, rows in found.items()} == {i: rows for i, rows in expected.items() if rows}


def plain_runs(words):
    found = {}
    for period in range(len(words) // 3, 0, -1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at - start + period >= max(24, 3 * period):
                found[start, at - start + period] = period
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def periodic_texts():
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "x " * 23), (6, "x " * 24), (7, "x " * 5000), (8, " ".join(f"w{i % 900}" for i in range(4000)))]
    for i in range(9, 300):
        some = draw.choice([1, 2, 3, 50])
        words = [f"v{draw.randrange(some)}" for _ in range(draw.randrange(150))]
        for _ in range(draw.randrange(4)):
            period, at = draw.randrange(1, 20), draw.randrange(len(words) + 1)
            pattern = [f"v{draw.randrange(some)}" for _ in range(period)] * draw.randrange(2, 12)
            words[at:at] = pattern[: len(pattern) - draw.randrange(period)]
        rows.append((i, draw.choice([" ", "\n\n"]).join(words)))
    return rows + [rows[7], (None, rows[7][1])]


def test_runs_equal_a_search_of_every_period(spark, periodic_texts):
    found = collapse_runs(table(spark, periodic_texts)).collect()
    assert len(found) == len(periodic_texts)
    texts = dict(periodic_texts)
    for r in found:
        words = word_list(texts[r.doc_id])
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.n_words == len(words) and r.chunk == "x"


def test_digests_of_runs(spark, periodic_texts):
    texts = dict(periodic_texts)
    for r in periodic_run_digests(table(spark, periodic_texts)).collect():
        runs = plain_runs(word_list(texts[r.doc_id]))
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()


def test_many_equal_lines_take_no_pairs_of_lines():
    node = None
    for i in range(20_000):  # as many lines with the same 40 words, each after another word
        leaf = periodic_runs.Node(100 * i, i)
        node = leaf if node is None else periodic_runs.meet(node, leaf, 40, found := {})
    assert not found and len(node.all) == 20_000


def test_empty_tables(spark):
    nothing = table(spark, []).where("doc_id > 0")
    assert remove_repeated_passages(nothing).collect() == []
    assert collapse_runs(nothing).collect() == []
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(nothing, items).collect() == []
    assert search(table(spark, [(1, "a")]), items.where("item_id > 1")).collect() == []
