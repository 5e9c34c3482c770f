"""Help for missed lookups against a comparison of every term with every name."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from marquee.operators.suggestions import missed_lookup_help
from marquee.sources.readers import Tables
from tests.conftest import data_root


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in unicodedata.normalize("NFC", text).strip(" "))


def expected(requests, platforms, listings, most):
    codes, names, asked = {p.platform_id: p.code for p in platforms}, {}, {}
    for r in listings:
        for kind, found in (("title", [r.title]), ("director", r.director or [])):
            names.setdefault((r.platform, kind), set()).update(x for x in found if x is not None)
    for r in {r.request_id: r for r in requests if r.kind in ("title", "director") and r.platform_id in codes}.values():
        asked[r.platform_id, r.kind, r.term] = asked.get((r.platform_id, r.kind, r.term), 0) + 1
    plains = {key: [(plain(x), x) for x in held] for key, held in names.items()}
    for (number, kind, term), n in asked.items():
        own = codes[number]
        if term in names.get((own, kind), ()):
            continue
        near = [(distance(plain(term), p), x) for p, x in plains.get((own, kind), ()) if abs(len(p) - len(plain(term))) <= most]
        best = min(((d, x) for d, x in near if d <= most), default=(None, None))
        elsewhere = sorted(c for c in codes.values() if c != own and term in names.get((c, kind), ()))
        yield number, kind, term, n, elsewhere, best[1], best[0]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_made_up_lookups(spark, most):
    titles = ["Harbor", "harbor", " Harbour ", "Café Noir", "Cafés Noir", "夜", "夜光", "", "a", "The " + "long " * 40 + "one", "Ülm", "Zebra", "Zebras"]
    terms = ["HARBOR", "Harbr", "Habor ", "Café Noir", "Cafe Noir", "夜光虫", "光", "", "b", "ba", "The " + "long " * 40 + "ones", "ülm", "zebrax", "Nothing like it", "Ana", "ana roy"]
    listings = [(p, t, ["Ana Roy", None, "Bo Lin"] if i % 2 else None) for i, t in enumerate(titles + [None]) for p in (("one", "two") if i % 3 else ("two",))]
    asked = [(10 * i + p, p, kind, term) for i, term in enumerate(terms) for p in (1, 2, 3, 9) for kind in ("title", "director", "year")]
    tables = (
        spark.createDataFrame(asked + asked[:9] + [(5000, 1, "title", "HARBOR")], "request_id long, platform_id int, kind string, term string").withColumn("request_id", F.xxhash64("request_id", "kind")),
        spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "platform_id int, code string"),
        spark.createDataFrame(listings, "platform string, title string, director array<string>"),
    )
    found = missed_lookup_help(*tables, max_distance=most).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(*(t.collect() for t in tables), most), key=repr)


def test_odd_tables(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    found = missed_lookup_help(t.search_requests, t.platforms, t.listings).collect()
    want = expected(t.search_requests.collect(), t.platforms.collect(), t.listings.collect(), 1)
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert any(r.suggestion for r in found) and any(r.elsewhere for r in found)


def test_rows_without_platform_name_or_term(spark):
    requests = spark.createDataFrame([(1, 1, "title", "Zebr"), (2, 1, "title", None), (2, 1, "title", None), (3, None, "title", "Zebr")], "request_id long, platform_id int, kind string, term string")
    platforms = spark.createDataFrame([(1, "one"), (2, None)], "platform_id int, code string")
    listings = spark.createDataFrame([(None, "Zebr", None), ("two", "Zebr", [None]), ("one", None, []), ("one", "Zebra", None)], "platform string, title string, director array<string>")
    found = {tuple(r) for r in missed_lookup_help(requests, platforms, listings).select("term", "n_requests", "suggestion", "distance", F.size("elsewhere")).collect()}
    assert found == {("Zebr", 1, "Zebra", 1, 0), (None, 1, None, None, 0)}


def test_texts_are_compared_once_for_all_platforms(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = missed_lookup_help(t.search_requests, t.platforms, t.listings)._jdf.queryExecution().optimizedPlan().toString()
    by_key = [line for line in plan.splitlines() if "Join Inner" in line and "key#" in line]
    assert len(by_key) == 1 and "platform#" not in by_key[0]
