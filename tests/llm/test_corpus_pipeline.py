"""The stages of the corpus pipeline on small made-up tables."""

import random
import tempfile

import pytest

import corpus_pipeline

# Names that the stages and their operators use for columns of their own.
CLASHES = [
    "n_words", "row_number", "redacted", "spans", "passages", "items", "n_hit", "contaminated", "known_lang", "lang_pred", "score", "rarity",
    "component_id", "kept", "chunk", "row", "shelf", "first", "bands", "hash", "Text2", "a.b",
]


def test_language_stage_rejects_unknown_languages_only(spark):
    draw = random.Random(5)
    # Invented syllables stand for two languages.
    kinds = {"aa": ("tho", "ing", "wer", "and", "sel"), "bb": ("éau", "que", "oix", "les", "ment")}
    make = lambda lang: " ".join("".join(draw.choices(kinds[lang], k=draw.randrange(1, 4))) for _ in range(40))
    clean = [(i, make(lang), lang) for i, lang in enumerate(("aa", "bb") * 150)]
    letters = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))
    odd = [
        (900, "Широкая электрификация южных губерний даст мощный толчок подъёму сельского хозяйства", None), (901, letters, None), (902, letters, "aa"),
        (903, make("aa"), "bb"), (904, make("bb"), None), (905, None, "aa"), (906, "12 !", "aa"),
    ]
    table = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert found == {i: lang for i, _, lang in clean} | {903: "aa", 904: "bb"}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    draw = random.Random(6)
    # Made-up texts.
    a, b, c, d = (" ".join(f"w{draw.randrange(900)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, b), (None, c), (None, c), (None, d), (4, d), (5, "solo")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()]
    assert sorted(found, key=str) == sorted([(1, a), (1, b), (None, c), (4, d), (5, "solo")], key=str)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents with clashing columns, and a benchmark that one of them holds."""
    draw = random.Random(7)
    words = lambda n: " ".join("".join(draw.choices(("tho", "ing", "wer", "and", "sel"), k=draw.randrange(1, 4))) for _ in range(n))
    texts = [words(60) for _ in range(80)]
    rows = [(i, t, "aa", "src", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "aa", "src", len(texts[3])), (101, words(30) + " write to someone@example.com " + words(5), "aa", "src", 7), (102, None, "aa", "src", 0), (103, "", None, None, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    table = spark.createDataFrame([(*r, *(f"{c} {r[0]}" for c in CLASHES)) for r in rows], f"{schema}, " + ", ".join(f"`{c}` string" for c in CLASHES))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[5]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


KEPT = {"language": set(range(80)) | {100, 101}, "near duplicates": set(range(80)) | {101, 102, 103}, "decontamination": (set(range(80)) | {100, 101, 102, 103}) - {5}, "personal data": set(range(80)) | {100, 101, 102, 103}}


@pytest.mark.parametrize("name", KEPT)
def test_stages_keep_all_other_columns(spark, corpus, name):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    before = {r.doc_id: r.asDict() for r in docs.collect()}
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    assert found.columns == docs.columns
    rows = [r.asDict() for r in found.collect()]
    assert {r["doc_id"] for r in rows} == KEPT[name] and len(rows) == len(KEPT[name])
    for r in rows:
        changed = {"text", "n_chars"} if name == "personal data" and r["doc_id"] == 101 else {"lang"} if name == "language" else set()
        assert {k: v for k, v in r.items() if k not in changed} == {k: v for k, v in before[r["doc_id"]].items() if k not in changed}
    assert name != "personal data" or ["[email]" in r["text"] for r in rows if r["doc_id"] == 101] == [True]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 0")
    assert stage(spark, docs, corpus).count() == 0


def test_a_stopped_run_goes_on_where_it_was(spark, corpus, monkeypatch):
    target, ran = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []

    def counted(name, stage, fail=False):
        def run(*arguments):
            ran.append(name)
            if fail:
                raise InterruptedError(name)
            return stage(*arguments)

        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fail=i == 3) for i, s in enumerate(stages)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus, target)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    packed = corpus_pipeline.run(spark, corpus, target)
    assert ran == [*(name for name, _ in stages[:4]), stages[3][0], stages[4][0]]
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == (set(range(80)) | {101}) - {5}
    assert packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` <> `max(doc_tokens)`").count() == 0
