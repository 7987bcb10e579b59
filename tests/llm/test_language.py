"""Held-out accuracy of the language network, and defined answers for odd texts."""

import numpy as np
from pyspark.sql import functions as F

from fermata.llm.language import documents_language, learn, with_language

SCHEMA = "doc_id long, text string, lang string, score int, _key string"
# Made-up languages for the test: words from different syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["é", "ção", "lh", "nho"]}


def made_up(n, seed=0):
    rng = np.random.default_rng(seed)
    for i in range(n):
        lang = list(SYLLABLES)[i % 3]
        words = ["".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(rng.integers(2, 90))]
        yield i, " ".join(words), lang


def test_odd_texts_have_defined_answers(frame):
    rows = [(i, text, lang, 0, "clash") for i, text, lang in made_up(240)]
    network = learn(frame(rows + [(900, None, "aa", 0, ""), (901, "katomi", None, 0, "")], SCHEMA), "text", "lang")
    assert network.languages == ["aa", "bb", "cc"]
    fresh = list(made_up(90, seed=1))
    odd = [(100, None), (101, ""), (102, "12 34 !?"), (103, "katoru " * 60_000), (103, "katoru " * 60_000), (None, "scheinung verein")]
    docs = frame([(i, text, lang, 0, "") for i, text, lang in fresh] + [(i, text, None, 0, "") for i, text in odd], SCHEMA)
    got = [tuple(r) for r in with_language(docs, "doc_id", "text", network).collect()]
    by = dict((r[0], r[1]) for r in got)
    assert len(got) == len(fresh) + len(odd)
    assert sum(by[i] == lang for i, _, lang in fresh) >= 88
    assert [by[i] for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r[2] <= 1 and (r[2] == 0) == (r[1] == "und") for r in got)
    assert len({r for r in got if r[0] == 103}) == 1


def test_nothing_to_learn_from(frame):
    network = learn(frame([(1, "text", None, 0, "")], SCHEMA), "text", "lang")
    assert network is None
    docs = frame([(1, "text", "aa", 0, "")], SCHEMA)
    assert [tuple(r) for r in with_language(docs, "doc_id", "text", network).collect()] == [(1, "und", 0.0)]
    assert with_language(docs.limit(0), "doc_id", "text", network).count() == 0


def test_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    got = documents_language(spark, sf001).join(known, "doc_id").filter("held_out and lang_pred <> 'und'").collect()
    right = [r["lang"] == r["lang_pred"] for r in got]
    wrong = [(r["lang"], r["lang_pred"], r["size"], r["score"]) for r in got if r["lang"] != r["lang_pred"]]
    assert len(right) > 100 and np.mean(right) > 0.95, wrong
