"""Language identification on languages made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tracelens.llm import language_id

SYLLABLES = {"aa": "ka lo mi tu ne rast ".split(), "bb": "sch ein ung ver keit öl".split(), "cc": "ция при ство мы не он".split()}


def _prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(1)
    known = [(_prose(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "aa"), ("", "bb"), ("!! 12", "cc"), ("lost", None)]
    langs = [rng.choice([*SYLLABLES]) for _ in range(90)]
    texts = [_prose(rng, lang, rng.randrange(20, 200)).upper() + " | 99" for lang in langs] + [None, "", "12 !?", _prose(rng, "cc", 60_000)]
    # Half of one language, half of another: the margin is narrow.
    texts.append(" ".join(_prose(rng, lang, 40) for _ in range(60) for lang in ("aa", "bb")))
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string").withColumn("language", F.lit("own"))
    labelled = spark.createDataFrame(known, "text string, lang string")
    rows = {r.doc_id: r for r in language_id.identify_languages(docs, labelled, least_margin=0.05).collect()}
    assert len(rows) == len(texts) + 1 and all(0 <= r.score <= 1 for r in rows.values())
    right = sum(rows[i].language == lang and rows[i].accepted for i, lang in enumerate(langs))
    assert right >= 0.97 * len(langs) and rows[None].language == langs[0]
    assert [(rows[i].language, rows[i].score, rows[i].accepted) for i in (90, 91, 92)] == [("und", 0.0, False)] * 3
    assert rows[93].language == "cc" and rows[93].accepted and not rows[94].accepted
    assert {r.language for r in language_id.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), labelled).count() == 0


def test_excerpts_are_bounded_for_each_language(spark):
    rng = random.Random(2)
    labelled = spark.createDataFrame([(_prose(rng, "aa", 30), "aa") for _ in range(500)] + [("ein", "bb")], "text string, lang string")
    found = language_id.learn_excerpts(labelled, excerpts=40, chars=50).collect()
    assert sum(r.lang == "aa" for r in found) == 40 and [r.excerpt for r in found if r.lang == "bb"] == ["ein"]
    assert all(len(r.excerpt) <= 50 for r in found)
