"""Language scores do not depend on a text's neighbours, and odd tables get defined results."""

from __future__ import annotations

import tracemalloc

import numpy as np

from ledgerlake.llm import language

# Made-up sentences in two languages.
SAMPLES = [("en", f"the house of the {w} is old and they went there") for w in ("king", "mother", "baker", "sailor", "judge")]
SAMPLES += [("de", f"das haus von {w} ist alt und sie gingen dorthin") for w in ("könig", "mutter", "bäcker", "richter", "anna")]


def test_texts_score_the_same_alone_and_together():
    model, table = language.train(SAMPLES), language.letter_table()
    texts = ["the", "das", "", None, "haus", "old", "x", "they gingen"]
    together, sizes = language.entropies(model, texts, table)
    for i, text in enumerate(texts):
        alone, size = language.entropies(model, [text], table)
        np.testing.assert_allclose(together[i], alone[0], rtol=1e-9)
        assert sizes[i] == size[0]


def test_signs_are_no_letters_and_clashing_columns_stay(spark):
    rows = [(1, "the old house"), (2, "½ ² ① 12"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, language_found string, `a.b` string")
    got = {r.doc_id: r for r in language.identify(docs, language.train(SAMPLES)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "und", "und", "und"]
    assert all(r["language_found"] == "x" and r["a.b"] == "y" for r in got.values())


def test_without_labelled_texts_every_text_is_rejected(spark):
    docs = spark.createDataFrame([(1, "the old house", None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        got = language.identify(rows, language.train(language.sample_texts(rows))).collect()
        assert all((r.lang_pred, r.score, r.rejected) == ("und", 0.0, True) for r in got)


def test_short_texts_are_scored_in_bounded_memory():
    model, table = language.train(SAMPLES), language.letter_table()
    texts = ["the old house and they went there " * 60] * 500
    tracemalloc.start()
    language.entropies(model, texts, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
