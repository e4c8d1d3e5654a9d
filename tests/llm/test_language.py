"""Language codes: the code itself, decoding, and accuracy on documents kept out of the fit."""

import os

import numpy as np

from larder.llm import language


def test_codewords_tell_all_languages_apart():
    for count, least in ((2, 1), (3, 2), (4, 4), (5, 8), (12, 8), (60, 12)):
        code = language.codewords(count)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= least and (np.abs(code.sum(0)) < count).all()
    assert language.codewords(1).shape == (1, 0)


def test_a_wrong_bit_is_corrected(monkeypatch):
    model = language.LanguageCodes(list("abcd"), np.ones((4, 1 << language.BITS)))
    for i, word in enumerate(model.code):
        for bit in range(len(word)):
            heard = np.where(np.arange(len(word)) == bit, -word, word)
            monkeypatch.setattr(model, "margins", lambda text, heard=heard: heard)
            name, best, second = model.decode("any")
            assert name == "abcd"[i] and best > second > 0


def test_margins_do_not_depend_on_blocks(monkeypatch):
    pick = np.random.default_rng(1)
    model = language.LanguageCodes(["x", "y", "z"], pick.integers(0, 9, (3, 1 << language.BITS)))
    texts = ["", "a", "Ünïcödé — words, 12 AND more " * 9]
    whole = [model.margins(t) for t in texts]
    monkeypatch.setattr(language, "BLOCK", 7)
    assert np.allclose(whole, [model.margins(t) for t in texts])


def test_languages_of_documents(spark, data_dir, odd_docs, no_docs):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    found = language.language_verdicts(docs).filter("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert len(found) > 2000 and np.mean([r.lang == r.lang_pred for r in found]) > 0.995
    model = language.fit_languages(docs)
    rows = language.detect_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {None, 5, 6, 7}
    assert {r.lang_pred for r in language.language_verdicts(odd_docs).collect()} == {"en", "und"}  # the only language there
    assert language.language_verdicts(no_docs).count() == 0
    unlabelled = odd_docs.withColumn("lang", language.F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.language_verdicts(unlabelled).collect()} == {"und"}
