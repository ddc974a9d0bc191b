from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchline.llm import language_id
from matchline.llm.common import documents
from matchline.llm.language_id import classifier, drop_unidentified, identify, language_profiles, language_report, ngram_counts, ranked


def test_held_out_accuracy(spark, sf):
    truth = documents(spark, sf).select("doc_id", "lang")
    rows = language_report(spark, sf).filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_ranks_and_ties():
    counts = np.zeros(language_id.BINS, np.int64)
    counts[[5, 9, 2]] = [3, 7, 3]
    assert ranked(counts).tolist() == [9, 2, 5]
    counts[100:900] = 1
    assert ranked(counts).tolist() == [9, 2, 5, *range(100, 397)]


def test_counts_cover_the_whole_text(monkeypatch):
    text = "Ab c, 12 été ".encode() * 40
    whole = ngram_counts(text)
    monkeypatch.setattr(language_id, "BYTES_AT_ONCE", 7)
    assert (ngram_counts(text) == whole).all()
    letters = Counter(" ".join(text.decode().lower().replace(",", " ").replace("12", " ").split()).encode())
    assert whole.sum() == 3 * sum(letters.values())


def test_odd_rows(make_docs, odd_pairs):
    docs = make_docs([*odd_pairs, (70, "12 34 !?"), (71, "Слово"), (72, "日本語")])
    found = identify(docs, language_profiles(docs, F.lit(True)), ["doc_id"]).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (0, 1, 5, 7, 70, 71, 72)} == {0: "und", 1: "und", 5: "und", 7: "en", 70: "und", 71: "en", 72: "en"}


def test_rejected_documents_go(make_docs, odd_pairs):
    docs = make_docs([*odd_pairs, (80, "12 34"), (81, "words of a text")])
    kept = drop_unidentified(docs, language_profiles(docs, F.lit(True)))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 81 in ids and not ids & {0, 1, 5, 80}


def test_no_labels_and_empty_table(make_docs):
    docs = make_docs([(1, "some text")])
    assert language_profiles(docs, F.lit(False)) == {}
    assert [r.lang_pred for r in identify(docs, {}, ["doc_id"]).collect()] == ["und"]
    assert identify(make_docs([]), {}, ["doc_id"]).count() == 0


def test_ties_go_to_the_first_language():
    same = ranked(ngram_counts(b"abc abd"))
    assert classifier({"b": same, "a": same})(b"abc")[0] == "a"


@pytest.mark.parametrize("text", [None, b"", b"...", b"1 2"])
def test_undetermined(text):
    assert classifier({"a": np.array([1])})(text) == ("und", 0.0)
