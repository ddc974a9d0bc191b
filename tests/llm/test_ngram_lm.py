import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchline.llm.common import RunTables
from matchline.llm.ngram_lm import END, START, Scorer, _discounts, _squeeze, _unsqueeze, language_model_report, language_model_scores, train, word_hashes


def tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_probabilities_add_up_to_one(spark, make_docs):
    texts = ["the cat sat on the mat", "the dog sat", "a cat and a dog and the cat", "on the mat the cat sat", ""] * 3 + ["one two", "two one one"]
    tables = RunTables(spark, "test-model")
    model = train(tables, make_docs(list(enumerate(texts))).select("text"))
    scorer = Scorer(model)
    words = np.append(np.unique(np.concatenate([word_hashes(t.encode()) for t in texts])), np.uint64(999))
    assert model.words == len(words) - 1 and model.tokens == sum(len(tokens(t)) for t in texts)
    known = (START, *word_hashes(b"the cat unheard")[:-1])
    for context in [(a, b) for a in known for b in known]:
        logs, _ = scorer.log_probabilities(np.array([(*context, w) for w in words]))
        assert math.isclose((10**logs).sum(), 1, rel_tol=1e-9)
    likely, unlikely = scorer.log_probabilities(np.stack([word_hashes(b"on the cat")[:-1], word_hashes(b"on the two")[:-1]]))[0]
    assert likely > unlikely
    assert scorer.log_probabilities(np.array([[START, START, END]]))[1][0] == len(texts)
    tables.remove()


def test_the_model_takes_few_bytes_per_ngram(spark, make_docs):
    # Random words made up for the test, so that nearly all pairs and triples differ.
    words = np.random.default_rng(7).integers(0, 5000, (1000, 200)).astype(str)
    tables = RunTables(spark, "test-model-size")
    model = train(tables, make_docs([(i, " ".join(row)) for i, row in enumerate(words)]).select("text"))
    size = sum(os.path.getsize(os.path.join(model.folder, name)) for name in os.listdir(model.folder))
    tables.remove()
    assert model.pairs > 195_000 and size < 20 * model.pairs


def test_blocks_of_rows_are_restored():
    rows = np.unique(np.random.default_rng(7).integers(0, 6, (500, 4)).astype(np.uint64), axis=0)
    rows[-1, 0] = np.iinfo(np.uint64).max
    for part in (rows, rows[:1]):
        assert (_unsqueeze(_squeeze(part), *part.shape) == part).all()


def plain_score(texts, text, order):
    """The log10 probability of ``text`` from dictionaries of all n-grams."""

    def grams(t):
        padded = ["<s>"] * (order - 1) + tokens(t)
        return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]

    levels = {order: Counter(g for t in texts for g in grams(t))}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter()
        for gram, count in levels[n + 1].items():
            levels[n][gram[1:]] += count if gram[1] == "<s>" else 1
    discounts = {n: _discounts(np.array([sum(c == i for c in found.values()) for i in (1, 2, 3, 4)])) for n, found in levels.items()}

    def probability(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        n = len(gram)
        after = [c for g, c in levels[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        count, rest = levels[n][gram], sum(discounts[n][min(c, 3)] for c in after)
        return (count - discounts[n][min(count, 3)] + rest * probability(gram[1:])) / sum(after)

    return sum(math.log10(probability(g)) for g in grams(text))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_plain_counts(make_docs, order):
    texts = ["red cars stop here", "blue cars go on", "red cars stop", "blue cars go", "cars", "", "red red red red cars go", "go on go on go"] * 2
    texts += ["blue cars stop", "red cars go on", "unheard cars go"]
    rows = language_model_scores(make_docs(list(enumerate(texts))), F.col("doc_id") >= 16, order=order).collect()
    for row in rows:
        assert math.isclose(row.score, plain_score(texts[:16], texts[row.doc_id], order), rel_tol=1e-9)


def test_the_word_before_the_last_one_counts(make_docs):
    texts = ["red cars stop", "blue cars go"] * 10 + ["red cars stop", "red cars go"]
    scores = {r.doc_id: r.score for r in language_model_scores(make_docs(list(enumerate(texts))), F.col("doc_id") >= 20).collect()}
    assert scores[20] > scores[21] + 0.5


def test_counts_and_base_score(make_docs, odd_pairs):
    pairs = odd_pairs + [(20 + i, f"Some words {i % 3} and the End") for i in range(30)]
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    counts = Counter(t for i, text in pairs if i is None or i % 5 for t in tokens(text))
    n, v = counts.total(), len(counts)
    want = []
    for i, text in pairs:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        want.append((i, i is not None and i % 5 == 0, len(own), sum(t in counts for t in own), n, round(base, 6)))
    rows = language_model_scores(make_docs(pairs), held_out).collect()
    got = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)


def test_held_out_text_is_likelier_than_without_context(spark, sf):
    rows = language_model_report(spark, sf).filter("held_out").collect()
    assert {r.doc_id for r in rows} == {i for i in range(1000) if crc32(str(i).encode()) % 10 == 0}
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("pairs", [[], [(1, None)]])
def test_nothing_to_learn_from(make_docs, pairs):
    rows = language_model_scores(make_docs(pairs), F.lit(True)).collect()
    assert [(r.n_tokens, r.train_tokens) for r in rows] == [(1, 0)] * len(pairs)
