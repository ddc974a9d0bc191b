import math
import random
import re

import pytest

from matchline.llm import ranked_search
from matchline.llm.ranked_search import benchmark_matches, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERIES = "item_id bigint, text string, doc_id string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k=10):
    docs = [(i, terms(t)) for i, t in docs]
    counted, total = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    holding = {}
    for _, words in docs:
        for w in set(words):
            holding[w] = holding.get(w, 0) + 1
    out = []
    for item, text in queries:
        scores = []
        for i, words in docs:
            score = 0
            for w in set(terms(text)) & set(words):
                weight = math.floor(1000 * math.log((2 * counted + 2) / (2 * holding[w] + 1)))
                tf = words.count(w)
                score += weight * (10**9 * tf // (1000 * tf + 8 * (10 + 90 * len(words) * counted // total)))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, at + 1, None if none else i, -s) for at, (s, none, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents over a small vocabulary, with copies and ties."""
    rng = random.Random(5)
    words = [f"W{i}" for i in range(90)] + ["é", "日本", "x-y", "İ"]
    texts = [" ".join(rng.choice(words[: rng.choice((8, 94))]) for _ in range(rng.randrange(60))) for _ in range(900)]
    queries = [" ".join(rng.sample(words, 9)) for _ in range(12)]
    return list(enumerate(texts + texts[:40])), [*enumerate([*queries, None, "", "unseen", queries[0]]), (0, queries[1])]


@pytest.mark.parametrize("cells, at_once", [(ranked_search.CELLS, 1000), (1 << 13, 5)])
def test_matches_brute_force(spark, make_docs, odd_pairs, corpus, monkeypatch, cells, at_once):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    pairs, queries = [*corpus[0], *odd_pairs], [*corpus[1], (77, "a word é X x")]
    asked = spark.createDataFrame([(*q, "other") for q in queries], QUERIES)
    assert found(search(make_docs(pairs), asked)) == brute_force(pairs, queries)


def test_empty_tables(spark, make_docs, odd_pairs):
    none, some = spark.createDataFrame([], QUERIES), spark.createDataFrame([(1, "a", "b")], QUERIES)
    assert found(search(make_docs([]), some)) == found(search(make_docs(odd_pairs), none)) == []


def test_table(spark, sf):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf}/{name}.parquet").collect()]
    assert found(benchmark_matches(spark, sf)) == brute_force(read("documents", "doc_id"), read("benchmark", "item_id"))
