import random

import pytest
from pyspark.sql import functions as F

from matchline.llm.spot_signatures import COMMON_WORDS, fingerprint, likeness, signatures


def chains(text, length=2):
    """The chains that follow common words, found by looking at each word in turn."""
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    out = set()
    for at in range(-1, len(words)):
        spot = at < 0 or words[at] in COMMON_WORDS
        if spot and at + 1 < len(words) and words[at + 1] not in COMMON_WORDS:
            out.add(tuple([w for w in words[at + 1 :] if w not in COMMON_WORDS][:length]))
    return out or {text} - {None, ""}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences with common words of several languages, and versions that lack an ending."""
    rng = random.Random(3)
    words = ["the", "of", "und", "la", "y", *(f"word{i}" for i in range(60))]
    whole = [" ".join(rng.choice(words).title() for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    return [*whole, *(t[: len(t) * rng.randrange(1, 9) // 8] + "!" for t in whole), "the of", "The house, and the"]


def test_signatures_are_the_chains(make_docs, odd_pairs, texts):
    pairs = [*odd_pairs, *enumerate(texts, 100)]
    rows = make_docs(pairs).select("doc_id", "text", signatures(F.col("text")).alias("s")).withColumn("f", fingerprint(F.col("s"))).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        if "̸" not in (r.text or ""):  # a combining mark belongs to its word, which isalnum() does not know
            assert len(r.s) == len(chains(r.text)), r.text
        assert len(r.f) == 8 * len(r.s) and r.s == sorted(set(r.s))
    prints = {}
    for r in rows:
        assert prints.setdefault(frozenset(chains(r.text)), r.f) == r.f
    assert len(set(prints.values())) == len(prints)


@pytest.mark.parametrize("least", [0.1, 0.8])
def test_likeness_matches_brute_force(spark, texts, least):
    rng = random.Random(4)
    pairs = [(a, b) for i, a in enumerate(texts) for b in [a, "", texts[(i + 60) % len(texts)], rng.choice(texts)]] + [("", "")]
    table = spark.createDataFrame(pairs, "a string, b string")
    sets = table.select("a", "b", signatures(F.col("a")).alias("x"), signatures(F.col("b")).alias("y"))
    for r in sets.withColumn("near", likeness(F.col("x"), F.col("y"), least)).collect():
        exact = jaccard(chains(r.a), chains(r.b))
        assert r.near == pytest.approx(exact if exact >= least else 0.0)
