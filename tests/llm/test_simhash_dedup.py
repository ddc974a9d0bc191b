import random
import re

import xxhash
from pyspark.sql import functions as F

from matchline.llm import simhash_dedup
from matchline.llm.common import RunTables
from matchline.llm.components import connected_components
from matchline.llm.simhash_dedup import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text, n=3):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {x: find(x) for x in nodes}


def test_documents_match_brute_force(make_docs, odd_pairs):
    rng = random.Random(3)
    base = [f"w{rng.randrange(99)}" for _ in range(400)]
    pairs = odd_pairs + [(100 + i, " ".join([*base[: 200 + i % 40], "Ä", *base[201:]])) for i in range(60)]
    marks = [(i, plain_fingerprint(t)) for i, t in pairs]
    component = roots({m for _, m in marks}, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for i, m in marks:
        if i is not None:
            least[component[m]] = min(i, least.get(component[m], i))
    want = sorted(((i, f"{m:016x}", least.get(component[m])) for i, m in marks), key=str)
    got = near_duplicates(make_docs(pairs)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want
    kept = drop_near_duplicates(make_docs(pairs)).collect()
    assert len(kept) == len({component[m] for _, m in marks})


def test_links_with_and_without_crowded_keys(spark, monkeypatch):
    rng = random.Random(8)
    marks = {0, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(15):
            marks.add(x)
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (1 << rng.randrange(64) if rng.random() < 0.3 else 0)
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    frame = spark.createDataFrame(signed, "fingerprint long")
    want = roots({s for s, in signed}, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    for crowded in (1, 4, 1000):
        monkeypatch.setattr(simhash_dedup, "CROWDED", crowded)
        tables = RunTables(spark, "test-links")
        found = connected_components(tables, fingerprint_links(tables, frame, 2))
        got = frame.join(found, F.col("node") == F.col("fingerprint"), "left").select("fingerprint", F.coalesce("root", "fingerprint"))
        assert dict(map(tuple, got.collect())) == want
        tables.remove()


def test_long_text_is_hashed_whole(monkeypatch):
    text = " ".join(f"w{i % 71}" for i in range(2000))
    monkeypatch.setattr(simhash_dedup, "WORDS_AT_ONCE", 64)
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
