import hashlib
import random
from collections import defaultdict

from matchline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def expected(pairs):
    groups = defaultdict(list)
    for i, t in pairs:
        groups[t or ""].append(i)
    out = []
    for i, t in pairs:
        ids = [x for x in groups[t or ""] if x is not None]
        keep = max(ids) if ids else None
        out.append((i, keep, len(groups[t or ""]), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


def test_odd_rows_match_brute_force(make_docs, odd_pairs):
    assert rows(exact_duplicates(make_docs(odd_pairs), block_bytes=64)) == expected(odd_pairs)


def test_long_sequences_and_clashing_block_keys(make_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(300)]
    pairs = [(i, rng.choice(texts)) for i in range(600)]
    for key_bits in (64, 3):
        assert rows(exact_duplicates(make_docs(pairs), block_bytes=4, key_bits=key_bits)) == expected(pairs)


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0
    assert drop_exact_duplicates(make_docs([])).count() == 0


def test_one_row_of_each_text_stays(make_docs, odd_pairs):
    docs = make_docs(odd_pairs)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in odd_pairs})
