import hashlib
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from matchline.llm.byte_bpe import PATTERN, UNSURE, _encoding, boundaries, decode, encode, token_report

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def expected(text):
    return _encoding(RANKS, PATTERN).encode_ordinary(text or "")


def test_odd_rows_in_one_piece_and_in_chunks(make_docs, odd_pairs):
    texts = ["it's  they're   we'll " * 30, "\n \n  a" * 90, "x" * 500 + " y" * 200]
    pairs = odd_pairs + [(100 + i, t) for i, t in enumerate(texts)]
    want = sorted(((i, expected(t), (t or "").encode()) for i, t in pairs), key=str)
    for sizes in ({}, {"chunk": 40, "overlap": 20}):
        rows = decode(encode(make_docs(pairs), RANKS, **sizes), RANKS).collect()
        assert sorted(((r.doc_id, list(r.tokens), bytes(r.decoded)) for r in rows), key=str) == want


def test_blank_lines_at_the_edges_of_chunks(make_docs):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["\n\n", "\n", " ", "  ", "\t", "word", "x", "1.", "\r\n", "\xa0", "\x1c"]) for _ in range(400)) for _ in range(60)]
    rows = encode(make_docs(enumerate(texts)), RANKS, chunk=50, overlap=30).collect()
    assert {r.doc_id: list(r.tokens) for r in rows} == {i: expected(t) for i, t in enumerate(texts)}


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1 '\n\trevlst.é\xa0", min_size=30, max_size=80), st.integers(5, 25))
def test_boundaries_away_from_the_end_are_final(text, cut):
    whole = boundaries(text, PATTERN, True)
    assert boundaries(text[:cut], PATTERN, False) == [b for b in whole if b <= cut - UNSURE]


def test_report(spark, sf):
    rows = token_report(spark, sf).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        ids = expected(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(make_docs):
    assert decode(encode(make_docs([]), RANKS), RANKS).count() == 0
