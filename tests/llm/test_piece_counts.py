import os

from hypothesis import given
from hypothesis import strategies as st

from matchline.llm.piece_counts import PieceCounter, load_pieces, piece_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = load_pieces(MODEL)


def greedy(word, pieces, longest):
    count, at, word = 0, 0, "▁" + word
    while at < len(word):
        size = next((n for n in range(min(longest, len(word) - at), 0, -1) if word[at : at + n] in pieces), 0)
        count += 1 if size else len(word[at].encode())
        at += size or 1
    return count


@given(st.sets(st.text(alphabet="▁abc", min_size=1, max_size=5)), st.text(alphabet="abcdé", max_size=12))
def test_small_vocabularies(pieces, word):
    assert PieceCounter(sorted(pieces)).count(word) == greedy(word, pieces, 5)


def test_documents(make_docs, odd_pairs, spark, sf):
    vocabulary, longest = set(PIECES), max(map(len, PIECES))
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").limit(60).collect()]
    for pairs in (odd_pairs, stored):
        words = [(i, (t or "").encode().split()) for i, t in pairs]
        want = sorted(((i, len(w), sum(greedy(x.decode(), vocabulary, longest) for x in w)) for i, w in words), key=str)
        assert sorted(map(tuple, piece_counts(make_docs(pairs), MODEL).collect()), key=str) == want


def test_empty_table(make_docs):
    assert piece_counts(make_docs([]), MODEL).count() == 0
