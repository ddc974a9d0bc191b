import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchline.llm import packing
from matchline.llm.common import documents
from matchline.llm.packing import WordEncoder, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = WordEncoder(PATH)


def check(pairs, rows, capacity):
    """Pieces rebuild every document, and lie in the sequences without gaps or overlaps."""
    documents_, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4")
        assert len(ids) == r.length > 0 and zlib.crc32(bytes(r.ids)) == r.ids_crc32
        documents_[r.doc_id].append((r.start, r.doc_tokens, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(documents_) == len(pairs)
    for doc_id, text in pairs:
        want = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(documents_[doc_id])
        assert sum((ids for _, _, ids in pieces), []) == want
        assert [s for s, _, _ in pieces] == np.cumsum([0] + [len(ids) for _, _, ids in pieces])[:-1].tolist()
        assert {n for _, n, _ in pieces} == {len(want)}
    sizes = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        sizes.append(at)
    assert all(s <= capacity for s in sizes) and sum(s < capacity for s in sizes) <= 1


def test_odd_rows(make_docs, odd_pairs):
    pairs = [(i, t) for i, (_, t) in enumerate(odd_pairs)]
    check(pairs, pack(make_docs(pairs), PATH, capacity=64).collect(), 64)


def test_several_merge_rounds(make_docs, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_TASKS", 2)
    pairs = [(i, f"word {i} " * (i % 23)) for i in range(200)]
    check(pairs, pack(make_docs(pairs, parts=7), PATH, capacity=50).collect(), 50)


def test_table(spark, sf):
    docs = documents(spark, sf)
    check(docs.select("doc_id", "text").collect(), pack(docs, PATH).collect(), 4096)


def test_empty_table_and_repeated_ids(make_docs, odd_pairs):
    assert pack(make_docs([]), PATH).count() == 0
    rows = pack(make_docs(odd_pairs), PATH, keep_ids=False)
    assert "ids" not in rows.columns
    assert rows.filter("start + length = doc_tokens").count() == len(odd_pairs)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" ., A1\t\n\x0b\x1c\x85\xa0  '´̸́ΣσSsİß<|endoftext|>"), st.characters(codec="utf-8")), max_size=40))
@pytest.mark.parametrize("joined", ["", "<|endoftext|>", "<|ENDOFTEXT|>", "it's."])
def test_word_by_word_encoding_equals_the_tokenizer(joined, text):
    text = text + joined + text
    want = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODER([text.encode()])[0], "<u4").tolist() == want
