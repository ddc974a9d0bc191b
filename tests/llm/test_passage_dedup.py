import random
from collections import Counter

import pytest

from matchline.llm import passage_dedup
from matchline.llm.common import KEYS, RunTables, with_keys
from matchline.llm.passage_dedup import cut_repeated_passages, drop_repeated_passages, passage_report

LENGTH = 100


def brute_force(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((kept, sum(gone), spans))
    return out


def check(docs, pairs, length=LENGTH):
    texts = [(t or "").encode() for _, t in pairs]
    want = sorted(((i, *x) for (i, _), x in zip(pairs, brute_force(texts, length))), key=str)
    got = [(r.row.doc_id, bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) for r in cut_repeated_passages(docs, length).collect()]
    assert sorted(got, key=str) == want


@pytest.fixture(scope="module")
def passages():
    """Made-up texts: unique stretches between quoted passages, periodic text, near copies."""
    rng = random.Random(11)
    unique = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    quoted = [unique(n) for n in (90, 101, 150, 400, 700)]
    texts = ["".join(unique(rng.randrange(300)) + rng.choice(quoted) for _ in range(rng.randrange(5))) for _ in range(60)]
    near = unique(1500)
    texts += [near[:k] + "#" + near[k:] for k in range(0, 1500, 170)]
    return list(enumerate([*texts, "ab" * 300, "x" * 99, "x" * 700, unique(150) * 5, unique(140_000) + quoted[4] + unique(9)]))


def test_matches_brute_force(make_docs, passages, odd_pairs):
    check(make_docs([*passages, *odd_pairs]), [*passages, *odd_pairs])


def test_crowded_anchors(make_docs, passages, monkeypatch):
    monkeypatch.setattr(passage_dedup, "CROWDED", 4)
    check(make_docs(passages), passages)


def test_a_crowded_passage_takes_few_rows_per_quote(spark, make_docs, monkeypatch):
    """Made-up texts that quote one passage: rows are joined per block of windows around its edges, not per window."""
    monkeypatch.setattr(passage_dedup, "CROWDED", 50)
    rng = random.Random(5)
    unique = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    quoted = unique(600)
    pairs = [(i, unique(300) + quoted + unique(300)) for i in range(200)]
    saved, save = Counter(), RunTables.save

    def count(tables, df, name):
        out = save(tables, df, name)
        saved[name] = max(saved[name], out.count())
        return out

    monkeypatch.setattr(RunTables, "save", count)
    check(make_docs(pairs), pairs, 400)
    assert saved["chunks"] >= 400 and max(saved.values()) < 15 * saved["chunks"]


def test_equal_surroundings_are_compared_once(make_docs, monkeypatch):
    """Made-up texts of a line that is repeated many times: their number of compared chunks doesn't grow with the repeats."""
    line = "All rights reserved by the made-up company, 12 Example Road, and its many partners. "
    pairs = [(i, f"{i} start " + line * 40 + f" end {i}") for i in range(30)]
    chunks, save = [], RunTables.save

    def count(tables, df, name):
        out = save(tables, df, name)
        if name == "chunks":
            chunks.append(out.count())
        return out

    monkeypatch.setattr(RunTables, "save", count)
    check(make_docs(pairs), pairs)
    assert 0 < chunks[0] < 200


def left_over(docs, pairs, length):
    """What stays of each text when a byte goes that is in a window which occurs earlier in the order of the row keys."""
    order = {r.doc_id: (r[KEYS[0]], r[KEYS[1]]) for r in with_keys(docs).collect()}
    texts, seen, out = {i: (t or "").encode() for i, t in pairs}, set(), {}
    for i in sorted(texts, key=order.get):
        text, gone = texts[i], set()
        for at in range(len(text) - length + 1):
            window = text[at : at + length]
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        kept = bytes(c for at, c in enumerate(text) if at not in gone)
        if kept or not gone:
            out[i] = kept.decode("utf-8", "ignore")
    return out


@pytest.mark.parametrize("crowded", [8192, 4])
def test_one_occurrence_stays(make_docs, passages, monkeypatch, crowded):
    monkeypatch.setattr(passage_dedup, "CROWDED", crowded)
    docs = make_docs(passages)
    left = drop_repeated_passages(docs, LENGTH)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == left_over(docs, passages, LENGTH)


def test_shared_passages_are_left_once(make_docs):
    """Made-up documents that quote passages of many sizes; those without a quote stay as they are."""
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    quoted = [words(n) for n in (51, 60, 90, 300)]
    pairs = [(i, words(40) + "\n" + (quoted[i % 7] if i % 7 < 4 else words(20)) + "\n" + words(40)) for i in range(140)]
    left = {r.doc_id: r.text for r in drop_repeated_passages(make_docs(pairs), 200).collect()}
    assert all(sum(q in t for t in left.values()) == 1 for q in quoted)
    assert all(left[i] == t for i, t in pairs if i % 7 >= 4)
    assert len(left) == len(pairs)


def test_empty_table(make_docs):
    assert cut_repeated_passages(make_docs([])).count() == 0


def test_table(spark, sf):
    rows = passage_report(spark, sf).collect()
    assert len(rows) == 1000 and sum(r.n_removed for r in rows) > 0
