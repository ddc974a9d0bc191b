import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchline.llm.common import documents
from matchline.llm.quality import features, fit_quality, judge, rule_counts
from matchline.sources.tables import read_table


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        repeated += bool(re.search("[^\x20\x09-\x0d]", line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


@given(st.text(alphabet="ab \n\t\x0b\x1c\xa0é#|", max_size=60))
def test_counts_match_plain_definitions(text):
    assert rule_counts(text.encode(), text.encode().split()) == plain_counts(text)


def test_characters_of_any_length_count_alike():
    """The same pattern gives as many features in letters of one byte and of three."""
    found = [features(text.encode(), []) for text in ("abcabdacb", "日本語日本文日語本")]
    assert len(found[0][0]) == len(found[1][0]) and sorted(found[0][1]) == sorted(found[1][1])


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    apart = F.col("doc_id") % 4 == 1
    model = fit_quality(docs, labels.filter(~apart))
    rows = judge(docs, model).join(labels.filter(apart), "doc_id").select("quality", "quality_score", "kept", "base_failed").collect()
    assert len(rows) > 500
    right = [(r.quality_score >= 0.5) == bool(r.quality) for r in rows]
    assert sum(right) / len(right) > 0.95
    bad = [r for r in rows if not r.quality]
    assert sum(not r.kept for r in bad) / len(bad) > 0.9
    bands = [[r.quality for r in rows if lo <= r.quality_score < lo + 0.5] for lo in (0, 0.5)]
    assert sum(bands[0]) / len(bands[0]) < 0.3


def test_odd_rows_without_labels(make_docs, odd_pairs, spark):
    docs = make_docs(odd_pairs)
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None
    rows = judge(docs, model).collect()
    assert len(rows) == len(odd_pairs) and not any(r.kept for r in rows)
    assert judge(make_docs([]), None).count() == 0


def test_odd_rows_with_labels(make_docs, odd_pairs, spark):
    docs = make_docs(odd_pairs)
    labels = spark.createDataFrame([(i, i % 2) for i in range(11)] + [(None, 1), (4, None)], "doc_id long, quality int")
    rows = judge(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == len(odd_pairs) and all(0 <= r.quality_score <= 1 for r in rows)
