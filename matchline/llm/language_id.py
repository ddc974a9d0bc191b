"""Language identification by ranked n-gram profiles.

A profile is the list of a text's most frequent letter n-grams, most frequent
first.  A document gets the language whose profile is closest in rank order: the
distance sums, over the document's n-grams, how far each is out of place, and
n-grams that the language profile lacks cost the profile's full length.

Language profiles are counted over all labelled documents.  An n-gram is one of
``BINS`` hashed codes of one to three UTF-8 bytes.  Every task adds up its own
documents, and the counts are then summed by language and code, so no task holds
more than its share of even the most common language.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchline.llm.common import arrow_schema, column_values, documents, fold, map_batches, small

BINS, PROFILE = 1 << 15, 300
BYTES_AT_ONCE = 1 << 22
UNDETERMINED = "und"
#: Below this, hardly any n-gram of a text is near its place in any profile.
MIN_SCORE = 0.2
#: Everything in ASCII but letters becomes a space.
LETTERS = bytes(b if b >= 128 or bytes([b]).isalpha() else 32 for b in range(256))


def ngram_counts(text: bytes) -> np.ndarray | None:
    """How often each n-gram code occurs in the lower-cased words; None for a text without letters."""
    letters = text.decode("utf-8", "replace").lower().encode()
    words = b" ".join(letters.translate(LETTERS).split())
    if not words or (words.isascii() is False and not re.search(rb"[a-z]", words) and not any(map(str.isalpha, words.decode()))):
        return None
    counts = np.zeros(BINS, np.int64)
    padded = np.frombuffer(b" " + words + b" ", np.uint8)
    for start in range(0, len(padded) - 2, BYTES_AT_ONCE):
        part = padded[start : start + BYTES_AT_ONCE + 2].astype(np.uint32)
        one, two = part[1:-1], part[:-2] << 8 | part[1:-1]
        for code in (one, two | 1 << 16, (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) + (1 << 24)):
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(17), minlength=BINS)
    return counts


def ranked(counts: np.ndarray) -> np.ndarray:
    """The codes of the most frequent n-grams, most frequent first; ties by code."""
    found = np.flatnonzero(counts)
    if len(found) > PROFILE:
        least = np.partition(counts[found], -PROFILE)[-PROFILE]
        found = found[counts[found] >= least]
    return found[np.argsort(-counts[found], kind="stable")][:PROFILE]


def language_profiles(docs: DataFrame, labelled: Column, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """A profile per language, from the rows where ``labelled`` holds and the language is set.

    Only the ``PROFILE`` codes of each language reach the driver.
    """
    schema = arrow_schema("lang string, code int, count bigint")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small(batches):
            for lang, text in zip(batch.column(0).to_pylist(), column_values(batch.column(1))):
                counts = ngram_counts(text)
                if counts is not None:
                    sums[lang] = sums[lang] + counts if lang in sums else counts
        for lang, counts in sums.items():
            codes = np.flatnonzero(counts)
            columns = [[lang] * len(codes), codes, counts[codes]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    known = docs.filter(labelled & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    per_task = known.select(F.col(lang_col).cast("string"), F.col(text_col)).mapInArrow(count, "lang string, code int, count bigint")
    totals = per_task.groupBy("lang", "code").agg(F.sum("count").alias("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "code"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).filter(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.code)
    return {lang: np.array(codes) for lang, codes in profiles.items()}


def classifier(profiles: dict[str, np.ndarray]) -> Callable[[bytes | None], tuple[str, float]]:
    """A function from a text to its language and a score between 0 and 1.

    The score is the share of the largest possible distance that the best
    language stays below.  Equal distances go to the first language by name.
    """
    langs = sorted(profiles)
    places = np.full((len(langs), BINS), PROFILE, np.int32)
    missing = np.ones((len(langs), BINS), bool)
    for i, lang in enumerate(langs):
        places[i, profiles[lang]] = np.arange(len(profiles[lang]))
        missing[i, profiles[lang]] = False

    def classify(text: bytes | None) -> tuple[str, float]:
        counts = ngram_counts(text) if text is not None and langs else None
        if counts is None:
            return UNDETERMINED, 0.0
        own = ranked(counts)
        apart = np.abs(places[:, own] - np.arange(len(own)))
        distance = np.where(missing[:, own], PROFILE, apart).sum(axis=1)
        best = int(distance.argmin())
        return langs[best], float(1 - distance[best] / (PROFILE * len(own)))

    return classify


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str], text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of the documents with ``lang_pred`` and ``score``.

    Null text and text without a letter is ``und`` with score 0.
    """
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in keep), "lang_pred string", "score double"])
    classify = None

    def work(batch: dict[str, list]) -> dict[str, list]:
        nonlocal classify
        classify = classify or classifier(profiles)
        found = [classify(t) for t in batch.pop("_text")]
        return batch | {"lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]}

    return map_batches(docs.select(*keep, F.col(text_col).alias("_text")), work, schema)


def drop_unidentified(
    docs: DataFrame, profiles: dict[str, np.ndarray], min_score: float = MIN_SCORE, text_col: str = "text"
) -> DataFrame:
    """The documents whose language is recognised with at least ``min_score``; all columns stay as they are.

    Without any profile, as when no document has a label, nothing speaks against a document, and all stay.
    """
    if not profiles:
        return docs
    at, classify = docs.columns.index(text_col), None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal classify
        classify = classify or classifier(profiles)
        for batch in small(batches):
            found = (classify(t) for t in column_values(batch.column(at)))
            yield batch.filter(pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(work, docs.schema)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of the profiles."""
    docs = documents(spark, data_dir).withColumn("held_out", fold("doc_id", 4) == 2)
    profiles = language_profiles(docs, ~F.col("held_out"))
    return identify(docs, profiles, ["doc_id", "held_out"])
