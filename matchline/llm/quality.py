"""Quality rules: countable faults, and a classifier learned from labelled documents.

The classifier is a logistic regression over hashed word and character n-grams.  Its
margins are calibrated on labelled rows that it was not fitted on, so a fixed
threshold on its probability means the same from one training to the next.

Fitting uses at most ``SAMPLE`` labelled documents, chosen by a hash of their id.
All documents are scored, whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm.common import arrow_schema, documents, map_batches, whole_text
from matchline.sources.tables import read_table

SAMPLE, CALIBRATION_SHARE = 8000, 5
WORD_BINS, CHAR_BINS = 1 << 15, 1 << 15
ROUNDS, PENALTY = 300, 1e-5
MIN_WORDS, MAX_REPEATED_PERCENT, MIN_PROBABILITY = 50, 50, 0.5
SYMBOLS = b"#*$%&|<>"
HASH, CHAR_MIX = np.uint32(2654435761), np.uint32(0x85EBCA6B)
CHARS_AT_ONCE = 1 << 22


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mix, turn = np.uint64(0x9E3779B97F4A7C15), np.uint64(31)
    windows = ((h[:-2] * mix ^ h[:-2] >> turn) + h[1:-1]) * mix
    windows = ((windows ^ windows >> turn) + h[2:]) * mix
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    covered = np.zeros(len(words), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def rule_counts(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def features(text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: square roots of the shares of hashed words, word pairs and one to three characters."""
    h = np.fromiter(map(crc32, words), np.uint32, len(words))
    counts = np.bincount(h * HASH >> np.uint32(17), minlength=WORD_BINS)
    counts += np.bincount((h[:-1] * np.uint32(31) + h[1:]) * HASH >> np.uint32(17), minlength=WORD_BINS)
    char_counts = np.zeros(CHAR_BINS, np.int64)
    data = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    for start in range(0, len(data) - 2, CHARS_AT_ONCE):
        part = data[start : start + CHARS_AT_ONCE + 2]
        pair = part[:-2] * CHAR_MIX + part[1:-1]
        for code in (part[:-2], pair, (pair ^ pair >> np.uint32(15)) * CHAR_MIX + part[2:]):
            char_counts += np.bincount(code * HASH >> np.uint32(17), minlength=CHAR_BINS)
    numbers, values = [np.array([0])], [np.ones(1)]  # the first feature is the intercept
    for base, group in ((1, counts), (1 + WORD_BINS, char_counts)):
        found = np.flatnonzero(group)
        numbers.append(found + base)
        values.append(np.sqrt(group[found] / max(1, group.sum())))
    return np.concatenate(numbers).astype(np.int32), np.concatenate(values).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, numbers: np.ndarray, values: np.ndarray) -> float:
        return float(_sigmoid(self.slope * (self.weights[numbers] @ values) + self.offset))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(numbers: np.ndarray, values: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Penalised logistic regression by accelerated gradient steps over sparse rows."""
    begins, rows = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    weights = ahead = np.zeros(1 + WORD_BINS + CHAR_BINS)
    for step in range(ROUNDS):
        error = _sigmoid(np.add.reduceat(values * ahead[numbers], begins)) - labels
        slope = np.bincount(numbers, values * error[rows], len(weights)) / len(labels) + PENALTY * ahead
        new = ahead - slope / 0.8  # rows have squared length 3 at most, so the curvature is below 0.8
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights.astype(np.float32)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps with smoothed labels."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ at)
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (at - [1, 0]))
    return float(at[0]), float(at[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel | None:
    """Fit on at most ``sample`` rows of ``labels`` (the id and ``quality`` 0 or 1); None unless both values occur."""
    chosen = labels.filter(f"quality IN (0, 1) AND `{id_col}` IS NOT NULL").select(F.col(id_col).alias("_id"), F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "quality").limit(sample)
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("text"))
    # Broadcasting is safe: at most ``sample`` ids with a number each.
    labelled = texts.join(F.broadcast(chosen), "_id").select((F.pmod(F.xxhash64("_id"), F.lit(CALIBRATION_SHARE)) == 0).alias("apart"), "quality", "text")

    def extract(batch: dict[str, list]) -> dict[str, list]:
        found = [features(t, t.split()) for t in batch["text"]]
        return {"apart": batch["apart"], "quality": batch["quality"], "numbers": [n.tobytes() for n, _ in found], "features": [v.tobytes() for _, v in found]}

    rows = map_batches(labelled, extract, "apart boolean, quality int, numbers binary, features binary")
    result = arrow_schema("weights binary, slope double, offset double")

    def fit(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        apart, quality = table.column("apart").to_numpy(), table.column("quality").to_numpy()
        parts = [np.frombuffer(b, np.int32) for b in table.column("numbers").to_pylist()]
        values = [np.frombuffer(b, np.float32) for b in table.column("features").to_pylist()]
        own, other = np.flatnonzero(~apart), np.flatnonzero(apart)
        if len(set(quality[own])) < 2:
            return
        weights = fit_weights(
            np.concatenate([parts[i] for i in own]), np.concatenate([values[i] for i in own]), np.array([len(parts[i]) for i in own]), quality[own]
        )
        slope, offset = 1.0, 0.0
        if len(set(quality[other])) == 2:
            slope, offset = calibrate(np.array([weights[parts[i]] @ values[i] for i in other]), quality[other])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([slope]), pa.array([offset])], schema=result)

    found = rows.groupBy(F.lit("sample").alias("all")).applyInArrow(fit, "weights binary, slope double, offset double").collect()
    return QualityModel(np.frombuffer(bytes(found[0].weights), np.float32), found[0].slope, found[0].offset) if found else None


def judge(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, the classifier's probability and the verdict.

    ``base_failed`` marks texts with under 50 words or with more than half of their
    words in repeated three-word windows.  ``kept`` also asks for a probability of 0.5.
    Null text has no words and fails; without a model only the counts decide.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def work(batch: dict[str, list]) -> dict[str, list]:
        rows, scores = [], []
        for text in batch["text"]:
            words = text.split()
            rows.append(rule_counts(text, words))
            scores.append(model.probability(*features(text, words)) if model else None)
        return {"doc_id": batch["doc_id"], "quality_score": scores} | dict(zip(names, zip(*rows)))

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names) + ", quality_score double"
    counted = map_batches(docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")), work, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    good = F.coalesce(F.col("quality_score") >= MIN_PROBABILITY, F.lit(True))
    return counted.select("doc_id", *names, failed.alias("base_failed"), (~failed & good).alias("kept"), "quality_score")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with a classifier fitted on the ``labels`` table."""
    docs = documents(spark, data_dir)
    return judge(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
