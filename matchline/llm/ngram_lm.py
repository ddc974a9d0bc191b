"""An interpolated modified Kneser-Ney n-gram model over all training documents.

The words are counted first and numbered in the order of their hashes.  Every task
then counts the n-grams of its own texts.  The counts are shuffled as sorted and
compressed word numbers, one block per range of last but one words, so a frequent
n-gram costs one entry per task, and all shorter n-grams but the single words are
found in the same range.  The merged counts are written as sorted arrays of hashes to
the shared folder, which workers map into memory to score texts; only the pages they
touch are read.
The probability of a word after others is the discounted share of the n-gram plus,
for the mass set free, the probability after one word less.  For a single word that
is the share of pairs that it ends.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm.common import RunTables, arrow_schema, documents, fold, texts_of, whole_text

#: Stand for the start of a text as first word and for its end as last one.
START, END = np.uint64(1), np.uint64(2)
TOKENS_AT_ONCE = 1 << 20
#: Words in the longest n-grams.
ORDER = 3
#: Added to every count by the comparison model without context.
SMOOTHING = 0.1
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = "bucket int, size bigint, block binary"
#: Bits of a hash that are stored; those before them follow from its place.
STORED_BITS = 40


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased (A-Z) words and the end of the text."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.append(hashes, END)


def _keys(rows: np.ndarray, near: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of rows of words, in the order of the ranges of ``near``."""
    mixed = rows[:, 0]
    for i in range(1, rows.shape[1]):
        mixed = (mixed ^ mixed >> np.uint64(31)) * MIX + rows[:, i]
    mixed = (mixed ^ mixed >> np.uint64(29)) * MIX
    return near >> np.uint64(64 - bits) << np.uint64(64 - bits) | mixed >> np.uint64(bits)


def gram_keys(grams: np.ndarray, bits: int) -> np.ndarray:
    return _keys(grams, grams[:, -2], bits)


def context_keys(grams: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of all words but the last, in the same ranges as the n-grams."""
    return _keys(grams[:, :-1], grams[:, -2], bits)


def _texts_to_grams(
    texts: Iterable[bytes], order: int, number: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(n-grams, tokens per text) for lots of texts; ``number`` may turn hashes into other numbers."""
    lot, size = [], 0
    for text in texts:
        lot.append(word_hashes(text))
        size += len(lot[-1])
        if size >= TOKENS_AT_ONCE:
            yield _chain(lot, order, number)
            lot, size = [], 0
    if lot:
        yield _chain(lot, order, number)


def _chain(lot: list[np.ndarray], order: int, number: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes, last = np.array([len(x) for x in lot]), number(np.concatenate(lot))
    place = np.arange(len(last)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.stack([np.where(place >= back, np.roll(last, back), START) for back in range(order - 1, -1, -1)], axis=1), sizes


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, where each is found first, and its sum of counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], np.int64)
    return keys[begins], order[begins], np.add.reduceat(counts[order], begins) if len(keys) else counts


def _squeeze(rows: np.ndarray) -> bytes:
    """Rows in order: each number less the one above if all before it in the row are equal, by bytes, compressed."""
    out, same = rows.copy(), np.ones(len(rows) - 1, bool)
    for i in range(rows.shape[1]):
        out[1:, i] -= np.where(same, rows[:-1, i], 0).astype(rows.dtype)
        same &= rows[1:, i] == rows[:-1, i]
    return pa.compress(out.view(np.uint8).T.tobytes(), codec="zstd", asbytes=True)


def _unsqueeze(block: bytes, size: int, width: int) -> np.ndarray:
    data = pa.decompress(block, size * width * 8, codec="zstd", asbytes=True)
    rows = np.frombuffer(data, np.uint8).reshape(width * 8, size).T.copy().view(np.uint64)
    begins, places = np.arange(size) == 0, np.arange(size)
    for i in range(width):
        sums = np.cumsum(rows[:, i], dtype=np.uint64)
        rows[:, i] = sums - (sums - rows[:, i])[np.maximum.accumulate(np.where(begins, places, 0))]
        begins[1:] |= rows[1:, i] != rows[:-1, i]
    return rows


def _pack(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One compressed block of rows per bucket; buckets and rows are in order."""
    rows = np.stack([c.astype(np.uint64) for c in columns], axis=1)
    found, begins = np.unique(buckets, return_index=True)
    ends = np.append(begins[1:], len(rows))
    blocks = [_squeeze(rows[a:b]) for a, b in zip(begins, ends)]
    schema = arrow_schema(PACKED)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((found, ends - begins, blocks), schema)], schema=schema)


def _unpack(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    return np.concatenate([
        _unsqueeze(block.as_py(), size.as_py(), width)
        for batch in batches for size, block in zip(batch.column("size"), batch.column("block"))
    ])


def _write(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as fields of one record, whole or not at all, also when a task runs twice."""
    record = np.empty(1, [(field, a.dtype, a.shape) for field, a in arrays.items()])
    for field, array in arrays.items():
        record[field][0] = array
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(part, "wb") as out:
        np.save(out, record)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest unsigned type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _cells(keys: np.ndarray, bits: int, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash within its range, and the bits that are stored of it."""
    inside = keys << np.uint64(bits)
    rest = inside << np.uint64(cell_bits) >> np.uint64(64 - STORED_BITS)
    return (inside >> np.uint64(64 - cell_bits)).astype(np.int64), rest


def _small_arrays(name: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """The rows of counts of sorted hashes as small arrays: some 8 to 16 hashes share a cell, and equal rows are kept once."""
    cell_bits = max(1, len(keys).bit_length() - 4)
    cells, rest = _cells(keys, bits, cell_bits)
    # Rows differ in few ways, so sorting their hashes is quicker than sorting the rows.
    _, at, codes = np.unique(_keys(counts.astype(np.uint64), np.zeros(1, np.uint64), 1), return_index=True, return_inverse=True)
    return {
        name: (rest >> np.uint64(8)).astype(np.uint32),
        f"{name}-ends": rest.astype(np.uint8),
        f"{name}-codes": codes.astype(np.min_scalar_type(max(0, len(at) - 1))),
        f"{name}-rows": counts[at],
        f"{name}-cells": _narrow(np.searchsorted(cells, np.arange((1 << cell_bits) + 1))),
    }


def _discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = counts_of_counts.astype(float)
    if not n.all():
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)])
    return np.r_[0.0, np.clip(found, 0.05, [1.0, 2.0, 3.0])]


class Arrays:
    """The arrays of a model, mapped into memory when they are first used."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits, self.files = folder, bits, {}

    def load(self, name: str) -> dict[str, np.ndarray]:
        if name not in self.files:
            path, self.files[name] = os.path.join(self.folder, f"{name}.npy"), {}
            if os.path.exists(path):
                record = np.asarray(np.load(path, mmap_mode="r"))
                self.files[name] = {field: record[field][0] for field in record.dtype.names}
        return self.files[name]

    def look_up(self, keys: np.ndarray, width: int, rows: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        """A row of numbers for each hash; ``rows`` finds those of different hashes of one range, in order."""
        wanted, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(wanted), width), np.int64)
        buckets = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True]) if len(wanted) else []
        for a, b in zip(edges[:-1], edges[1:]):
            found[a:b] = rows(int(buckets[a]), wanted[a:b])
        return found[back]

    def counts(self, keys: np.ndarray, name: str, width: int) -> np.ndarray:
        """The row stored by ``_small_arrays`` for each hash, or zeros."""

        def rows(bucket: int, wanted: np.ndarray) -> np.ndarray:
            arrays = self.load(f"grams-{bucket}")
            if not len(arrays.get(name, ())):
                return np.zeros((len(wanted), width), np.int64)
            known, ends, codes, kinds, begins = (arrays[name + part] for part in ("", "-ends", "-codes", "-rows", "-cells"))
            cells, rest = _cells(wanted, self.bits, (len(begins) - 1).bit_length() - 1)
            first, at, stop = (rest >> np.uint64(8)).astype(np.uint32), begins[cells].astype(np.int64), begins[cells + 1].astype(np.int64)
            # Go forward in ever smaller steps while the hashes passed over are smaller.
            for step in reversed(range(int((stop - at).max()).bit_length())):
                beyond = at + (1 << step)
                at = np.where((known[np.minimum(beyond, stop) - 1] < first) & (beyond <= stop), beyond, at)
            last = len(known) - 1
            # Two hashes can differ in their last bits alone.
            here = np.minimum(at, last)
            at += (known[here] == first) & (ends[here] < rest.astype(np.uint8))
            here = np.minimum(at, last)
            hit = (at < stop) & (known[here] == first) & (ends[here] == rest.astype(np.uint8))
            return np.where(hit[:, None], kinds[codes[here]], 0)

        return self.look_up(keys, width, rows)


class WordNumbers:
    """Numbers the counted words in the order of their hashes; ``begins`` has the first number of each range."""

    def __init__(self, arrays: Arrays, begins: np.ndarray):
        self.arrays, self.begins = arrays, begins

    def numbers(self, words: np.ndarray) -> np.ndarray:
        def rows(bucket: int, wanted: np.ndarray) -> np.ndarray:
            return (self.begins[bucket] + np.searchsorted(self.arrays.load(f"words-{bucket}")["words"], wanted))[:, None]

        return self.arrays.look_up(words, 1, rows)[:, 0].astype(np.uint64)

    def buckets(self, numbers: np.ndarray) -> np.ndarray:
        """The range of each word; the start of a text, whose number is its hash, is in the first one."""
        return np.maximum(np.searchsorted(self.begins, numbers.astype(np.int64), side="right") - 1, 0)

    def words(self, numbers: np.ndarray) -> np.ndarray:
        wanted, back = np.unique(numbers, return_inverse=True)
        buckets, found = self.buckets(wanted), wanted.copy()
        for bucket in np.unique(buckets).tolist():
            part = np.flatnonzero((buckets == bucket) & (wanted != START))
            if len(part):
                found[part] = self.arrays.load(f"words-{bucket}")["words"][wanted[part].astype(np.int64) - self.begins[bucket]]
        return found[back].reshape(numbers.shape)


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays are, and the totals that scoring needs; ``discounts`` has a row per length from 2 on."""

    folder: str
    order: int
    bits: int
    tokens: int
    words: int
    pairs: int
    discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float


def _stats(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def _shared_path(folder: str) -> str:
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model's arrays are mapped into memory, so {folder} must be a mounted folder")
    return parsed.path


def train(tables: RunTables, texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Count the n-grams of up to ``order`` words in all rows of ``texts`` (one column) and write the arrays below the run's folder."""
    if order < 2:
        raise ValueError(f"the model needs n-grams of two words at least, not {order}")
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(4, partitions.bit_length()) + 1)
    # Every range of n-grams has words of all ranges, so these are joined to fewer ones.
    joined = bits - bits // 2
    folder = os.path.join(_shared_path(tables.folder), "model")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.array([], np.uint64), np.array([], np.int64)
        for batch in batches:
            for grams, _ in _texts_to_grams(texts_of(batch.column(0)), 1):
                words, _, counts = _add_up(np.r_[words, grams[:, 0]], np.r_[counts, np.ones(len(grams), np.int64)])
                if len(words) >= TOKENS_AT_ONCE:
                    yield _pack(words >> np.uint64(64 - bits), words, counts)
                    words, counts = words[:0], counts[:0]
        if len(words):
            yield _pack(words >> np.uint64(64 - bits), words, counts)

    def merge_words(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        words, _, counts = _add_up(*_unpack(batches, 2).T)
        _write(folder, f"words-{key[0].as_py()}", {"words": words, "counts": _narrow(counts)})
        yield pa.RecordBatch.from_pylist([{"bucket": key[0].as_py(), "words": len(words), "tokens": int(counts.sum())}], sizes)

    # A few numbers per range of words are collected here and below.
    sizes = arrow_schema("bucket int, words bigint, tokens bigint")
    found = texts.mapInArrow(count_words, PACKED).groupBy("bucket").applyInArrow(merge_words, "bucket int, words bigint, tokens bigint").collect()
    begins = np.zeros((1 << bits) + 1, np.int64)
    for row in found:
        begins[row.bucket + 1] = row.words
    # The first number is free for the start of a text.
    begins = np.cumsum(begins) + int(START) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers(Arrays(folder, bits), begins)
        for batch in batches:
            for grams, _ in _texts_to_grams(texts_of(batch.column(0)), order, numbers.numbers):
                # By last but one word, last word, and the words before.
                columns = [grams[:, i] for i in (-2, -1, *range(-3, -order - 1, -1))]
                place = np.lexsort(columns[::-1])
                columns = [c[place] for c in columns]
                first = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
                counts = np.diff(np.append(first, len(place)))
                columns = [c[first] for c in columns]
                yield _pack(numbers.buckets(columns[0]), *columns, counts)

    def merge_grams(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, stats = {}, []
        numbers = WordNumbers(Arrays(folder, bits), begins)
        rows = _unpack(batches, order + 1)
        grams, counts = numbers.words(rows[:, [*range(order - 1, 1, -1), 0, 1]]), rows[:, -1].astype(np.int64)
        del rows
        for n in range(order, 1, -1):
            keys, at, counts = _add_up(gram_keys(grams, bits), counts)
            grams = grams[at]
            arrays |= _small_arrays(f"grams-{n}", keys, counts[:, None], bits)
            stats.append([*_stats(counts), len(counts)])
            first = context_keys(grams, bits)
            contexts, at, totals = _add_up(first, counts)
            place = np.searchsorted(contexts, first)
            kinds = np.stack([np.bincount(place[np.minimum(counts, 3) == i], minlength=len(contexts)) for i in (1, 2, 3)], axis=1)
            # Most contexts of several words are followed once by one word.  These are not stored: they are known as n-grams.
            kept = (totals > 1) | (grams[at, -2] == START) | (n == 2)
            arrays |= _small_arrays(f"contexts-{n}", contexts[kept], np.c_[totals, kinds][kept], bits)
            # A shorter n-gram counts the different words before it; at the start of a text there is none, so it counts its occurrences.
            grams = grams[:, 1:]
            counts = np.where(grams[:, 0] == START, counts, 1)
        _write(folder, f"grams-{key[0].as_py()}", arrays)
        # For every last word: how many different words it follows.
        words, _, before = _add_up(numbers.numbers(grams[:, 0]), counts)
        yield _pack(numbers.buckets(words) >> joined, words, before)
        row = [[-1], [0], [np.array(stats, np.int64).tobytes()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, arrow_schema(PACKED))], schema=arrow_schema(PACKED))

    def merge_before(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = begins[key[0].as_py() << joined : (key[0].as_py() + 1 << joined) + 1]
        before = np.zeros(edges[-1] - edges[0], np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                words, counts = _unpack([batch.slice(i, 1)], 2).T.astype(np.int64)
                before[words - edges[0]] += counts
        for i, (a, b) in enumerate(zip(edges[:-1] - edges[0], edges[1:] - edges[0])):
            _write(folder, f"word-before-{(key[0].as_py() << joined) + i}", {"before": _narrow(before[a:b])})
        stats = np.array([*_stats(before), (before >= 3).sum()], np.int64).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([stats], pa.binary())], names=["stats"])

    grams = tables.save(texts.mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(merge_grams, PACKED), "words")
    gram_stats, word_stats = np.zeros((order - 1, 5), np.int64), np.zeros(5, np.int64)
    for row in grams.filter("bucket < 0").select("block").collect():
        gram_stats += np.frombuffer(bytes(row.block), np.int64).reshape(-1, 5)[::-1]
    for row in grams.filter("bucket >= 0").groupBy("bucket").applyInArrow(merge_before, "stats binary").collect():
        word_stats += np.frombuffer(bytes(row.stats), np.int64)
    pairs, word_discounts = int(gram_stats[0, 4]), _discounts(word_stats[:4])
    rest = float(word_discounts[1:] @ word_stats[[0, 1, 4]] / pairs) if pairs else 1.0
    discounts = np.stack([_discounts(row[:4]) for row in gram_stats])
    tokens, words = sum(row.tokens for row in found), sum(row.words for row in found)
    return NgramModel(folder, order, bits, tokens, words, pairs, discounts, word_discounts, rest)


class Scorer:
    """Looks up counts in the mapped arrays; all methods take and return whole arrays."""

    def __init__(self, model: NgramModel):
        self.model, self.arrays = model, Arrays(model.folder, model.bits)

    def _words(self, bucket: int, wanted: np.ndarray) -> np.ndarray:
        """How many different words each word follows, and how often it occurs."""
        found, arrays = np.zeros((len(wanted), 2), np.int64), self.arrays.load(f"words-{bucket}")
        if arrays:
            at = np.minimum(np.searchsorted(arrays["words"], wanted), len(arrays["words"]) - 1)
            hit = np.flatnonzero(arrays["words"][at] == wanted)
            found[hit, 0] = self.arrays.load(f"word-before-{bucket}")["before"][at[hit]]
            found[hit, 1] = arrays["counts"][at[hit]]
        return found

    def _contexts(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The total count of n-grams with the same words but the last, and how many of them have a count of 1, 2 and more."""
        n, bits = grams.shape[1], self.model.bits
        found = self.arrays.counts(context_keys(grams, bits), f"contexts-{n}", 4)
        if n > 2:
            once = (found[:, 0] == 0) & (counts > 0)
            other = np.flatnonzero((found[:, 0] == 0) & (counts == 0) & (grams[:, -2] != END))
            once[other] = self.arrays.counts(gram_keys(grams[other, :-1], bits), f"grams-{n - 1}", 1)[:, 0] > 0
            found[once] = [1, 1, 0, 0]
        return found

    def log_probabilities(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the probability of each row's last word after the others, and how often it occurs in training."""
        m = self.model
        before, occurrences = self.arrays.look_up(grams[:, -1], 2, self._words).T
        found = (before - m.word_discounts[np.minimum(before, 3)]) / max(1, m.pairs) + m.word_rest / (m.words + 1)
        for n, discounts in enumerate(m.discounts, 2):
            part = grams[:, -n:]
            count = self.arrays.counts(gram_keys(part, m.bits), f"grams-{n}", 1)[:, 0]
            context = self._contexts(part, count)
            total = np.maximum(context[:, 0], 1)
            rest = np.where(context[:, 0] > 0, context[:, 1:] @ discounts[1:] / total, 1.0)
            found = (count - discounts[np.minimum(count, 3)]) / total + rest * found
        return np.log10(found), occurrences


def score(texts: DataFrame, model: NgramModel) -> DataFrame:
    """The columns of ``texts`` but the last, which is the text, with its token counts and log10 probabilities."""
    kept = texts.dtypes[:-1]
    kind = ", ".join([*(f"{n} {t}" for n, t in kept), "n_tokens bigint, n_known bigint, base_score double, score double"])
    schema = arrow_schema(kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            at = 0
            for grams, sizes in _texts_to_grams(texts_of(batch.column(len(kept))), model.order):
                logs, counts = scorer.log_probabilities(grams)
                base = np.log10((counts + SMOOTHING) / (model.tokens + SMOOTHING * (model.words + 1)))
                begins = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, begins) for x in ((counts > 0).astype(np.int64), base, logs)]
                part = batch.slice(at, len(sizes))
                at += len(sizes)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *map(pa.array, (sizes, *sums))], schema=schema)

    return texts.mapInArrow(work, kind)


def language_model_scores(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Score all documents by a model of those where ``held_out`` is false, with n-grams of up to ``order`` words.

    Null and empty texts are their end alone.  ``train_tokens`` is the number of
    tokens learned from, ends included; ``base_score`` is the smoothed model without context.
    """
    tables = RunTables(docs.sparkSession, "language-model")
    texts = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), whole_text(text_col).alias("text"))
    model = train(tables, texts.filter(~F.col("held_out")).select("text"), order)
    return tables.finish(
        score(texts, model).select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
        )
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; a tenth of them is held out of the model."""
    return language_model_scores(documents(spark, data_dir), fold("doc_id", 10) == 0)
