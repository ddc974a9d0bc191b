"""Packing tokenised documents into training sequences of a fixed length.

Every partition keeps a fixed number of open windows.  A document, or what is left
of it after cutting off full windows, goes into the open window where it leaves the
least room.  When it fits none, it fills up the fullest one, which is emitted, and
the rest is placed again.  So emitted windows have no padding, memory does not
depend on the partition's size, and few documents are cut.

The windows still open at the end of the partitions are merged in rounds, each over
groups of tasks, until one unfinished sequence remains for the whole corpus.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm.common import RunTables, arrow_schema, column_values, documents, small, whole_text

CAPACITY, OPEN_WINDOWS, END_ID, ID_BYTES = 4096, 16, 2, 4
#: Partitions whose open windows one task merges, and the id range of a task's sequences.
MERGED_TASKS, SEQUENCE_BITS = 64, 32
WORD_CACHE, CACHED_BYTES = 1_000_000, 48
#: Stands between new words that are encoded as one text.
SEPARATOR, JOINED_WORDS = b"|", 64
PUNCTUATION = string.punctuation.encode()

COLUMNS = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, task bigint, ids binary"


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit integers.

    For tokenizers that lower-case, drop white space and never join across it.  A
    text's ids are then those of its words one after the other, and words seen before
    are looked up, with punctuation behind them or without.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids[0]
        self.known: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(word, ids); words without the separator share texts, which costs half as much."""
        alone = [w for w in words if SEPARATOR in w]
        together = [w for w in words if SEPARATOR not in w]
        groups = [together[i : i + JOINED_WORDS] for i in range(0, len(together), JOINED_WORDS)]
        texts = [b" ".join([w, SEPARATOR]) for w in alone] + [(b" %s " % SEPARATOR).join([*g, b""]) for g in groups]
        encoded = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        for word, found in zip(alone, encoded):
            yield word, struct.pack(f"<{len(found) - 1}I", *found.ids[:-1])
        for group, found in zip(groups, encoded[len(alone) :]):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.separator) * ID_BYTES
            data, start = ids.tobytes(), 0
            for word, end in zip(group, ends.tolist(), strict=True):
                yield word, data[start:end]
                start = end + ID_BYTES

    def _learn(self, words: set[bytes]) -> None:
        """Add new words; letters or digits and the punctuation behind them are looked up apart."""
        parts, wanted = [], set()
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if len(stem) < len(word) and stem[-1:].isalnum() and b"<|" not in word:
                tail = word[len(stem) :]
                parts.append((word, stem, tail))
                wanted.update((stem, tail))
            else:
                wanted.add(word)
        known = self.known
        known.update(self._encode(list(wanted.difference(known))))
        known.update((word, known[stem] + known[tail]) for word, stem, tail in parts)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        # Special tokens are written in lower case, and their strings in capitals are ordinary text.
        rows = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self.known) > WORD_CACHE:
            self.known.clear()
        new = set(chain.from_iterable(rows)).difference(self.known)
        self._learn(new)
        found = [b"".join(map(self.known.__getitem__, words)) for words in rows]
        for word in new:
            if len(word) > CACHED_BYTES:
                del self.known[word]
        return found


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(path)


class Packer:
    """Places pieces of documents into windows; ``rows`` holds the pieces of emitted windows."""

    def __init__(self, capacity: int, open_windows: int, first_id: int, keep_ids: bool):
        self.capacity, self.most, self.next_id, self.keep_ids = capacity, open_windows, first_id, keep_ids
        self.open: list[tuple[int, list]] = []  # (room, pieces)
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        at, end = 0, len(ids) // ID_BYTES
        while at < end:
            size = end - at
            fitting = [i for i, (room, _) in enumerate(self.open) if room >= size]
            if size >= self.capacity:
                room, pieces = self.capacity, []
            elif fitting:
                room, pieces = self.open.pop(min(fitting, key=lambda i: self.open[i][0]))
            elif len(self.open) < self.most:
                room, pieces = self.capacity, []
            else:
                room, pieces = self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))
            size = min(size, room)
            pieces.append((doc_id, start + at, ids[at * ID_BYTES : (at + size) * ID_BYTES], doc_tokens))
            at += size
            if size == room:
                self.emit(pieces)
            else:
                self.open.append((room - size, pieces))

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            size = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, size, zlib.crc32(ids), doc_tokens, self.next_id, offset, None, ids if self.keep_ids else None))
            offset += size
        self.next_id += 1

    def leave(self, task: int) -> None:
        """Hand over the pieces of unfinished windows, marked with the task that held them."""
        for _, pieces in self.open:
            for doc_id, start, ids, doc_tokens in pieces:
                self.rows.append((doc_id, start, len(ids) // ID_BYTES, None, doc_tokens, None, None, task, ids))
        self.open = []

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _pack_partitions(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {COLUMNS}"
    schema, end = arrow_schema(kind), end_id.to_bytes(ID_BYTES, "little")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        packer = Packer(capacity, OPEN_WINDOWS, task << SEQUENCE_BITS, keep_ids)
        for batch in small(batches):
            ids, texts = batch.column(0).to_pylist(), column_values(batch.column(1))
            for doc_id, tokens in zip(ids, encode(texts)):
                tokens += end
                packer.add(doc_id, 0, tokens, len(tokens) // ID_BYTES)
            yield packer.take(schema)
        packer.leave(task)
        yield packer.take(schema)

    return docs.mapInArrow(work, kind)


def _merge(left: DataFrame, capacity: int, keep_ids: bool, round_: int, last: bool) -> DataFrame:
    """Fill up the windows that MERGED_TASKS tasks left; each group leaves one at most."""
    kind = ", ".join(f"{n} {t}" for n, t in left.dtypes)
    schema = arrow_schema(kind)

    def work(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = key[0].as_py()
        packer = Packer(capacity, 1, (round_ << 28 | group) << SEQUENCE_BITS, keep_ids)
        for batch in batches:
            for doc_id, start, ids, doc_tokens in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))):
                packer.add(doc_id, start, ids, doc_tokens)
            yield packer.take(schema)
        if last:
            for _, pieces in packer.open:
                packer.emit(pieces)
        else:
            packer.leave(group)
        yield packer.take(schema)

    return left.groupBy(F.floor(F.col("task") / MERGED_TASKS).alias("group")).applyInArrow(work, kind)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY, keep_ids: bool = True,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it comes from and where it lies.

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, and with
    ``keep_ids`` the piece's ids as little-endian 32-bit integers.  Every document
    ends with ``end_id``; null and empty texts are that id alone.  All sequences but
    one are full.  ``tokenizer`` is the path of a ``tokenizers`` file that drops white
    space, readable on every executor.
    """
    tables = RunTables(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    packed = tables.save(_pack_partitions(texts, tokenizer, end_id, capacity, keep_ids), "partitions")
    done, left, round_ = packed.filter("task IS NULL"), packed.filter("task IS NOT NULL"), 1
    while True:
        highest = left.agg(F.max("task")).first()[0]
        if highest is None:
            break
        last = highest < MERGED_TASKS
        merged = tables.save(_merge(left, capacity, keep_ids, round_, last), f"merged-{round_}")
        done, left = done.unionByName(merged.filter("task IS NULL")), merged.filter("task IS NOT NULL")
        if last:
            break
        round_ += 1
    return tables.finish(done.drop("task") if keep_ids else done.drop("task", "ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    return pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=False)
