"""Byte-level BPE encoding and decoding of whole documents.

A split pattern cuts the text into pre-tokens, and each is merged by rank.  A
document longer than ``CHUNK`` characters is cut into overlapping chunks that are
pre-tokenised in parallel.  Only the first chunk surely starts at a pre-token, but
once two neighbouring chunks have a boundary at the same place in their overlap,
everything after it is split alike.  The chunks are stitched there and the pieces
encoded in parallel.  A document without a common boundary in some overlap, such as
one very long word, is encoded in one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchline.llm.common import KEYS, RunTables, arrow_schema, documents, map_batches, small, with_keys

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Boundaries this close to the end of a chunk may move when more text follows.
UNSURE = 4
CHUNK, OVERLAP = 1 << 15, 1 << 10


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str, pattern: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=load_ranks(path), special_tokens={})


def boundaries(chunk: str, pattern: str, last: bool) -> list[int]:
    """Where pre-tokens start in a chunk and a text can be cut, as far as later text cannot change it.

    White space at the end of a text is split in another way than before a word, so no text is cut right after it.
    """
    sure = len(chunk) - (0 if last else UNSURE)
    return [b for b in (m.start() for m in regex.finditer(pattern, chunk)) if b <= sure and not (b and chunk[b - 1].isspace())]


def _cut_long(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    kind = f"{KEYS[0]} bigint, {KEYS[1]} bigint, part int, parts int, chunk string"
    schema = arrow_schema(kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            for first, second, text in zip(*(c.to_pylist() for c in batch.columns)):
                parts = -(-len(text) // chunk)
                rows = [(first, second, i, parts, text[i * chunk : (i + 1) * chunk + overlap]) for i in range(parts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # Dropping repeated rows by part also spreads one document's chunks over the tasks.
    return long.select(*KEYS, "text").mapInArrow(work, kind).dropDuplicates([*KEYS, "part"])


def _encode_long(tables: RunTables, long: DataFrame, path: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """(row keys, tokens) of each different long document."""
    chunks = tables.save(_cut_long(long, chunk, overlap), "chunks")

    def find(batch: dict[str, list]) -> dict[str, list]:
        out = {k: batch[k] for k in (*KEYS, "part", "parts")} | {"head": [], "tail": []}
        for part, parts, data in zip(batch["part"], batch["parts"], batch["chunk"]):
            found = boundaries(data.decode(), pattern, part == parts - 1)
            out["head"].append([b for b in found if b < overlap])
            out["tail"].append([b - chunk for b in found if b >= chunk])
        return out

    marks = map_batches(chunks, find, f"{KEYS[0]} bigint, {KEYS[1]} bigint, part int, parts int, head array<int>, tail array<int>")
    in_order = Window.partitionBy(*KEYS).orderBy("part")
    meet = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    stitches = marks.select(*KEYS, "part", "parts", meet.alias("meet")).select(
        *KEYS, "part", F.lag("meet", 1, 0).over(in_order).alias("first"), (F.col("meet") + chunk).alias("stop"),
        F.max((F.col("meet").isNull() & (F.col("part") < F.col("parts") - 1)).cast("int")).over(Window.partitionBy(*KEYS)).alias("apart"),
    )
    stitches = tables.save(stitches, "stitches")

    def encode(batch: dict[str, list]) -> dict[str, list]:
        encoding = _encoding(path, pattern)
        pieces = [c.decode()[a:b] for c, a, b in zip(batch["chunk"], batch["first"], batch["stop"])]
        return {k: batch[k] for k in (*KEYS, "part")} | {"tokens": [encoding.encode_ordinary(p) for p in pieces]}

    stitched = chunks.join(stitches.filter("apart = 0"), [*KEYS, "part"]).select(*KEYS, "part", "chunk", "first", "stop")
    pieces = map_batches(stitched, encode, f"{KEYS[0]} bigint, {KEYS[1]} bigint, part int, tokens array<int>")
    joined = pieces.groupBy(*KEYS).agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "tokens"))), lambda x: x["tokens"])).alias("tokens"))
    apart = stitches.filter("apart = 1").select(*KEYS).distinct()
    return joined.unionByName(_encode_whole(long.join(apart, KEYS, "left_semi").dropDuplicates(KEYS), path, pattern).drop("doc_id"))


def _encode_whole(keyed: DataFrame, path: str, pattern: str) -> DataFrame:
    kind = f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, {KEYS[0]} bigint, {KEYS[1]} bigint, tokens array<int>"

    def encode(batch: dict[str, list]) -> dict[str, list]:
        encoding = _encoding(path, pattern)
        return batch | {"tokens": [encoding.encode_ordinary(t.decode()) for t in batch.pop("text")]}

    return map_batches(keyed.select("doc_id", *KEYS, "text"), encode, kind)


def encode(
    docs: DataFrame, ranks: str, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, tokens) for every document; null and empty texts have no tokens.

    ``ranks`` is the path of a rank file (base64 token and rank per line) that every
    executor can read.  There are no special tokens: their strings are ordinary text.
    """
    tables = RunTables(docs.sparkSession, "byte-bpe")
    keyed = with_keys(docs, id_col, text_col)
    long = keyed.filter(F.length("text") > chunk)
    short = _encode_whole(keyed.filter(F.length("text") <= chunk), ranks, pattern)
    encoded = tables.finish(_encode_long(tables, long, ranks, pattern, chunk, overlap))
    return short.unionByName(long.select("doc_id", *KEYS).join(encoded, KEYS)).select("doc_id", "tokens")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the bytes of their tokens joined."""
    kind = dict(encoded.dtypes)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in load_ranks(ranks).items()}
        for batch in small(batches):
            texts = [b"".join(map(token_bytes.__getitem__, t)) for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(join, ", ".join(f"`{n}` {t}" for n, t in kind.items()) + ", decoded binary")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(documents(spark, data_dir), ranks), ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
