"""Near-duplicate detection: SimHash fingerprints linked within a few bits.

A fingerprint has a bit set when more than half of the text's hashed word
shingles have it set.  Links between fingerprints are found with the pigeonring
principle.  The 64 bits form a ring of equal segments.  If two fingerprints
differ in at most ``b`` bits, some segment starts a chain in which every first
``l`` of ``m`` segments differ in at most ``l * b / m`` bits.  The first segments
of such a chain allow no difference at all, so they serve as a join key, and the
rest of the chain prunes candidates before the full comparison.

Texts with one fingerprint are one node from the start, so copies add no pairs.
A key that many different fingerprints share would still pair all of them.  There
the fingerprints are linked through the points at half the distance: two of them
lie within ``b`` bits exactly when some point lies within ``b / 2`` bits of both.
That needs a fixed number of rows per fingerprint and loses no link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm.common import KEYS, RunTables, documents, keep_rows, map_batches, with_keys
from matchline.llm.components import connected_components

BITS, SEGMENTS, HASH_SEED = 64, 8, 42
#: Different fingerprints under one key from which on they are linked through midpoints.
CROWDED = 32
WORDS_AT_ONCE = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned integer; zero without words.

    A-Z are lower-cased, and words are runs of anything but ASCII white space.
    A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start : start + WORDS_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(keyed: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, row keys, fingerprint) with the fingerprint as a signed 64-bit integer."""

    def work(batch: dict[str, list]) -> dict[str, list]:
        marks = np.array([fingerprint(t, shingle_words) for t in batch.pop("text")], np.uint64)
        return batch | {"fingerprint": marks.view(np.int64)}

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return map_batches(keyed, work, f"doc_id {kind}, {KEYS[0]} bigint, {KEYS[1]} bigint, fingerprint bigint")


def _chain_keys(marks: DataFrame, max_bits: int) -> DataFrame:
    """(segment, key, ring, fingerprint): the ring turned to start at each segment, and its first segments as key."""
    width = BITS // SEGMENTS
    exact = -(-SEGMENTS // max_bits) - 1  # the longest chain that allows no difference
    turned = [
        F.struct(
            F.lit(i).alias("segment"),
            (F.shiftleft("fingerprint", i * width).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - i * width)) if i else F.col("fingerprint")).alias("ring"),
        )
        for i in range(SEGMENTS)
    ]
    return marks.select("fingerprint", F.inline(F.array(*turned))).withColumn(
        "key", F.shiftrightunsigned("ring", BITS - exact * width)
    )


def _midpoint_links(marks: DataFrame, max_bits: int) -> DataFrame:
    masks = [sum(1 << b for b in flips) for r in range(max_bits // 2 + 1) for flips in combinations(range(BITS), r)]
    masks = np.array(masks, np.uint64).view(np.int64).tolist()
    near = marks.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("flips")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("point")
    )
    centres = near.groupBy("point").agg(F.min("fingerprint").alias("v"), F.max("fingerprint").alias("other")).filter("v != other")
    return near.join(centres.select("point", "v"), "point").select(F.col("fingerprint").alias("u"), "v").filter("u != v")


def fingerprint_links(tables: RunTables, marks: DataFrame, max_bits: int) -> DataFrame:
    """Edges (u, v) that connect all fingerprints within ``max_bits`` bits, and only those."""
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4")
    keyed = tables.save(_chain_keys(marks, max_bits), "chain-keys")
    sizes = keyed.groupBy("segment", "key").count().filter("count > 1")
    sizes = tables.save(sizes, "shared-keys")
    sparse = tables.save(
        keyed.join(sizes.filter(f"count <= {CROWDED}").select("segment", "key"), ["segment", "key"]), "sparse"
    )
    other = sparse.select("segment", "key", F.col("ring").alias("other_ring"), F.col("fingerprint").alias("v"))
    width, differs = BITS // SEGMENTS, F.col("ring").bitwiseXOR(F.col("other_ring"))
    chain = F.lit(True)
    for length in range(1, SEGMENTS + 1):
        first = F.shiftrightunsigned(differs, BITS - length * width) if length < SEGMENTS else differs
        chain = chain & (F.bit_count(first) <= length * max_bits // SEGMENTS)
    pairs = sparse.join(other, ["segment", "key"]).filter((F.col("fingerprint") < F.col("v")) & chain)
    crowded = keyed.join(sizes.filter(f"count > {CROWDED}").select("segment", "key"), ["segment", "key"], "left_semi")
    return pairs.select(F.col("fingerprint").alias("u"), "v").unionByName(
        _midpoint_links(crowded.select("fingerprint").distinct(), max_bits)
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id`` and the row keys.

    ``fingerprint`` is 16 lowercase hex digits.  ``component_id`` is the smallest
    id that links lead to, its own included; null only if all ids there are null.
    Texts without words have fingerprint zero and are linked like any other.
    """
    tables = RunTables(docs.sparkSession, "near-duplicates")
    marks = tables.save(fingerprints(with_keys(docs, id_col, text_col), shingle_words), "fingerprints")
    distinct = tables.save(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = tables.save(connected_components(tables, fingerprint_links(tables, distinct, max_bits)), "roots")
    distinct = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    distinct = tables.save(distinct, "rooted")
    least = tables.save(distinct.groupBy("root").agg(F.min("least_id").alias("component_id")), "least-ids")
    labels = tables.save(distinct.join(least, "root").select("fingerprint", "component_id"), "labels")
    return tables.finish(
        marks.join(labels, "fingerprint").select(
            "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", *KEYS
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with the smallest id of each component left; all columns stay as they are."""
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    return keep_rows(docs, found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))), id_col, text_col)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: three-word shingles, two bits."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=2).drop(*KEYS)
