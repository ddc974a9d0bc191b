"""Exact duplicate detection by deterministic block naming.

Every text is cut into fixed-size blocks of bytes.  The distinct blocks are
sorted and numbered, so a text becomes a short sequence of integer names.  Then
neighbouring names are paired, and the distinct pairs are numbered in the same
way, which halves the sequences each time until one name is left per text.  Two
texts are equal exactly when they end after the same number of rounds with the
same name; no hash decides it.

Only DataFrame operations are used.  Block contents cross the network once,
already reduced to the distinct blocks of each task, so a text that a third of
all rows share costs one copy per task.  Everything later moves integers, and
the joins that hand out names have one row per name on one side, which lets
adaptive execution split hot names.

Null text counts as empty, and all empty texts are equal.  Rows that repeat an
id and its text count as separate members of their group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm.common import KEYS, RunTables, documents, keep_rows, with_keys

BLOCK_BYTES = 4096
SEGMENT_BLOCKS = 256
#: Stands for the missing right neighbour of a last name.
NO_NEIGHBOUR = -(2**62)


def _slices(data: Column, size: int) -> Column:
    """The value cut into pieces of ``size`` bytes; an empty value is one empty piece."""
    last = F.greatest(F.lit(0), F.floor((F.length(data) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _blocks(keyed: DataFrame, block_bytes: int, key_bits: int) -> DataFrame:
    """(row keys, position, remaining, block_key, block); ``remaining`` is the text's number of blocks."""
    size = F.length(F.col("text").cast("binary"))
    # Two steps, so that cutting a very long text does not copy all of it for every block.
    segments = keyed.select(
        *KEYS,
        F.greatest(F.lit(1), F.ceil(size / block_bytes)).cast("long").alias("remaining"),
        F.posexplode(_slices(F.col("text").cast("binary"), block_bytes * SEGMENT_BLOCKS)).alias("segment", "bytes"),
    )
    return segments.select(
        *KEYS, "remaining", "segment", F.posexplode(_slices(F.col("bytes"), block_bytes)).alias("at", "block")
    ).select(
        *KEYS,
        (F.col("segment").cast("long") * SEGMENT_BLOCKS + F.col("at")).alias("position"),
        "remaining",
        F.shiftrightunsigned(F.xxhash64("block"), 64 - key_bits).alias("block_key"),
        "block",
    )


def _numbered(values: DataFrame) -> DataFrame:
    """The distinct rows, sorted within their partitions and numbered."""
    return values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(tables: RunTables, blocks: DataFrame) -> DataFrame:
    """(row keys, position, remaining, name).

    Names are looked up by a 64-bit key of the block.  Blocks whose keys clash
    are looked up by their content instead.
    """
    names = tables.save(_numbered(blocks.select("block", "block_key")).drop("block"), "block-names")
    clashing = tables.save(names.groupBy("block_key").count().filter("count > 1").select("block_key"), "clashing-keys")
    places = blocks.drop("block")
    if clashing.isEmpty():
        return places.join(names, "block_key").drop("block_key")
    alike = blocks.join(clashing, "block_key", "left_semi")
    own = _numbered(alike.select("block")).withColumn("name", -1 - F.col("name"))
    own = tables.save(own, "clashing-block-names")
    return (
        places.join(clashing, "block_key", "left_anti").join(names, "block_key").drop("block_key")
        .unionByName(alike.drop("block_key").join(own, "block").drop("block"))
    )


def text_identities(
    tables: RunTables, keyed: DataFrame, block_bytes: int = BLOCK_BYTES, key_bits: int = 64
) -> DataFrame:
    """(row keys, rounds, name): equal texts, and only those, agree in ``rounds`` and ``name``."""
    named = tables.save(_name_blocks(tables, _blocks(keyed, block_bytes, key_bits)), "names-0")
    finished, rounds = [], 0
    while True:
        single = named.filter("remaining = 1").select(*KEYS, F.lit(rounds).alias("rounds"), "name")
        finished.append(single.distinct())
        longer = named.filter("remaining > 1")
        if longer.isEmpty():
            break
        even = F.col("position") % 2 == 0
        pairs = longer.groupBy(
            *KEYS, F.floor(F.col("position") / 2).alias("position"), F.ceil(F.col("remaining") / 2).alias("remaining")
        ).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(NO_NEIGHBOUR)).alias("right"),
        )
        rounds += 1
        names = tables.save(_numbered(pairs.select("left", "right")), f"pair-names-{rounds}")
        named = tables.save(pairs.join(names, ["left", "right"]).drop("left", "right"), f"names-{rounds}")
    return reduce(DataFrame.unionByName, finished)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, key_bits: int = 64
) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` and the row keys.
    Of equal texts the row with the largest id stays; if a group has only null
    ids, its rows stay.  ``text_sha256`` is the lowercase hex digest of the text.
    """
    tables = RunTables(docs.sparkSession, "exact-duplicates")
    keyed = with_keys(docs, id_col, text_col)
    identities = text_identities(tables, keyed, block_bytes, key_bits)
    rows = keyed.select("doc_id", *KEYS, F.sha2("text", 256).alias("text_sha256"))
    rows = tables.save(rows.join(identities, KEYS), "rows")
    groups = rows.groupBy("rounds", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = tables.save(groups, "groups")  # one row per group, so the join below can split a hot one
    return tables.finish(
        rows.join(groups, ["rounds", "name"]).select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", *KEYS
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts; all columns stay as they are."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept")
    return keep_rows(docs, kept, id_col, text_col)


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole table."""
    return exact_duplicates(documents(spark, data_dir)).drop(*KEYS)
