"""WARC archives: writing, reading, and a fixity audit of replicas with Merkle trees.

An audit hashes every archive file of a replica in ordered offset ranges.  The
ranges are the leaves of a tree: each node hashes its children, file by file, then
groups of files, up to one root per replica.  Replicas are compared from the root
down, and only below nodes that differ, so agreeing parts cost one comparison.
The records of the files with such ranges are then hashed one by one in both
replicas and matched by their ids, wherever they stand, so that neither an intact
neighbour of a damaged record nor one that merely moved counts as damaged.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm.common import RunTables, arrow_schema, column_values, small

RANGE_BYTES, FAN_OUT = 4096, 64
INFLATED_AT_ONCE = 1 << 12
LINE_END = "\r\n"
RECORD_START = re.compile(rb"WARC/\d+\.\d+\r\n")
RECORD_END = b"\r\n\r\n"
MEMBER_START = b"\x1f\x8b\x08"
#: What Spark's writers add to the names of files, different for each run.
RUN_ID = r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(-c\d+)?"


def write_archive(records: DataFrame, folder: str, compressed: bool = False) -> None:
    """Write (record_id, uri, content) rows as WARC files, one per partition, gzipped if asked for.

    Each record is a gzip member of its own, so readers can go on after a damaged one.
    Null contents and addresses are written as empty.
    """
    content = F.coalesce(F.col("content"), F.lit(""))
    head = [
        "WARC/1.0", "WARC-Type: resource",
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("uri", F.lit("")), r"\s", "")),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")),
        "",
    ]
    lines = [F.lit(x) if isinstance(x, str) else x for x in head]
    whole = records.select(F.concat_ws(LINE_END, *lines, content, F.lit("")).alias("value"))
    if compressed:
        packed = whole.select(F.concat("value", F.lit(LINE_END)).alias("value")).mapInArrow(_members, "value binary")
        # The text writer puts a separator after each row: here the zero byte with which every member ends.
        packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(folder)
    else:
        whole.write.option("lineSep", LINE_END).text(folder)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row as a gzip member without its last byte, which is always zero."""
    for batch in small(batches):
        packed = []
        for data in column_values(batch.column(0)):
            member = gzip.compress(data, compresslevel=1, mtime=0)
            # The last byte belongs to the size; where it is not zero, an empty member follows.
            packed.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])


def _inflate_member(data: memoryview) -> tuple[bytes, int]:
    """What a member holds, as far as it is whole, and where the next one starts; 0 if it is damaged."""
    out, member = [], zlib.decompressobj(wbits=31)
    try:
        for start in range(0, len(data), INFLATED_AT_ONCE):
            part = data[start : start + INFLATED_AT_ONCE]
            out.append(member.decompress(part))
            if member.eof:
                return b"".join(out), start + len(part) - len(member.unused_data)
    except zlib.error:
        pass
    return b"".join(out), 0


def inflate(data: bytes) -> bytes:
    """The content of gzip members one after the other; after a damaged one, reading goes on at the next."""
    out, at, view = [], 0, memoryview(data)
    while 0 <= at < len(data):
        content, size = _inflate_member(view[at:])
        out.append(content)
        at = at + size if size else data.find(MEMBER_START, at + 1)
    return b"".join(out)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, content) of a replica's files, as stored.

    Names lose the run id that Spark's writers add, so that replicas written apart agree.
    """
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), RUN_ID, "")
    return spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder).select(name.alias("file"), "content")


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(file, content), gzipped files inflated, one in memory at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            data = batch.column(1)[i].as_py()
            yield batch.column(0)[i].as_py(), inflate(data) if data.startswith(b"\x1f\x8b") else data


def parse_records(data: bytes) -> Iterator[tuple[int, int, str, str, bytes]]:
    """(offset, length, record id, address, content) of each record.

    A record that does not end where its length says reaches to the next start of one.
    """
    found = RECORD_START.search(data)
    while found:
        at = found.start()
        head = data.find(b"\r\n\r\n", at)
        fields = dict(re.findall(rb"(?m)^([\w-]+): ([^\r]*)", data[at:head])) if head > 0 else {}
        if not fields.get(b"Content-Length", b"").isdigit():
            found = RECORD_START.search(data, found.end())
            continue
        begin = head + 4
        end = min(begin + int(fields[b"Content-Length"]), len(data))
        stop = end + len(RECORD_END)
        found = RECORD_START.match(data, stop)
        if not found and stop != len(data):
            found = RECORD_START.search(data, begin)
        if data[end:stop] != RECORD_END:
            end = stop = found.start() if found else len(data)
        record = re.sub(r"^<urn:record:|>$", "", fields.get(b"WARC-Record-ID", b"").decode("utf-8", "replace"))
        yield at, stop - at, record, fields.get(b"WARC-Target-URI", b"").decode("utf-8", "replace"), data[begin:end]


def read_records(files: DataFrame) -> DataFrame:
    """(file, offset, length, record_id, uri, hash, copy) of every record.

    ``hash`` covers the whole record; ``copy`` counts equal records of a file from 0.
    """
    kind = "file string, offset bigint, length bigint, record_id string, uri string, hash string, copy bigint"
    schema = arrow_schema(kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, data in _contents(batches):
            view, seen, rows = memoryview(data), Counter(), []
            for at, length, record, uri, _ in parse_records(data):
                digest = sha256(view[at : at + length]).hexdigest()
                rows.append((file, at, length, record, uri, digest, seen[digest]))
                seen[digest] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 7, schema)], schema=schema)

    return files.select("file", "content").mapInArrow(work, kind)


def _leaves(files: DataFrame) -> DataFrame:
    """(file, number, hash) of every range; an empty file is one empty range."""
    kind, size = "file string, number bigint, hash string", RANGE_BYTES
    schema = arrow_schema(kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, data in _contents(batches):
            view = memoryview(data)
            hashes = [sha256(view[at : at + size]).hexdigest() for at in range(0, max(1, len(data)), size)]
            columns = [[file] * len(hashes), range(len(hashes)), hashes]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return files.mapInArrow(work, kind)


def _parents(nodes: DataFrame, parent: list[Column]) -> DataFrame:
    children = F.array_sort(F.collect_list(F.struct("file", "number", "hash")))
    return nodes.groupBy(*parent).agg(F.sha2(F.to_json(children), 256).alias("hash"))


def merkle_tree(tables: RunTables, files: DataFrame, heights: int | None = None) -> list[DataFrame]:
    """Levels of (file, number, hash), leaves first, root last.

    ``number`` counts a file's nodes from its start.  Above the files, nodes are named
    by the first digits of a hash of the file names below them.
    """
    levels = [tables.save(_leaves(files), "ranges")]
    most = levels[0].agg(F.max("number")).first()[0] or 0
    while most > 0 or (heights is not None and len(levels) < heights):
        above = _parents(levels[-1], [F.col("file"), F.floor(F.col("number") / FAN_OUT).alias("number")])
        levels.append(tables.save(above, f"nodes-{len(levels)}"))
        most //= FAN_OUT
    for digits in (4, 2, 0):
        name = F.substring(F.sha2(F.col("file"), 256), 1, digits) if digits == 4 else F.substring("file", 1, digits)
        levels.append(tables.save(_parents(levels[-1], [name.alias("file"), F.lit(0).cast("long").alias("number")]), f"groups-{digits}"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    other = theirs.withColumnRenamed("hash", "other")
    return ours.join(other, ["file", "number"], "full").filter(~F.col("hash").eqNullSafe(F.col("other")))


def damaged_ranges(tables: RunTables, ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(file, number, state) of the ranges in which two replicas differ: changed, missing or added."""
    first = merkle_tree(tables, ours)
    second = merkle_tree(tables, theirs, len(first) - 3)
    if len(second) > len(first):  # the other replica has a longer file
        first = merkle_tree(tables, ours, len(second) - 3)
    found = _differing(first[-1], second[-1])
    for depth in range(len(first) - 2, -1, -1):
        found = tables.save(found.select(F.col("file").alias("above"), F.col("number").alias("number_above")), f"differing-{depth + 1}")
        above = F.floor(F.col("number") / FAN_OUT) if depth < len(first) - 4 else F.lit(0)
        digits = len(first) - 2 - depth
        name = {0: F.lit(""), 1: F.substring("file", 1, 2), 2: F.substring(F.sha2(F.col("file"), 256), 1, 4)}.get(digits, F.col("file"))
        below = [
            level[depth].withColumns({"above": name, "number_above": above.cast("long")}).join(found, ["above", "number_above"], "left_semi")
            for level in (first, second)
        ]
        found = _differing(*(b.select("file", "number", "hash") for b in below))
    state = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return found.select("file", "number", state.alias("state"))


def audit(spark: SparkSession, intact: str, replica: str) -> DataFrame:
    """The records of the intact replica that the other one has damaged or lost, and what only that one has.

    One row per record: ``file, offset, length, record_id, uri, state, n_ranges``.
    ``state`` is ``changed`` if the replica's file has another record of that id, else
    ``missing``; ``n_ranges`` counts the differing ranges that the record overlaps.
    Ranges past the end of the intact file, or in a file that only the replica has, give
    one row per file with state ``added`` and no record.  So do, with their own state, the
    ranges of a file that differs though all its records are whole, as with data between
    them.  Replicas that agree, and empty ones, give no rows.
    """
    tables = RunTables(spark, "archive-audit")
    ours, theirs = archive_files(spark, intact), archive_files(spark, replica)
    ranges = tables.save(damaged_ranges(tables, ours, theirs), "damaged")
    files = ranges.filter("state != 'added'").select("file").distinct()
    first, second = (tables.save(read_records(side.join(files, "file", "left_semi")), "records") for side in (ours, theirs))
    same = ["file", "record_id", "hash", "copy"]
    others = second.join(first, same, "left_anti").select("file", "record_id", F.lit("changed").alias("state")).distinct()
    touched = F.sequence(F.floor(F.col("offset") / RANGE_BYTES), F.floor((F.col("offset") + F.col("length") - 1) / RANGE_BYTES))
    damaged = (
        first.join(second, same, "left_anti")
        .withColumn("number", F.explode(touched)).join(ranges.select("file", "number"), ["file", "number"])
        .groupBy("file", "offset", "length", "record_id", "uri").agg(F.count(F.lit(1)).alias("n_ranges"))
        .join(others, ["file", "record_id"], "left")
        .select("file", "offset", "length", "record_id", "uri", F.coalesce("state", F.lit("missing")).alias("state"), "n_ranges")
    )
    damaged = tables.save(damaged, "damaged-records")
    added = ranges.filter("state = 'added'")
    unexplained = ranges.filter("state != 'added'").join(damaged, "file", "left_anti")
    without_record = added.unionByName(unexplained).groupBy("file", "state").agg(F.count(F.lit(1)).alias("n_ranges"))
    return tables.finish(damaged.unionByName(without_record, allowMissingColumns=True))
