"""Removal of long passages that occur more than once, in one or in many documents.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else.  Every such string, a window, contains an anchor: the position of
the smallest hash among its 64-byte pieces.  Equal windows have equal anchors at
the same place inside them, so only texts around equal anchors need comparing.

The comparison builds the order of all suffixes column by column.  The texts
around an anchor are lined up on it, and each round puts one more symbol in front
of every text: a stable sort by that symbol turns the order of the old suffixes
into the order of the new ones, and the common prefixes of neighbours follow from
those of the round before.  A window is repeated when a neighbour shares at least
``length`` symbols with it.  A round is a sequential pass over one column, so work
and memory grow with the text and not with its square.

Where the same text surrounds several occurrences of an anchor, only the first of them
is compared with others; the windows around the rest are known to be repeated.
Anchors with more than ``CROWDED`` different surroundings, as at the
edges of a passage that a third of all documents quote, are not gathered in one
task: blocks of their windows are compared by 128-bit hashes instead.  A block that
equals others as a whole is settled, and so is one whose windows' common bytes occur
nowhere else.  Only blocks in between, as across the edge of a passage, are split.

One occurrence of each window can be kept.  It is the first in the order of the row
keys and offsets.  All windows of a passage have the same order of occurrences, so a
passage stays whole in one document and goes from the others.  Of a text that repeats
itself, such as a row of dashes, one period stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchline.llm.common import KEYS, RunTables, arrow_schema, column_values, documents, row_keys, small, with_keys

LENGTH, PIECE = 400, 64
CROWDED = 8192
#: Neighbouring windows around crowded anchors that are compared at once, from round to round.
BLOCK_SIZES = (64, 16, 4, 1)
ROWS_AT_ONCE = 8192
#: Bytes hashed at once; a position must fit into POSITION_BITS.
SLAB, POSITION_BITS = 1 << 17, 18
MIX = np.uint64(0x9E3779B97F4A7C15)
ABSENT = 256

RUNS = f"{KEYS[0]} bigint, {KEYS[1]} bigint, start int, windows int, lead int, anchor bigint, content bigint"
CHUNKS = f"{KEYS[0]} bigint, {KEYS[1]} bigint, start int, windows int, lead int, anchor bigint, crowded boolean, bytes binary"
BLOCKS = f"{KEYS[0]} bigint, {KEYS[1]} bigint, start int, windows int, lead int, core binary, whole binary, bytes binary"
SPANS = f"{KEYS[0]} bigint, {KEYS[1]} bigint, start int, stop int"


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the PIECE bytes that start at each position, by doubling."""
    hashes, size = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while size < PIECE:
        left = hashes[:-size] ^ (hashes[:-size] >> np.uint64(29))
        left *= MIX
        left ^= left >> np.uint64(32)
        left += hashes[size:]
        hashes, size = left, 2 * size
    return hashes * MIX


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position on."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    until = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[: len(values) - width + 1], until[width - 1 : len(values)])


def _slabs(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts, or overlapping parts of long ones, in lots of at most SLAB bytes: (row, offset, part)."""
    lot, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), SLAB - length + 1):
            part = text[offset : offset + SLAB]
            if len(part) < length:
                continue
            if size + len(part) > SLAB:
                yield lot
                lot, size = [], 0
            lot.append((row, offset, part))
            size += len(part)
    if lot:
        yield lot


def anchored_runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows with one anchor: (row, start, windows, lead, anchor hash, content hash)."""
    for lot in _slabs(texts, length):
        buffer = b"".join(part for _, _, part in lot)
        begins = np.cumsum([0] + [len(part) for _, _, part in lot])
        hashes = piece_hashes(np.frombuffer(buffer, np.uint8))
        placed = hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        least = smallest_ahead(placed, length - PIECE + 1)
        for end in begins[1:-1]:  # windows that reach into the next text
            least[end - length + 1 : end] = np.iinfo(np.uint64).max
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        windows = np.diff(np.r_[first, len(least)])
        inside = least[first] != np.iinfo(np.uint64).max
        first, windows = first[inside], windows[inside]
        anchor = (least[first] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        view = memoryview(buffer)
        content = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (first + windows + length - 1).tolist())), np.uint64, len(first)
        )
        part = np.searchsorted(begins, first, side="right") - 1
        rows = np.array([row for row, _, _ in lot])[part]
        start = first - begins[part] + np.array([offset for _, offset, _ in lot])[part]
        yield rows, start, windows, anchor - first, hashes[anchor].view(np.int64), content.view(np.int64)


def find_runs(keyed: DataFrame, length: int) -> DataFrame:
    schema = arrow_schema(RUNS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            for rows, *values in anchored_runs(column_values(batch.column(2)), length):
                columns = [keys[0][rows], keys[1][rows], *values]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return keyed.select(*KEYS, "text").mapInArrow(work, RUNS)


def repeated_windows(
    chunks: list[bytes], lead: np.ndarray, windows: np.ndarray, length: int, place: np.ndarray | None = None
) -> np.ndarray:
    """For texts lined up on their anchors: which windows (columns) of each text (rows) another text has too.

    With ``place``, the order of the texts, only where that other text comes first.
    """
    anchor = length - PIECE
    width, count = anchor + length, len(chunks)
    table = np.full((count, width), ABSENT, np.uint16)
    for row, (chunk, before) in enumerate(zip(chunks, lead.tolist())):
        table[row, anchor - before : anchor - before + len(chunk)] = np.frombuffer(chunk, np.uint8)
    columns = np.ascontiguousarray(table.T)
    found = np.zeros((anchor + 1, count), bool)
    order = np.arange(count)
    #: Per suffix in order, the first column in which it differs from the one before it.
    differs = np.full((max(1, count.bit_length()), count), width, np.int16)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        # Between two texts that are neighbours now, the common prefix is the shortest of those passed over.
        gap = np.diff(moved)
        same = symbols[1:] == symbols[:-1]
        gap = np.where(same, gap, 1)
        power = np.frexp(gap)[1] - 1
        for level in range(1, int(power.max(initial=0)) + 1):
            half = 1 << level - 1
            differs[level, : count - half] = np.minimum(differs[level - 1, : count - half], differs[level - 1, half:])
        shortest = np.minimum(
            differs[power, np.where(same, moved[:-1] + 1, 0)], differs[power, np.where(same, moved[1:] + 1 - (1 << power), 0)]
        )
        differs[0, 1:] = np.where(same, shortest, column)
        differs[0, 0] = column
        if column <= anchor:
            alike = np.flatnonzero(differs[0, 1:] >= column + length)
            if place is None:
                found[column, order[alike]] = True
                found[column, order[alike + 1]] = True
            elif len(alike):
                new = np.ones(count, bool)
                new[alike + 1] = False
                first = np.minimum.reduceat(place[order], np.flatnonzero(new))
                found[column, order] = place[order] > first[np.cumsum(new) - 1]
    at = np.arange(anchor + 1)[:, None]
    return (found & (at >= anchor - lead) & (at < anchor - lead + windows)).T


def _compare(length: int, keep_first: bool):
    schema = arrow_schema(SPANS)

    def spans(part: pa.Table) -> pa.RecordBatch:
        lead, windows, start = (part.column(c).to_numpy() for c in ("lead", "windows", "start"))
        place = None
        if keep_first:
            place = np.empty(part.num_rows, np.int64)
            place[np.lexsort((start + lead, *(part.column(k).to_numpy() for k in reversed(KEYS))))] = np.arange(part.num_rows)
        found = repeated_windows(part.column("bytes").to_pylist(), lead, windows, length, place)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        shift = (start + lead - (length - PIECE))[row]
        columns = [part.column(k).to_numpy()[row] for k in KEYS] + [first + shift, stop + shift]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; all rows of an anchor are compared together."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                waiting.append(batch.slice(at, ROWS_AT_ONCE))
                if sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
                    rows = pa.Table.from_batches(waiting)
                    anchors = rows.column("anchor").to_numpy()
                    whole = int(np.searchsorted(anchors, anchors[-1]))
                    if whole:
                        yield spans(rows.slice(0, whole))
                    waiting = rows.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield spans(pa.Table.from_batches(waiting))

    return work


def _cut_chunks(texts_and_runs: DataFrame, length: int) -> DataFrame:
    schema = arrow_schema(CHUNKS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, runs = column_values(batch.column("text")), batch.column("runs")
            row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            flat = runs.flatten()
            start, windows, lead, anchor, crowded = (flat.field(i) for i in range(5))
            keys = [batch.column(k).to_numpy()[row] for k in KEYS]
            size = (windows.to_numpy() + length - 1).tolist()
            for at in range(0, len(row), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                chunks = [texts[r][s : s + n] for r, s, n in zip(row[part].tolist(), start[part].to_pylist(), size[part])]
                columns = [keys[0][part], keys[1][part], start[part], windows[part], lead[part], anchor[part], crowded[part], chunks]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return texts_and_runs.select(*KEYS, "text", "runs").mapInArrow(work, CHUNKS)


def _first(keep_first: bool) -> list[Column]:
    """Of equal windows, or runs of them, the one that is kept: an aggregate named ``first``, if any is."""
    return [F.min(F.struct(*KEYS, "start")).alias("first")] if keep_first else []


def _without_first(occurrences: DataFrame) -> DataFrame:
    if "first" not in occurrences.columns:
        return occurrences
    return occurrences.filter(F.struct(*KEYS, "start") != F.col("first")).drop("first")


def _settle(occurrences: DataFrame, keep_first: bool) -> DataFrame:
    """Which of the runs with equal bytes are ``repeated`` as a whole, and which one stays ``open`` to be compared with other runs."""
    leads = F.struct(*KEYS, "start") == F.col("first")
    repeated = ~leads if keep_first else F.col("copies") > 1
    return occurrences.withColumns({"repeated": repeated, "open": leads}).drop("copies", "first")


def _ranges(runs: DataFrame) -> DataFrame:
    return runs.select(*KEYS, "start", (F.col("start") + F.col("windows")).alias("stop"))


def _blocks(chunks: DataFrame, length: int, size: int) -> DataFrame:
    """The windows of each chunk in blocks of up to ``size`` whose starts lie in the same range before the anchor.

    ``core`` is a hash of the bytes that all windows of a full block share, ``whole`` one of all the block's bytes.
    """
    schema = arrow_schema(BLOCKS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *keys, start, windows, lead, data in zip(*(batch.column(c).to_pylist() for c in (*KEYS, "start", "windows", "lead", "bytes"))):
                first = 0
                while first < windows:
                    near = (lead - first) // size * size
                    far = min(near + size - 1, length - PIECE)
                    stop = min(windows, lead - near + 1)
                    core = xxhash.xxh3_128_digest(data[lead - near : lead - far + length], seed=near)
                    whole = data[first : stop + length - 1]
                    digest = xxhash.xxh3_128_digest(whole, seed=lead - first)
                    rows.append((*keys, start + first, stop - first, lead - first, core, digest, whole if size > 1 else b""))
                    first = stop
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return chunks.select(*KEYS, "start", "windows", "lead", "bytes").mapInArrow(work, BLOCKS)


def _compare_blocks(tables: RunTables, chunks: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of windows that occur more than once, found by hashes of ever smaller blocks of windows.

    Of blocks that are equal as a whole, only the first needs a closer look, and only if others share its core.
    """
    found = []
    for size in BLOCK_SIZES:
        blocks = tables.save(_blocks(chunks, length, size), "blocks")
        kinds = blocks.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("copies"), *_first(True))
        kinds = tables.save(kinds, "block-kinds")
        cores = kinds.groupBy("core").agg(F.sum("copies").alias("count"), (F.count(F.lit(1)) > 1).alias("mixed"))
        kinds = tables.save(kinds.join(cores.filter("count > 1").drop("count"), "core"), "shared-kinds")  # one row per kind, so the join can split a hot one
        blocks = _settle(blocks.join(kinds, ["core", "whole"]), keep_first).withColumn("open", F.col("open") & F.col("mixed"))
        blocks = tables.save(blocks.drop("core", "whole", "mixed"), "shared-blocks")
        found.append(_ranges(blocks.filter("repeated")))
        chunks = blocks.filter("open")
    return reduce(DataFrame.unionByName, found)


def repeated_spans(tables: RunTables, keyed: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """(row keys, starts, stops): per document the ranges of offsets at which repeated windows start.

    With ``keep_first``, the first occurrence of each window is not in them.
    """
    runs = tables.save(find_runs(keyed, length), "runs")
    shared = (
        runs.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("count"), F.min("content").alias("least"), F.max("content").alias("most"), *_first(keep_first))
        .filter("count > 1")
        .withColumn("alike", F.expr("least = most"))
        .drop("count", "least", "most")
    )
    shared = tables.save(shared, "shared-anchors")  # one row per anchor, so the join can split a hot one
    runs = tables.save(runs.join(shared, "anchor"), "shared-runs")
    mixed = runs.filter("NOT alike").select(*KEYS, "start", "windows", "lead", "anchor", "content")
    kinds = tables.save(mixed.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), *_first(True)), "kinds")
    mixed = tables.save(_settle(mixed.join(kinds, ["anchor", "content"]), keep_first).drop("content"), "settled-runs")
    crowded = kinds.groupBy("anchor").count().filter(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    wanted = mixed.filter("open").join(crowded, "anchor", "left").groupBy(*KEYS).agg(
        F.collect_list(F.struct("start", "windows", "lead", "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("runs")
    )
    chunks = tables.save(_cut_chunks(keyed.join(wanted, KEYS), length), "chunks")
    compared = chunks.filter("NOT crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length, keep_first), SPANS)
    spans = _ranges(_without_first(runs.filter("alike"))).unionByName(_ranges(mixed.filter("repeated"))).unionByName(compared)
    crowded = chunks.filter("crowded")
    if not crowded.isEmpty():
        spans = spans.unionByName(_compare_blocks(tables, crowded, length, keep_first))
    return spans.groupBy(*KEYS).agg(F.collect_set(F.struct("start", "stop")).alias("spans")).select(
        *KEYS, F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")
    )


def cut(text: bytes, starts: list[int], stops: list[int], length: int) -> tuple[bytes, int, int]:
    """The text without the windows that start in the given ranges, the number of bytes cut and of gaps."""
    kept, reach, gaps = [], 0, 0
    for first, stop in sorted(zip(starts, stops)):
        if first > reach or not gaps:
            gaps += 1
            kept.append(text[reach:first])
        reach = max(reach, stop + length - 1)
    kept = b"".join(kept) + text[reach:]
    return kept, len(text) - len(kept), gaps


def cut_repeated_passages(
    docs: DataFrame, length: int = LENGTH, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(row, cut): each document as a struct, and what is left of its text.

    ``cut`` has ``kept`` (bytes), ``n_removed`` and ``n_spans``.  Null text counts
    as empty.  Texts shorter than ``length`` bytes stay whole.  Rows that repeat an
    id and a text repeat all of its windows, so both lose them; with ``keep_first``
    they count as one, and both keep what is first there.
    """
    tables = RunTables(docs.sparkSession, "repeated-passages")
    spans = tables.finish(repeated_spans(tables, with_keys(docs, id_col, text_col), length, keep_first))

    columns = [F.col(f"`{c}`") for c in docs.columns]
    whole = docs.select(F.struct(*columns).alias("row"), *row_keys(id_col, text_col)).join(spans, KEYS, "left")
    result = T.StructType().add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    schema = T.StructType().add("row", docs.schema).add("cut", result)
    text_at = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            row, starts, stops = batch.columns
            texts = column_values(row.flatten()[text_at].cast(pa.string()))
            found = [cut(t or b"", a.as_py() or [], b.as_py() or [], length) for t, a, b in zip(texts, starts, stops)]
            parts = [pa.array(c, kind) for c, kind in zip(zip(*found), (pa.binary(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([row, pa.StructArray.from_arrays(parts, ["kept", "n_removed", "n_spans"])], ["row", "cut"])

    return whole.select("row", "starts", "stops").mapInArrow(work, schema)


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all but one occurrence of each repeated passage cut out of their text.

    Documents of which nothing is left go; empty ones stay as they are.  Bytes of
    a character that was cut in two are left out.
    """
    left = cut_repeated_passages(docs, length, True, id_col, text_col).filter("cut.n_removed = 0 OR length(cut.kept) > 0")
    text = F.when(F.col("cut.n_removed") == 0, F.col("row")[text_col]).otherwise(_readable("cut.kept"))
    return left.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def _readable(data: str):
    """Bytes as text, without the halves of split characters."""
    return F.regexp_replace(F.make_valid_utf8(F.col(data).cast("string")), "�", "")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cutting repeated 400-byte strings removes from each document."""
    kept = F.col("cut.kept")
    return cut_repeated_passages(documents(spark, data_dir)).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.length(kept) + F.col("cut.n_removed")).cast("long").alias("n_bytes"),
        F.col("cut.n_removed").alias("n_removed"),
        F.col("cut.n_spans").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
