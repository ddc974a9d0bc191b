"""How long each book's line takes to follow a move of the market.

The market's line of a game is the median of all books' current lines, so it can change
with every quote.  Following it needs each game's quotes in order, while one game may
hold a large share of them all.  Three steps keep that bounded:

1. Quotes are reduced to each book's line changes, with the change that comes next.
2. A game with many quotes is cut into slices of time with about ``SLICE_ROWS`` quotes.
   What a slice needs from outside, each book's line when it begins, is repeated in it,
   and the next change is known from step 1, even when it lies in a later slice.
3. Each slice is replayed alone.  It gives one small row per book, which are added up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchline.functions.columns import micros_since_epoch
from matchline.operators.quotes import usable_pre_game

SLICE_ROWS = 100_000
BEFORE_ALL = -(2**62)
MOVES = "book_id bigint, moves_behind bigint, followed bigint, latency_us bigint"


def _sliced(lines: DataFrame, slice_rows: int) -> DataFrame:
    """The lines with ``slice``: which part of its game's time a line belongs to."""
    sizes = lines.groupBy("game_id").count().where(F.col("count") > slice_rows)
    largest = sizes.agg(F.max("count")).first()[0]
    if largest is None:
        return lines.withColumn("slice", F.lit(0))
    parts = -(-largest // slice_rows)
    edges = F.percentile_approx("at", [i / parts for i in range(1, parts)], 100 * parts)
    crowded = lines.join(sizes.select("game_id"), "game_id", "left_semi").groupBy("game_id").agg(edges.alias("edges"))
    return lines.join(crowded, "game_id", "left").withColumn(
        "slice", F.when(F.col("edges").isNull(), 0).otherwise(F.size(F.filter("edges", lambda edge: edge < F.col("at"))))
    ).drop("edges")


def line_changes(quotes: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(game_id, book_id, slice, at, line, next_slice, next_at, next_line): each book's line while it holds.

    ``at`` is in microseconds.  Quotes of one instant count as the one with the greatest id.
    """
    lines = usable_pre_game(quotes).groupBy("game_id", "book_id", micros_since_epoch(F.col("quoted_at")).alias("at")).agg(
        F.max_by("spread_home", "quote_id").alias("line")
    )
    lines = _sliced(lines.checkpoint(), slice_rows)
    book, part = Window.partitionBy("game_id", "book_id").orderBy("slice"), Window.partitionBy("game_id", "book_id", "slice").orderBy("at")
    whole = ["game_id", "book_id", "slice"]

    last = lines.groupBy(*whole).agg(F.max_by("line", "at").alias("last"))
    before = last.select(*whole, F.lag("last").over(book).alias("before"))
    earlier = F.coalesce(F.lag("line").over(part), F.col("before"))
    changes = lines.join(before, whole).withColumn("earlier", earlier).where(~F.col("line").eqNullSafe(F.col("earlier"))).drop("before", "earlier")

    first = changes.groupBy(*whole).agg(F.min(F.struct("at", "line", "slice")).alias("first"))
    later = first.select(*whole, F.lead("first").over(book).alias("later"))
    following = F.coalesce(F.lead(F.struct("at", "line", "slice")).over(part), F.col("later"))
    return changes.join(later, whole).withColumn("next", following).select(
        *whole, "at", "line", F.col("next.slice").alias("next_slice"), F.col("next.at").alias("next_at"), F.col("next.line").alias("next_line")
    )


def _median(ordered: list[float]) -> float:
    half = len(ordered) // 2
    return ordered[half] if len(ordered) % 2 else (ordered[half - 1] + ordered[half]) / 2


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replays slice after slice, rows in order: how often each book was behind a move, and how it followed."""
    totals: dict[int, list[int]] = {}
    books: dict[int, tuple] = {}
    ordered: list[float] = []
    part, moment, market = None, None, None

    def settle() -> None:
        """Compare the market after an instant with the one before it."""
        nonlocal market
        now = _median(ordered)
        if market is not None and now != market:
            way = 1 if now > market else -1
            for book, (line, next_at, next_line) in books.items():
                if (now - line) * way > 0:
                    found = totals.setdefault(book, [0, 0, 0])
                    found[0] += 1
                    if next_line is not None and (next_line - line) * way > 0:
                        found[1] += 1
                        found[2] += next_at - moment
        market = now

    for batch in batches:
        for game, piece, at, book, line, next_at, next_line in zip(*(column.to_pylist() for column in batch.columns)):
            if ordered and ((game, piece) != part or at != moment):
                settle()
            if (game, piece) != part:
                books, ordered, part, market = {}, [], (game, piece), None
            if book in books:
                del ordered[bisect_left(ordered, books[book][0])]
            insort(ordered, line)
            books[book], moment = (line, next_at, next_line), at
    if ordered:
        settle()
    rows = [(book, *found) for book, found in totals.items()]
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
    yield pa.RecordBatch.from_arrays(columns, ["book_id", "moves_behind", "followed", "latency_us"])


def book_line_latency(quotes: DataFrame, books: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per book how often the market moved past its line, how often it followed, and after how many seconds."""
    changes = line_changes(quotes, slice_rows).checkpoint()
    ends = changes.groupBy("game_id").agg(F.max("slice").alias("end"))
    until = F.coalesce("next_slice", "end")
    held = ["book_id", "line", "next_at", "next_line"]
    carried = changes.join(ends, "game_id").where(until > F.col("slice")).select(
        # Carried lines hold when the slice begins: they share one instant before all others.
        "game_id", F.explode(F.sequence(F.col("slice") + 1, until)).alias("slice"), F.lit(BEFORE_ALL).alias("at"), *held
    )
    rows = changes.select("game_id", "slice", "at", *held).unionByName(carried)
    in_order = rows.repartition("game_id", "slice").sortWithinPartitions("game_id", "slice", "at")
    moves = in_order.mapInArrow(_replay, MOVES)
    totals = moves.groupBy("book_id").agg(*(F.sum(c).alias(c) for c in ("moves_behind", "followed", "latency_us")))
    names = books.select("book_id", "book_name")
    mean = F.when(F.col("followed") > 0, F.col("latency_us") / 1e6 / F.col("followed"))
    return totals.join(names, "book_id", "left").select("book_id", "book_name", "moves_behind", "followed", mean.alias("mean_latency_s"))
