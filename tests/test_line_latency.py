import random
import statistics
from datetime import datetime, timedelta

import pytest

from matchline.operators.line_latency import book_line_latency
from matchline.plans import market

QUOTE = "quote_id long, game_id string, book_id long, quoted_at timestamp_ntz, in_play boolean, status string, spread_home double"


def brute_force(quotes):
    """book -> (moves behind, followed, mean latency), looking at every book at every instant."""
    games, totals = {}, {}
    for q in quotes:
        if q[5] == "open" and not q[4] and q[6] is not None and abs(q[6]) <= 60:
            games.setdefault(q[1], {}).setdefault(q[3], {}).setdefault(q[2], []).append((q[0], q[6]))
    for instants in games.values():
        states, lines = [], {}
        for at in sorted(instants):
            lines = lines | {book: max(found)[1] for book, found in instants[at].items()}
            states.append((at, lines, statistics.median(lines.values())))
        for i in range(1, len(states)):
            at, lines, now = states[i]
            way = now - states[i - 1][2]
            for book, line in lines.items():
                if way * (now - line) > 0:
                    change = next(((t, later[book] - line) for t, later, _ in states[i + 1 :] if later[book] != line), None)
                    found = totals.setdefault(book, [0, []])
                    found[0] += 1
                    if change and change[1] * way > 0:
                        found[1].append((change[0] - at).total_seconds())
    return {b: (n, len(s), pytest.approx(statistics.mean(s)) if s else None) for b, (n, s) in totals.items()}


def found(df):
    return {r.book_id: (r.moves_behind, r.followed, r.mean_latency_s) for r in df.collect()}


@pytest.mark.parametrize("slice_rows", [100_000, 40])
def test_matches_brute_force(spark, slice_rows):
    """Made-up quotes of one busy game and some quiet ones, with repeats, ties, glitches and suspended lines."""
    rng, start = random.Random(8), datetime(2024, 1, 1)
    quotes = [
        (i, rng.choice(["busy"] * 5 + ["q1", "q2", "q3"]), rng.randrange(7), start + timedelta(seconds=rng.randrange(400)), rng.random() < 0.05,
         rng.choice(["open"] * 9 + ["suspended"]), rng.choice([None, 99.5, *(x / 2 for x in range(-6, 7))]))
        for i in range(700)
    ]
    quotes += quotes[:50]
    books = spark.createDataFrame([(b, f"Book {b}") for b in range(6)], "book_id long, book_name string")
    df = book_line_latency(spark.createDataFrame(quotes, QUOTE), books, slice_rows)
    assert found(df) == brute_force(quotes)
    assert {r.book_id: r.book_name for r in df.collect()} == {b: f"Book {b}" if b < 6 else None for b in range(7)}


def test_sample_tables(spark, data_root):
    sf = f"{data_root}/sf0.001"
    columns = [c.split()[0] for c in QUOTE.split(", ")]
    quotes = [tuple(r) for r in spark.read.parquet(f"{sf}/line_quotes.parquet").select(*columns).collect()]
    assert found(market.book_line_latency(spark, sf)) == brute_force(quotes)
