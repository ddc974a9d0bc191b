"""Ranked lexical search of a whole corpus for a set of queries, by blocks of posting lists.

The corpus is cut into segments of a bounded size, and each has one posting list per
query term.  A list is clustered: documents with similar terms follow each other, and
every few of them form a block.  A block's summary is the greatest score that each term
has in any of its documents, so the sum over a query's terms bounds the score of all of
them.  A block is skipped only when that bound cannot reach the results found so far,
hence nothing is missed.

Tasks search their segments one after the other and carry the best results along, so
late segments skip nearly everything, and each task hands on only its best documents.
A segment's blocks live in the task that searches them; what is stored between the two
passes is one row per document with its counts of query terms.

A query's weight of a term and a document's length norm are whole numbers, and so are
the scores: results do not depend on how the corpus is dealt out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from matchline.llm.common import RunTables, arrow_schema, documents, map_batches, whole_text
from matchline.sources.tables import read_table

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII.
BETWEEN_TERMS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
#: Queries searched in one pass; their terms are handed to every task.
QUERIES_AT_ONCE = 1000
#: Documents x query terms held in memory by one task.
CELLS = 1 << 23
BLOCK, BLOCKS_AT_ONCE = 64, 8
SCALE, FLAT, SLOPE = 10**9, 10, 90

VECTORS = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
FOUND = "query int, doc_id bigint, score bigint"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in their order; only A-Z are lower-cased."""
    return text.lower().translate(BETWEEN_TERMS).split()


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    def work(batch: dict[str, list]) -> dict[str, list]:
        out = {"doc_id": batch["doc_id"], "length": [], "terms": [], "counts": []}
        for text in batch["text"]:
            words = terms_of(text)
            found = Counter(map(vocabulary.get, words))
            found.pop(None, None)
            out["length"].append(len(words))
            out["terms"].append(list(found))
            out["counts"].append(list(found.values()))
        return out

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text")), work, VECTORS)


def by_likeness(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which similar points are close: halves are split off along the widest direction."""
    done, waiting = [], [np.arange(len(points))]
    while waiting:
        part = waiting.pop()
        if len(part) <= leaf:
            done.append(part)
            continue
        away = points[part] - points[part].mean(axis=0)
        direction = away[np.argmax((away**2).sum(axis=1))]
        part = part[np.argsort(away @ direction, kind="stable")]
        waiting += [part[len(part) // 2 :], part[: len(part) // 2]]
    return np.concatenate(done)


class Segment:
    """Posting lists of a few thousand documents, in blocks of similar ones with their summaries."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, scores: np.ndarray, documents: int, vocabulary: int):
        self.scores = np.zeros((documents, vocabulary), np.int64)
        self.scores[rows, terms] = scores
        # Summaries are rounded up to 16 bits, so a bound is never below a true score.
        self.step = max(1, -(-int(scores.max(initial=0)) // 65535))
        rounded = (-(-self.scores // self.step)).astype(np.uint16)
        axes = np.random.default_rng(0).choice(np.float32([-1, 1]), (vocabulary, 16))
        points = rounded.astype(np.float32) @ axes
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        place = np.empty(documents, np.int64)
        place[by_likeness(points, BLOCK // 2)] = np.arange(documents)

        in_lists = np.lexsort((place[rows], terms))
        self.members = rows[in_lists]
        lists = np.searchsorted(terms[in_lists], np.arange(vocabulary + 1))
        sizes = -(-np.diff(lists) // BLOCK)
        #: First block of each term, and where each block's members start.
        self.first = np.r_[0, np.cumsum(sizes)]
        self.starts = np.r_[np.repeat(lists[:-1], sizes) + (np.arange(self.first[-1]) - np.repeat(self.first[:-1], sizes)) * BLOCK, len(rows)]
        self.summaries = np.empty((self.first[-1], vocabulary), np.uint16)
        for block, (start, stop) in enumerate(zip(self.starts[:-1].tolist(), self.starts[1:].tolist())):
            np.max(rounded[self.members[start:stop]], axis=0, out=self.summaries[block])

    def search(self, query: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of every document that could be among the ``k`` best, given that ``least`` is needed."""
        blocks = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in query])
        bounds = self.summaries[np.ix_(blocks, query)].sum(axis=1, dtype=np.int64) * self.step
        order = np.argsort(-bounds, kind="stable")
        blocks, bounds = blocks[order], bounds[order]
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(blocks), BLOCKS_AT_ONCE):
            if bounds[at] < max(least, 1):
                break
            lot = blocks[at : at + BLOCKS_AT_ONCE]
            members = [self.members[a:b] for a, b in zip(self.starts[lot], self.starts[lot + 1])]
            new = np.setdiff1d(np.concatenate(members), rows)
            rows, scores = np.r_[rows, new], np.r_[scores, self.scores[np.ix_(new, query)].sum(axis=1)]
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        return rows, scores


def _search_segments(queries: list[np.ndarray], weights: np.ndarray, counted: int, total: int, k: int):
    schema, vocabulary = arrow_schema(FOUND), len(weights)
    at_once = max(BLOCK, CELLS // vocabulary)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, min(at_once, 256)):
                part = batch.slice(start, min(at_once, 256))
                if size + part.num_rows > at_once:
                    yield pa.Table.from_batches(waiting)
                    waiting, size = [], 0
                waiting.append(part)
                size += part.num_rows
        if waiting:
            yield pa.Table.from_batches(waiting)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none, none)] * len(queries)  # score, id is null, id
        for table in segments(batches):
            table = table.combine_chunks()
            ids = table.column("doc_id")
            missing, ids = ids.is_null().to_numpy(), ids.fill_null(0).to_numpy()
            norms = np.array([FLAT + SLOPE * n * counted // total for n in table.column("length").to_pylist()])
            terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
            rows = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            scores = weights[terms] * (SCALE * counts // (1000 * counts + 8 * norms[rows]))
            segment = Segment(rows, terms, scores, len(ids), vocabulary)
            for i, query in enumerate(queries):
                least = int(best[i][0][-1]) if len(best[i][0]) == k else 0
                found, score = segment.search(query, least, k)
                columns = [np.r_[a, b] for a, b in zip(best[i], (score, missing[found], ids[found]))]
                order = np.lexsort((columns[2], columns[1], -columns[0]))[:k]
                best[i] = tuple(c[order] for c in columns)
        for i, (score, missing, ids) in enumerate(best):
            keep = score > 0
            columns = [np.full(keep.sum(), i), pa.array(ids[keep], pa.int64(), mask=missing[keep].astype(bool)), score[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, np.ndarray) else c for c, f in zip(columns, schema)], schema=schema)

    return work


def _search(tables: RunTables, docs: DataFrame, lot: list[Row], k: int, id_col: str, text_col: str) -> DataFrame:
    """(item_id, query, doc_id, score): the best documents of every task for each query of the lot."""
    words = [sorted(set(terms_of((item.text or "").encode()))) for item in lot]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    vectors = tables.save(_count_terms(docs, vocabulary, id_col, text_col), "term-counts")
    counted, total = vectors.filter("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count  # one row per query term
    weights = np.array([math.floor(1000 * math.log((2 * counted + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    asked = [(i, [vocabulary[w] for w in found]) for i, found in enumerate(words) if found]
    spark = docs.sparkSession
    names = spark.createDataFrame([(at, lot[i].item_id) for at, (i, _) in enumerate(asked)], "query int, item_id bigint")
    if not asked or not total:
        return names.limit(0).selectExpr("item_id", "query", "0L AS doc_id", "0L AS score")
    work = _search_segments([np.array(terms) for _, terms in asked], weights, counted, total, k)
    found = tables.save(vectors.filter(F.size("terms") > 0).mapInArrow(work, FOUND), "found")
    return found.join(F.broadcast(names), "query").select("item_id", "query", "doc_id", "score")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents above score 0 for each row of ``queries``.

    ``queries`` has ``item_id`` and ``text``; any number of rows is searched, a bounded lot at a time.
    Ids are integers.  Equal scores rank by ascending id, null ids last.  Null and empty texts have no
    terms: such documents are never found, and such queries find nothing.  Documents that repeat an id
    are ranked one by one, and so are queries that repeat an item.
    """
    tables = RunTables(docs.sparkSession, "ranked-search")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    out = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    for lot in batched(rows.toLocalIterator(), QUERIES_AT_ONCE):
        found = _search(tables, docs, list(lot), k, id_col, text_col).withColumn("rank", F.row_number().over(order))
        out = out.unionByName(found.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return tables.finish(out)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where a corpus holds benchmark text."""
    return search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), k=10)
