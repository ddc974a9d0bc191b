"""Helpers shared by the corpus operators.

Row keys
    Documents may arrive with null or repeated ids, so rows are matched by two
    64-bit hashes, one of the id and one of the text.  Rows that agree in both
    are copies of one row and get the same result.

Run tables
    Intermediate results that are read more than once are written below the
    cluster's shared checkpoint folder, so a lost executor costs a re-read and
    not a recomputation, and removed when the operator has its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchline.session import ensure_checkpoint_dir
from matchline.sources.tables import read_table, run_dir

ID_KEY, TEXT_KEY = "_id_key", "_text_key"
KEYS = [ID_KEY, TEXT_KEY]
ROWS_AT_ONCE = 256


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def whole_text(text_col: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def row_keys(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    return [F.xxhash64(id_col).alias(ID_KEY), F.xxhash64(whole_text(text_col)).alias(TEXT_KEY)]


def with_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their row keys added; only the id and the text are kept."""
    return docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"), *row_keys(id_col, text_col))


def fold(id_col: str, folds: int) -> Column:
    """A fold number that depends on the id alone; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % folds


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose row keys are in ``kept``, in their own columns.

    Rows that repeat both id and text cannot be told apart; one of them stays.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    id_key, text_key = row_keys(id_col, text_col)
    whole = docs.select(F.struct(*columns).alias("_row"), id_key, text_key)
    counts = kept.groupBy(*KEYS).count()
    once = whole.join(counts.filter("count = 1").select(*KEYS), KEYS, "left_semi")
    repeated = counts.filter("count > 1").select(*KEYS)
    if not repeated.isEmpty():
        once = once.unionByName(whole.join(repeated, KEYS, "left_semi").dropDuplicates(KEYS))
    return once.select("_row.*")


class RunTables:
    """Parquet tables of one run, below the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.folder = run_dir(spark, job)
        self.made: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written rows."""
        path = f"{self.folder}/{len(self.made):03d}-{name}"
        df.write.parquet(path)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Checkpoint the result, then remove this run's tables."""
        result = result.checkpoint()
        self.remove()
        return result

    def remove(self) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(conf).delete(folder, True)
        self.made = []


def ranked(tables: RunTables, rows: DataFrame, order: list[str], group: tuple[str, ...] = ()) -> DataFrame:
    """The rows with ``rank``, their place by ``order`` from 0 within ``group``, and ``size``, the group's rows.

    The rows are dealt out by ranges of their order, so a group of any size is spread over many
    tasks; only the counts per range are added up in one place.  ``group`` must have no nulls.
    """
    ranges = tables.save(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_count"))
    whole = Window.partitionBy(*(group or (F.lit(0),)))
    places = counts.select(
        "_range", *group,
        (F.sum("_count").over(whole.orderBy("_range")) - F.col("_count")).alias("_before"),
        F.sum("_count").over(whole).alias("size"),
    )
    inside = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order)) - 1
    return (
        ranges.withColumn("_inside", inside).join(places, ["_range", *group])
        .withColumn("rank", F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before")
    )


ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a flat DDL schema such as ``"doc_id bigint, score double"``."""
    fields = (part.split() for part in schema.split(","))
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields])


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only a few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def map_batches(df: DataFrame, work: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``work`` to Arrow batches handed over as column lists (strings as UTF-8 bytes)."""
    names, arrow = df.columns, arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            out = work({n: column_values(batch.column(i)) for i, n in enumerate(names)})
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def column_values(column: pa.Array) -> list:
    """Python values; strings come as their bytes, which most text work needs."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    elif pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    return column.to_pylist()


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column one after the other, few of them in memory."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        yield from column_values(column.slice(start, ROWS_AT_ONCE))
