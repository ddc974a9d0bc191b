import pytest
from pyspark.sql import types as T

ODD_TEXTS = [None, "", " ", "a", "a", "\n\n", "Ünïcödé   x", "x" * 9000, "word " * 3000, "tab\tand\x0bvt", "\U0001f600 ̸ é"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with the columns of the documents table and two that operators use themselves."""
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
            T.StructField("n_chars", T.LongType()), T.StructField("name", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )

    def make(pairs, parts=4):
        rows = [(i, t, "en", None, len(t or ""), "name", 1) for i, t in pairs]
        return spark.createDataFrame(rows, schema).repartition(parts)

    return make


@pytest.fixture(scope="session")
def odd_pairs():
    """Made-up rows with null and repeated ids, null, empty, repeated and long texts."""
    pairs = list(enumerate(ODD_TEXTS))
    return pairs + [(None, "a"), (None, None), (3, "a"), (3, "other text"), (2, " ")]
