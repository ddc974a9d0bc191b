"""From a table of raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  The stages run in
this order because the cheap ones come first and each makes the next one's input
smaller: unreadable documents, copies, near copies, passages that documents share.
The last stage tokenises what is left and places it in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.llm import exact_dedup, language_id, packing, passage_dedup, simhash_dedup
from matchline.llm.common import RunTables, documents

#: Less than fifty words take, so that passages of that length are found.
PASSAGE_BYTES = 200


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognised language; the profiles come from the documents' own labels.

    Documents of which none has a label all stay.
    """
    return language_id.drop_unidentified(docs, language_id.language_profiles(docs, F.lit(True)))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are linked within two bits."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with one occurrence left of each passage of ``PASSAGE_BYTES`` or more."""
    return passage_dedup.drop_repeated_passages(docs, PASSAGE_BYTES)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 4,096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder; each stage's result is written and read again."""
    tables, docs = RunTables(spark, "corpus-pipeline"), documents(spark, data_dir)
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return tables.finish(docs)
