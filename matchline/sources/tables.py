"""Reading the input tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` (a file or a
directory of files).  The feeds are read with explicit schemas so a drifting
producer fails loudly at the scan instead of deep inside a job; the small
dimension tables are read with their stored schema.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("quoted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("in_play", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("spread_home", T.DoubleType()),
        T.StructField("spread_price_home", T.IntegerType()),
        T.StructField("spread_price_away", T.IntegerType()),
        T.StructField("total_points", T.DoubleType()),
        T.StructField("moneyline_home", T.IntegerType()),
        T.StructField("moneyline_away", T.IntegerType()),
    ]
)

SCHEDULE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("new_gameday", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

SPORTSBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("book_code", T.StringType()),
        T.StructField("book_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("is_exchange", T.BooleanType()),
        T.StructField("commission_pct", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

FEED_SCHEMAS = {
    "line_quotes": LINE_QUOTES_SCHEMA,
    "schedule_updates": SCHEDULE_UPDATES_SCHEMA,
    "sportsbooks": SPORTSBOOKS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; feeds get their declared schema."""
    reader = spark.read
    if name in FEED_SCHEMAS:
        reader = reader.schema(FEED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory) so that every executor can reach what is written.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now().strftime("%Y%m%d_%H%M%S")
    return os.path.join(shared_dir(spark), "matchline-runs", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")
