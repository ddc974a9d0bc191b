"""Session settings the jobs are tuned for.

On a cluster the platform owns the session; ``recommended_conf`` lists what the
jobs expect (adaptive execution with skew handling and partition coalescing,
UTC session time, Arrow for the few pandas exchanges).  ``local_session`` is a
convenience for single-machine runs and tests; it sets a checkpoint folder only
when the environment has not named one.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streams remember every quote id; this store keeps them on local disk instead of the executors' heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Skip capturing the Python call site on every DataFrame call; plans with
        # hundreds of expressions otherwise spend seconds in those round trips.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "matchline") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in recommended_conf(shuffle_partitions or cores).items():
        builder = builder.config(k, v)
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; create a scratch one only for a local master.

    On a cluster the folder must be shared by every executor, so it has to come
    from the configuration (``spark.checkpoint.dir``); a machine-local
    temporary folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchline-ckpt-"))
    return sc.getCheckpointDir()
