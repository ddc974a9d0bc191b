"""Command-line entry point for the production jobs.

    spark-submit --py-files matchline.zip -m matchline train   --data DIR --out DIR [--start 2010 --end 2024 --val-years 2]
    spark-submit --py-files matchline.zip -m matchline predict --data DIR --out DIR --season 2025 --week 1
    spark-submit --py-files matchline.zip -m matchline refresh --data DIR --out DIR

``--out`` is the folder shared by the runs: the model and metrics live in
``OUT/model``, pick files in ``OUT/picks``, and the refresh cycle keeps its
state in ``OUT/refresh``.  The session is the one spark-submit provides; run
outside a cluster, a local session is started.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from matchline.plans import jobs, refresh
from matchline.plans.context import (
    DEFAULT_END,
    DEFAULT_PREDICT_SEASON,
    DEFAULT_PREDICT_WEEK,
    DEFAULT_START,
    DEFAULT_VAL_YEARS,
)
from matchline.session import ensure_checkpoint_dir, recommended_conf


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("matchline")
    for k, v in recommended_conf(200).items():
        if k != "spark.sql.shuffle.partitions":
            builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchline")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("train", "predict", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder with one Parquet dataset per input table")
        p.add_argument("--out", required=True, help="shared folder for the model, metrics and pick files")
        if name == "train":
            p.add_argument("--start", type=int, default=DEFAULT_START)
            p.add_argument("--end", type=int, default=DEFAULT_END)
            p.add_argument("--val-years", type=int, default=DEFAULT_VAL_YEARS)
        if name == "predict":
            p.add_argument("--season", type=int, default=DEFAULT_PREDICT_SEASON)
            p.add_argument("--week", type=int, default=DEFAULT_PREDICT_WEEK)
    args = parser.parse_args(argv)

    spark = _session()
    artifacts = jobs.ArtifactPaths.under(os.path.join(args.out, "model"))
    if args.command == "train":
        row = jobs.train_model_job(spark, args.data, artifacts, args.start, args.end, args.val_years).first()
        print(f"Validation accuracy: {row['accuracy']:.4f}")
        print(f"Validation log loss: {row['log_loss']:.4f}")
    elif args.command == "predict":
        picks, path, accuracy = jobs.weekly_prediction_job(
            spark, args.data, artifacts, os.path.join(args.out, "picks"), args.season, args.week
        )
        for line in picks.select(
            "away_team", "home_team", "pred_winner", "win_prob"
        ).toLocalIterator():
            print(f"{line['away_team']} @ {line['home_team']}  ->  {line['pred_winner']} ({line['win_prob']:.1f}%)")
        print(f"Saved predictions to {path}")
        if accuracy is not None:
            print(f"Model validation accuracy: {accuracy:.3f}")
    else:
        picks = refresh.refresh_cycle(spark, args.data, refresh.RefreshState(os.path.join(args.out, "refresh")))
        print(f"Published {picks.count()} picks")
    return 0


if __name__ == "__main__":
    sys.exit(main())
