"""Command line for the click jobs, for ``spark-submit``.

    spark-submit clickcast/cli.py predict --input hdfs:///logs/impressions --output hdfs:///out/run-42
    spark-submit clickcast/cli.py predict --input hdfs:///raw/*.jsonl --format json --output ...
    spark-submit clickcast/cli.py train --input ... --model hdfs:///models/clicks
    spark-submit clickcast/cli.py score --input hdfs:///bids --model hdfs:///models/clicks --output ...

Work tables and the model (unless ``--model`` names one) go under
``--work``, by default a fresh folder under ``spark.checkpoint.dir``.
``--resume`` with the same ``--work`` restarts a stopped run.
"""

from __future__ import annotations

import argparse
import json
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.plans import click_job, requests
from clickcast.schema import IMPRESSION_COLUMNS
from clickcast.sources import json_lines, storage


def read_input(spark: SparkSession, path: str, fmt: str, work_dir: str) -> DataFrame:
    """Impression-shaped rows from Parquet, or from JSON Lines files typed with the declared schema.

    JSON lines that do not fit the schema are written to a ``quarantine`` table
    under ``work_dir`` with their file name; line numbers are not known for files and stay NULL.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    done = f"{work_dir}/ingested.committed"
    if storage.exists(spark, done):  # by the run that is being resumed
        before = json.loads(storage.read_marker(spark, done))
        if before["input"] != path:
            raise ValueError(f"work folder {work_dir} belongs to a run with another input: {before['input']}")
        return spark.read.parquet(f"{before['folder']}/typed").select(*IMPRESSION_COLUMNS)
    folder = f"{work_dir}/attempt-{uuid.uuid4().hex[:12]}"
    report = json_lines.ingest(lines, f"{folder}/typed", f"{folder}/quarantine", report_path=f"{folder}/report")
    storage.write_marker(spark, done, json.dumps({"input": path, "folder": folder}))
    print(
        f"lines: {report.valid} typed, {report.quarantined} quarantined, {report.blank} blank",
        file=sys.stderr,
    )
    return spark.read.parquet(f"{folder}/typed").select(*IMPRESSION_COLUMNS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickcast", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["predict", "train", "score"])
    parser.add_argument("--input", required=True, help="impressions (or bid requests for score)")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--output", help="new folder for the CSV result")
    parser.add_argument("--model", help="model location (a folder of versions)")
    parser.add_argument("--work", help="work folder; reuse it with --resume")
    parser.add_argument("--resume", action="store_true")
    parser.add_argument("--seed", type=int, default=click_job.DEFAULT_SEED)
    parser.add_argument("--trees", type=int, help="number of trees of the forest")
    parser.add_argument("--depth", type=int, help="greatest depth of a tree")
    parser.add_argument("--parallel-output", action="store_true", help="write one CSV file per partition")
    args = parser.parse_args(argv)
    forest = {k: v for k, v in (("numTrees", args.trees), ("maxDepth", args.depth)) if v is not None}

    spark = SparkSession.builder.appName(f"clickcast-{args.command}").getOrCreate()
    work = args.work or storage.scratch_dir(spark, f"cli-{args.command}")
    rows = read_input(spark, args.input, args.format, f"{work}/input")

    if args.command == "predict":
        if not args.output:
            parser.error("predict needs --output")
        job = click_job.run_click_prediction(
            spark, rows, args.output, work_dir=work, model_location=args.model, seed=args.seed, resume=args.resume,
            single_file=not args.parallel_output, **forest,
        )
        print(f"predictions: {job.output}\nmodel: {job.model_path}")
    elif args.command == "train":
        model = args.model or f"{work}/model"
        prepared = click_job.prepare(spark, rows, work)
        print(f"model: {click_job.train(spark, prepared, model, work, args.seed, **forest)}")
    else:
        if not (args.model and args.output):
            parser.error("score needs --model and --output")
        requests.score_requests_to_csv(spark, rows, args.model, args.output, single_file=not args.parallel_output)
        print(f"predictions: {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
