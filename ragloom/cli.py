"""Command-line entry for running jobs with ``spark-submit`` or ``python -m ragloom.cli``.

    embed  --exec_date D --input_object_path IN --output_object_path OUT [--keywords game hardware]
    daily  --exec_date D --input_object_path IN --base_path BASE [--cells K]
    load   --exec_date D --tables ROOT --index_path URI [--index_name answers-em]
    job    NAME ROOT OUT       any job taking (spark, root); its result is written as Parquet to OUT

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are whatever the submit command sets.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ragloom.plans import chat, corpus, daily, embedding, index, loader_logs, search, storage
from ragloom.sources.snapshots import parquet_sink
from ragloom.streaming import jobs as streams

_JOB_MODULES = (corpus, embedding, search, index, daily, loader_logs, storage, chat, streams)


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules whose first two parameters are ``spark, root``."""
    found = {}
    for module in _JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ragloom")
    sub = parser.add_subparsers(dest="command", required=True)
    e = sub.add_parser("embed", help="embed the corpus into a dated snapshot")
    e.add_argument("--exec_date", required=True)
    e.add_argument("--input_object_path", required=True)
    e.add_argument("--output_object_path", required=True)
    e.add_argument("--keywords", nargs="*", default=["game", "hardware"])
    d = sub.add_parser("daily", help="snapshot one date, then merge it into the index")
    d.add_argument("--exec_date", required=True)
    d.add_argument("--input_object_path", required=True)
    d.add_argument("--base_path", required=True)
    d.add_argument("--cells", type=int, default=None)
    ld = sub.add_parser("load", help="load one snapshot date into a registered index")
    ld.add_argument("--exec_date", required=True)
    ld.add_argument("--tables", required=True)
    ld.add_argument("--index_path", required=True)
    ld.add_argument("--index_name", default="answers-em")
    j = sub.add_parser("job", help="run a named job and write its result")
    j.add_argument("name", choices=sorted(jobs()))
    j.add_argument("root")
    j.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ragloom-{args.command}").getOrCreate()
    if args.command == "embed":
        embedding.run_embedding_job(spark, args.input_object_path, args.output_object_path, args.exec_date, args.keywords)
    elif args.command == "daily":
        daily.run_daily(spark, args.input_object_path, args.base_path, args.exec_date, cells=args.cells)
    elif args.command == "load":
        index.index_load_job(spark, args.tables, args.exec_date, args.index_name, index_uri=args.index_path)
    else:
        parquet_sink(jobs()[args.name](spark, args.root), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
