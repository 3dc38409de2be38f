"""Run one job by name from the command line.

    python -m termspark.cli JOB TABLES_DIR [--show N] [--write PATH]

JOB is the name of a job function in ``termspark.plans`` or
``termspark.streaming`` (for example ``ingest_all_corpora`` or
``similar_terms``); it runs on the tables in TABLES_DIR. The session comes
from ``spark-submit`` or defaults to a local one; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = [
    "termspark.plans.ingest",
    "termspark.plans.terms",
    "termspark.plans.embed",
    "termspark.plans.similarity",
    "termspark.plans.neighbor_lists",
    "termspark.plans.corpora",
    "termspark.plans.word_vectors",
    "termspark.plans.language_model",
    "termspark.plans.spelling",
    "termspark.plans.text_ngrams",
    "termspark.plans.reports",
    "termspark.plans.sketches",
    "termspark.streaming.shards",
]


def find_job(name: str):
    """The job function called ``name``: public, taking (spark, tables_dir)."""
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one termspark job on a folder of Parquet tables.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--write", help="also write the result as Parquet to this path")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"termspark {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
