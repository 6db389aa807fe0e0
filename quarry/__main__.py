"""Run one job and write its result.

    spark-submit --py-files quarry.zip quarry/__main__.py sessions.most_engaged_sessions /data/shop /out/top
    python -m quarry prose.word_count_regex /data/shop /out/words --format csv

The job is ``<module>.<function>`` from ``quarry.plans`` or ``quarry.streaming``; it reads the tables
under the data folder (``<name>.parquet``) and its result is written to the output folder, which must
not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

from quarry.session import build_session


def resolve(job: str):
    """The job function for ``module.function`` in ``quarry.plans`` or ``quarry.streaming``."""
    module_name, _, function_name = job.partition(".")
    if not module_name or not function_name:
        raise ValueError(f"job must look like module.function, not {job!r}")
    for package in ("quarry.plans", "quarry.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, function_name, None)
        if callable(fn) and not function_name.startswith("_"):
            return fn
    raise ValueError(f"no job named {job!r}")


def run(spark: SparkSession, job: str, base_dir: str, output: str, fmt: str = "parquet") -> DataFrame:
    result = resolve(job)(spark, base_dir)
    result.write.mode("errorifexists").format(fmt).option("header", "true").save(output)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description="Run one quarry job and write its result.")
    parser.add_argument("job", help="module.function, e.g. sessions.most_engaged_sessions")
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = build_session(f"quarry {args.job}")
    run(spark, args.job, args.base_dir, args.output, args.format)


if __name__ == "__main__":
    main()
