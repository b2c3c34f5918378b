"""Run a search-attribution job and write its result as Parquet.

Usage::

    python -m searchcredit --list
    python -m searchcredit JOB DATA_DIR OUTPUT
    python -m searchcredit attribute OUTPUT --config site.json --search PATH --events PATH [--events PATH ...]

``JOB`` is one of the site jobs in ``searchcredit.jobs``; ``DATA_DIR`` holds
the exports (``search_impressions.parquet``, ``web_events.parquet``,
``country_codes.parquet``). ``attribute`` runs the attribution for any site:
the JSON file holds the settings of ``AttributionConfig`` (brand lists,
``end_date``, ``days``, weights, ...), and the paths are the search export and
one or more event day tables. On a cluster, submit this file with
``spark-submit --py-files searchcredit.zip searchcredit/__main__.py ...``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from searchcredit import jobs
from searchcredit.config import AttributionConfig

NOT_JOBS = ("search", "events", "countries")


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in NOT_JOBS:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def load_config(path: str) -> AttributionConfig:
    with open(path, encoding="utf-8") as f:
        return AttributionConfig.from_mapping(json.load(f))


def attribute(spark: SparkSession, cfg: AttributionConfig, search_path: str, event_paths: list[str]):
    from searchcredit.plans.attribution import keyword_attribution
    from searchcredit.sources.exports import read_event_export, read_search_export

    search = read_search_export(spark, search_path)
    events = read_event_export(spark, event_paths)
    return keyword_attribution(search, events, cfg, materialize=True)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="searchcredit", description="Run a search-attribution job.")
    parser.add_argument("job", nargs="?", help="job name, or 'attribute'")
    parser.add_argument("paths", nargs="*", help="DATA_DIR OUTPUT for a site job; OUTPUT for 'attribute'")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--config", help="JSON settings for 'attribute'")
    parser.add_argument("--search", help="search export for 'attribute'")
    parser.add_argument("--events", action="append", default=[], help="event day table(s) for 'attribute'")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job == "attribute":
        if len(args.paths) != 1 or not (args.config and args.search and args.events):
            parser.error("attribute needs OUTPUT, --config, --search and --events")
        cfg = load_config(args.config)
        spark = SparkSession.builder.appName("searchcredit-attribute").getOrCreate()
        attribute(spark, cfg, args.search, args.events).write.mode("overwrite").parquet(args.paths[0])
        return 0
    if not args.job or len(args.paths) != 2:
        parser.error("give JOB, DATA_DIR and OUTPUT")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}; see --list")
    data_dir, output = args.paths
    spark = SparkSession.builder.appName(f"searchcredit-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, data_dir).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
