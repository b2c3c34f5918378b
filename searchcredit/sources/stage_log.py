"""A log beside each staged table, saying what the table holds and whether its last run finished.

Entries are only ever added. A run adds one before it touches the table and
one after, so a table whose newest entry is unfinished is known to be partly
written, and one staged from other inputs or settings is known to be stale.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from searchcredit.sources.tables import table_exists

ENTRY = "run bigint, finished boolean, refreshed boolean, holds string"


@dataclass(frozen=True)
class Entry:
    """``holds`` describes inputs and settings; ``refreshed`` means that only some dates were rewritten."""

    run: int
    finished: bool
    refreshed: bool
    holds: dict


def newest_entry(spark: SparkSession, path: str) -> Entry | None:
    log = f"{path}.log"
    if not table_exists(spark, log):
        return None
    newest = spark.read.schema(ENTRY).parquet(log).orderBy(F.desc("run"), F.desc("finished")).first()
    return Entry(newest["run"], newest["finished"], newest["refreshed"], json.loads(newest["holds"]))


@contextmanager
def logged_run(spark: SparkSession, path: str, holds: Mapping, refreshed: bool = False) -> Iterator[int]:
    """Log a run that writes the table at ``path``; gives the run's number."""
    last = newest_entry(spark, path)
    run = last.run + 1 if last else 1

    def add(finished: bool) -> None:
        row = (run, finished, refreshed, json.dumps(dict(holds), sort_keys=True))
        spark.createDataFrame([row], ENTRY).coalesce(1).write.mode("append").parquet(f"{path}.log")

    add(False)
    yield run
    add(True)
