"""Validated readers for the search export, the analytics event export and the country map.

Each reader checks the required columns and nested fields against the files'
schema (footers only) before any row is read, ignores extra columns, and
applies the run window as a plain predicate on the date column so Spark prunes
date partitions and pushes the filter into the Parquet scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs as pa_fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from searchcredit.config import DateWindow
from searchcredit.sources.tables import folder_entries

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
PARAM_ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])

# Columns (dotted paths for nested fields) and types the jobs read from the search export.
SEARCH_REQUIRED: dict[str, T.DataType] = {
    "data_date": T.DateType(),
    "query": T.StringType(),
    "url": T.StringType(),
    "device": T.StringType(),
    "search_type": T.StringType(),
    "clicks": T.LongType(),
    "impressions": T.LongType(),
    "country": T.StringType(),
}

# Columns and nested fields the jobs read from the analytics event export.
EVENT_REQUIRED: dict[str, T.DataType] = {
    "event_date": T.StringType(),
    "event_timestamp": T.LongType(),
    "event_name": T.StringType(),
    "user_pseudo_id": T.StringType(),
    "event_params": T.ArrayType(PARAM_ENTRY),
    "device.category": T.StringType(),
    "ecommerce.purchase_revenue": T.DoubleType(),
    "geo.country": T.StringType(),
}

COUNTRY_REQUIRED: dict[str, T.DataType] = {
    "country_name": T.StringType(),
    "alpha3": T.StringType(),
}


class SchemaMismatch(ValueError):
    """An input lacks a required column or nested field, or has it with another type."""


def _field(schema: T.StructType, path: str) -> T.DataType | None:
    current: T.DataType = schema
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def _covers(actual: T.DataType, wanted: T.DataType) -> bool:
    """True when ``actual`` has every field of ``wanted`` with the same type (extra fields allowed)."""
    if isinstance(wanted, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        names = actual.fieldNames()
        return all(f.name in names and _covers(actual[f.name].dataType, f.dataType) for f in wanted.fields)
    if isinstance(wanted, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _covers(actual.elementType, wanted.elementType)
    return actual == wanted


def check_required(schema: T.StructType, required: dict[str, T.DataType], what: str) -> None:
    """Raise :class:`SchemaMismatch` naming every missing or mistyped required field."""
    problems = []
    for path, wanted in required.items():
        actual = _field(schema, path)
        if actual is None:
            problems.append(f"{path} is missing")
        elif not _covers(actual, wanted):
            problems.append(f"{path} is {actual.simpleString()}, expected {wanted.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_search_export(
    spark: SparkSession,
    path: str | Sequence[str],
    window: DateWindow | None = None,
    required: dict[str, T.DataType] = SEARCH_REQUIRED,
) -> DataFrame:
    """The search export, schema-checked, optionally cut to ``window`` on ``data_date``."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    check_required(df.schema, required, "search export")
    if window is not None:
        df = df.where(F.col("data_date").between(F.lit(window.start), F.lit(window.end)))
    return df


def _footer_schemas(spark: SparkSession, entries: list[str]) -> list[tuple[str, T.StructType]]:
    """The different schemas among the tables at ``entries``, each with one table that has it.

    One job reads a footer of every table in its tasks, and only what differs comes back.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [from_arrow_schema(_first_schema(entry)).json() for entry in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["entry", "schema"])

    listed = spark.createDataFrame([(e,) for e in entries], "entry string")
    tasks = max(1, min(len(entries) // 16, 10 * spark.sparkContext.defaultParallelism))
    read_all = listed.repartition(tasks).mapInArrow(read, "entry string, schema string")
    rows = read_all.groupBy("schema").agg(F.min("entry").alias("entry")).collect()
    return [(r.entry, T.StructType.fromJson(json.loads(r.schema))) for r in rows]


def _first_schema(entry: str) -> pa.Schema:
    """Schema of the file ``entry``, or of the first data file below it."""
    files, path = _file_system(entry)
    while files.get_file_info(path).type == pa_fs.FileType.Directory:
        inside = files.get_file_info(pa_fs.FileSelector(path))
        path = min(f.path for f in inside if not f.base_name.startswith(("_", ".")))
    return pq.read_schema(path, filesystem=files)


def _file_system(path: str) -> tuple[pa_fs.FileSystem, str]:
    return pa_fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def check_day_tables(spark: SparkSession, folder: str, required: dict[str, T.DataType]) -> bool:
    """Check every day table of ``folder`` on its own; False when ``folder`` is a single file.

    Each file or sub-folder is one day table, written by one job, so one footer
    of it tells its schema. A merged schema would hide a field that one day lacks.
    """
    entries = folder_entries(spark, folder)
    if not entries:
        return False
    try:
        _file_system(entries[0])
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        # Storage that only Spark can open: it opens the tables one by one.
        with ThreadPoolExecutor(16) as pool:
            schemas = list(zip(entries, pool.map(lambda entry: spark.read.parquet(entry).schema, entries)))
    else:
        schemas = _footer_schemas(spark, entries)
    for entry, schema in schemas:
        key, is_partition, _ = entry.rsplit("/", 1)[-1].partition("=")
        wanted = {k: v for k, v in required.items() if not (is_partition and k == key)}
        check_required(schema, wanted, f"event export {entry}")
    return True


def read_event_export(
    spark: SparkSession,
    path: str | Sequence[str],
    window: DateWindow | None = None,
    required: dict[str, T.DataType] = EVENT_REQUIRED,
) -> DataFrame:
    """The analytics events, one table from one or more day tables.

    Day tables, given one by one or as a folder, are combined by column name.
    Every one must have the required fields; another nested field that one
    table lacks is NULL there. ``window`` selects day tables by their ``yyyyMMdd``
    ``event_date`` text, so a late row counts for the day it was written to.
    """
    paths = [path] if isinstance(path, str) else list(path)
    frames = []
    for p in paths:
        merge = check_day_tables(spark, p, required)
        part = spark.read.option("mergeSchema", merge).parquet(p)
        day = part.schema["event_date"].dataType if "event_date" in part.schema.fieldNames() else None
        if isinstance(day, T.NumericType):
            # A table partitioned by event_date gets its day key inferred as a number; keep it as text.
            fixed = T.StructType(
                [T.StructField(f.name, T.StringType(), True) if f.name == "event_date" else f for f in part.schema.fields]
            )
            part = spark.read.schema(fixed).parquet(p)
        check_required(part.schema, required, f"event export {p}")
        frames.append(part)
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other, allowMissingColumns=True)
    if window is not None:
        df = df.where(F.col("event_date").between(F.lit(window.start_key), F.lit(window.end_key)))
    return df


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """The map from analytics country names to the search export's alpha-3 codes."""
    df = spark.read.parquet(path)
    check_required(df.schema, COUNTRY_REQUIRED, "country codes")
    return df.select("country_name", "alpha3")
