"""Web archives (WARC) written in shards that depend on the pages alone.

Pages become one record each, in order of page_id. A page whose payload another
page with a smaller id already has is written as a revisit of it. Records are
compressed where the pages are read; a running total of their compressed sizes in
sorted order, for which only keys and sizes are sorted, decides where each shard
begins, so the same pages give the same files whatever the number of tasks. Then
the compressed records move once, to the tasks that write their shards. A task writes a shard under a temporary name
and renames it when it is complete; a repeated attempt replaces it by the same
bytes. The manifest, a table of the finished files, is written last, and readers
open only what it lists.

Defined results: a null html is an empty payload, and empty payloads are equal
like any others; a missing url leaves its header out; rows that repeat the
smallest page_id of their payload are all responses; pages without a page_id
come first and revisit the smallest id, if any page with their payload has one.
An empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.functions.skew import join_splitting_hot_keys
from searchcredit.sources.tables import ensure_checkpoint_dir

SHARD_BYTES = 256 << 20
LEVEL = 6
DATE = "1970-01-01T00:00:00Z"
ROWS_PER_SPLIT = 200_000
READ_BYTES = 1 << 20
ORDER = ["page_id", "sha", "url"]


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', '', v)}\r\n" for k, v in headers if v is not None]
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
    return pack.compress(head) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def _urn(page_id: int | None, payload: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{payload}>"


def page_record(page_id: int | None, url: str | None, sha: str, payload: bytes | int, original: int | None = None) -> bytes:
    """The record of one page: a response with its payload or, given only the payload's size, a revisit of ``original``."""
    size = payload if isinstance(payload, int) else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if isinstance(payload, int) else http + payload
    return _member([
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", _urn(page_id, sha)),
        ("WARC-Refers-To", None if original is None else _urn(original, sha)),
        ("WARC-Profile", None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{sha}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ], block)


@F.arrow_udf(T.BinaryType())
def _responses(page_id: pa.Array, url: pa.Array, html: pa.Array) -> pa.Array:
    rows = zip(page_id.to_pylist(), url.to_pylist(), html.cast(pa.binary()).to_pylist(), strict=True)
    return pa.array([page_record(i, url, digest(html or b""), html or b"") for i, url, html in rows], pa.binary())


@F.arrow_udf(T.BinaryType())
def _revisits(page_id: pa.Array, url: pa.Array, sha: pa.Array, size: pa.Array, original: pa.Array) -> pa.Array:
    """Records of the pages that revisit another, null for the rest."""
    rows = zip(*(c.to_pylist() for c in (page_id, url, sha, size, original)), strict=True)
    made = [None if o is None else page_record(i, url, base64.b32encode(bytes.fromhex(sha)).decode(), n, o) for i, url, sha, n, o in rows]
    return pa.array(made, pa.binary())


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """(page_id, sha, url, revisit, length) of (page_id, sha, url, size, length) rows.

    revisit is the record that replaces the page's own where another page with
    the same payload has a smaller id; length is that of the record to write.
    """
    first = pages.where(F.col("size") >= min_revisit_bytes).groupBy("sha").agg(
        F.count("*").alias("n"), F.min("page_id").alias("first")
    ).where("n > 1")
    other = F.col("page_id").isNull() | (F.col("page_id") > F.col("first"))
    found = join_splitting_hot_keys(pages, first, ["sha"], "n", ["page_id"], ROWS_PER_SPLIT, how="left")
    revisit = _revisits("page_id", "url", "sha", "size", F.when(other, F.col("first")))
    return found.withColumn("revisit", revisit).withColumn("length", F.coalesce(F.octet_length("revisit"), "length")).select(
        *ORDER, "revisit", "length"
    )


def _key(page_id: int | None, sha: str, url: str | None) -> tuple:
    """Sorts as Spark sorts ``ORDER``, nulls first."""
    return page_id is not None, page_id or 0, sha, url is not None, url or ""


def _shard_starts(records: DataFrame, shard_bytes: int) -> list[tuple]:
    """The key of the first record of every shard, from the running total of record lengths: one row a shard."""
    # The checkpoint fixes which rows each sorted partition has, so the totals hold for it.
    ranged = records.select(*ORDER, "length").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    ranged = ranged.withColumn("part", F.spark_partition_id()).checkpoint()
    before, total = {}, 0
    for part, size in sorted(ranged.groupBy("part").agg(F.sum("length")).collect()):
        before[part], total = total, total + size

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            first = []
            for i, (part, length) in enumerate(zip(batch.column(4).to_pylist(), batch.column(3).to_pylist(), strict=True)):
                at = before[part] if at is None else at
                if at == 0 or (at - 1) // shard_bytes != (at + length - 1) // shard_bytes:
                    first.append(i)
                at += length
            yield batch.take(pa.array(first, pa.int64())).select([0, 1, 2])

    found = ranged.mapInArrow(starts, "page_id bigint, sha string, url string").collect()
    return sorted({_key(*row) for row in found})


def _shard_writer(folder: str):
    """Writes rows (shard, page_id, sha, response, member) in that order; yields a manifest row for each finished file.

    A response whose page and payload have a revisit just before it is left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard = out = revisited = None

        def finish() -> pa.RecordBatch:
            out.close()
            store.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size}])

        for batch in batches:
            for k, page_id, sha, response, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if response and revisited == (page_id, sha):
                    continue
                revisited = None if response else (page_id, sha)
                if k != shard:
                    if out:
                        yield finish()
                    shard, name, records = k, f"pages-{k:08d}.warc.gz", 0
                    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                    info = _member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:file:{name}>"), ("WARC-Date", DATE), ("WARC-Filename", name)], b"")
                    out.write(info)
                    size = len(info)
                out.write(member)
                records, size = records + 1, size + len(member)
        if out:
            yield finish()

    return write


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, min_revisit_bytes: int = 0) -> str:
    """Write ``pages`` (page_id, url, html) as archives in the new ``folder``; returns the manifest's path.

    ``folder`` is a URI or path that every executor can reach.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    html = F.coalesce(F.col("html"), F.lit(""))
    made = pages.select(
        "page_id", F.sha1(html.cast("binary")).alias("sha"), "url", F.octet_length(html).alias("size"),
        _responses("page_id", "url", "html").alias("member"),
    ).checkpoint()
    records = _with_revisits(made.select(*ORDER, "size", F.octet_length("member").alias("length")), min_revisit_bytes).checkpoint()
    starts = _shard_starts(records, shard_bytes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
            shards = pa.array([bisect_right(starts, _key(*k)) - 1 for k in keys], pa.int64())
            yield pa.RecordBatch.from_arrays([shards, *batch.columns], names=["shard", *batch.schema.names])

    both = made.select(*ORDER, F.lit(True).alias("response"), "member").union(
        records.where("revisit is not null").select(*ORDER, F.lit(False), "revisit")
    )
    dealt = both.mapInArrow(assign, "shard bigint, page_id bigint, sha string, url string, response boolean, member binary")
    dealt = dealt.repartition("shard").sortWithinPartitions("shard", "page_id", "sha", "response", "url").drop("url")
    manifest = f"{folder}/manifest"
    dealt.mapInArrow(_shard_writer(folder), "file string, records bigint, bytes bigint").write.parquet(manifest)
    return manifest


def _parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a file of gzip members, one record in memory at a time."""
    data = b""
    while data or (data := stream.read(READ_BYTES)):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("an archive ends within a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every page record the manifest lists.

    Block digests, and the payload digests of responses, are computed again; a difference is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        page = lambda urn: int(urn.split(":")[2]) if urn and urn.split(":")[2] else None
        rows: list[dict] = []
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for h, block in _parse(stream):
                        if h["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        sha = h["WARC-Payload-Digest"].removeprefix("sha1:")
                        whole = h["WARC-Type"] == "response"
                        if h["WARC-Block-Digest"] != f"sha1:{digest(block)}" or whole and digest(payload) != sha:
                            raise ValueError(f"{name}: digest of {h['WARC-Record-ID']} differs")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append(dict(zip(kinds.names, (page(h["WARC-Record-ID"]), length, sha, h["WARC-Type"], page(h.get("WARC-Refers-To"))), strict=True)))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    files = spark.read.parquet(f"{folder}/manifest").select("file").repartition("file")
    return files.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
