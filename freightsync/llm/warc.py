"""Write web captures as WARC archives and read them back as one ordered history.

A capture whose payload equals that of another is written as a revisit that names
the capture with the smallest id, without the payload.  Archives are gzipped text
files that Spark writes, each of a bounded number of records.

Reading an archive gives a run of captures, sorted by url key and time and cut into
blocks.  Runs are merged as an external merge does it: every task gets one range of
keys from all runs, and their blocks arrive in the order in which they begin.  What
comes before the newest block's beginning is complete and passes through a loser tree,
which finds the next capture with one comparison per level.  So a task holds at most
one block of every run, and never more than its range, whose size does not depend on
the number of captures.  The result is ordered by url key, time and id across
partitions, and names the archive and the place in it where each record begins.

Null payloads are empty; null urls have an empty key; null ids are kept and never
referred to unless no equal payload has an id.  Repeated rows are all kept and of
one type.  Further columns of any name are ignored.  No captures give no history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.llm.native import text_of
from freightsync.scratch import Scratch, result_folder, saved

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
HEX_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_ARCHIVE = 5_000
BLOCK = 500  # captures of a run that are merged together
RANGE = 200_000  # captures in one task of the merge
ORDER = ["url_key", "captured_at", "capture_id"]
SINCE = ["since_key", "since_time", "since_id"]  # the first capture of a block
CAPTURE = pa.schema(
    [(name, pa.string()) for name in (*ORDER, "url")]
    + [("payload_bytes", pa.int64())]
    + [(name, pa.string()) for name in ("payload_digest", "record_type", "refers_to", "archive")]
    + [("position", pa.int64())]
)
RUN = pa.schema([*CAPTURE, *[pa.field(name, pa.string()) for name in SINCE]])


def sha1_base32(text: Column) -> Column:
    """The base 32 form of a text's SHA-1: eight characters for every ten hexadecimal digits."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32)


def _one_line(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(
    captures: DataFrame, path: str, least_revisit: int = 0, records_per_archive: int = RECORDS_PER_ARCHIVE
) -> None:
    """Write (capture_id, url, captured_at, payload) as archives in the folder `path`.

    Payloads of fewer than `least_revisit` bytes are always written in full.
    """
    with Scratch() as scratch:
        captures = captures.withColumn("digest", sha1_base32(F.col("payload")))
        first = scratch.save(captures.groupBy("digest").agg(F.min("capture_id").alias("first_id")))
        record = captures.join(first, "digest")
        size = F.octet_length("payload")
        again = ~F.col("capture_id").eqNullSafe(F.col("first_id")) & (size >= least_revisit)
        name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
        line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
        text = F.concat(
            F.lit("WARC/1.1\r\n"),
            line("WARC-Type", F.when(again, "revisit").otherwise("response")),
            line("WARC-Record-ID", name(F.col("capture_id"))),
            line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            F.coalesce(line("WARC-Target-URI", _one_line(F.col("url"))), F.lit("")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            F.when(
                again,
                F.concat(
                    F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
                    line("WARC-Refers-To", name(F.col("first_id"))),
                    line("X-Payload-Length", size),
                ),
            ).otherwise(F.lit("")),
            F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
            F.when(again, len(HTTP)).otherwise(size + len(HTTP)),
            F.lit(END + HTTP),
            F.when(again, "").otherwise(F.col("payload")),
        )
        archives = record.select(text.alias("value")).write.option("maxRecordsPerFile", records_per_archive)
        archives.option("lineSep", END).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """A url in sort-friendly order: reversed host, then the rest, as `com,example)/page`."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place in the unpacked archive, headers and payload of every record of a gzipped archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as source:
        position = 0
        while source.readline():
            headers = {}
            while line := source.readline().decode().rstrip("\r\n"):
                key, _, value = line.partition(": ")
                headers[key] = value
            block = source.read(int(headers["Content-Length"]))
            source.read(len(END))
            yield position, headers, block.partition(END.encode())[2]
            position = source.tell()


def _capture(archive: str, position: int, headers: dict[str, str], payload: bytes) -> tuple:
    bare = lambda name: headers.get(name, "")[len("<urn:capture:") : -1] or None
    revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"The payload of {headers['WARC-Record-ID']} does not match its digest")
    url = headers.get("WARC-Target-URI")
    size = int(headers["X-Payload-Length"]) if revisit else len(payload)
    return (
        url_key(url or ""),
        headers["WARC-Date"],
        bare("WARC-Record-ID"),
        url,
        size,
        digest,
        headers["WARC-Type"],
        bare("WARC-Refers-To"),
        archive,
        position,
    )


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] or ""


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
    )


def _fields(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'bigint' if field.type == pa.int64() else 'string'}" for field in schema)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive, sorted within it, with the first capture of their block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, archive in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                run = sorted((_capture(name, *r) for r in read_records(archive.as_buffer())), key=_order)
                for start in range(0, len(run), BLOCK):
                    yield _batch([row + run[start][:3] for row in run[start : start + BLOCK]], RUN)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(read, _fields(RUN))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Leaves are the runs' next captures.  Each inner node keeps the loser of its
    match; the winner at the top is output, and only the matches on its path are
    played again.
    """
    k = len(runs)
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    keys = [None if head is None else _order(head) for head in heads]
    beats = lambda a, b: keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))
    losers = [0] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if beats(left, right) else (right, left)
        return winner

    winner = play(1) if k else 0
    while k and keys[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        keys[winner] = None if heads[winner] is None else _order(heads[winner])
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_blocks(arrivals: Iterable[list[tuple]]) -> Iterator[list[tuple]]:
    """Merge the runs of (capture..., first capture of its block) while they arrive.

    Blocks arrive in the order of their first captures, those of a run in its order.
    No later capture can precede the newest block, so all up to its beginning are merged.
    """
    width = len(CAPTURE)
    waiting: dict[str, list[tuple]] = {}
    for rows in arrivals:
        for row in rows:
            waiting.setdefault(row[width - 2], []).append(row[:width])
        since = _order(rows[-1][width:])
        ready = []
        for archive, run in list(waiting.items()):
            end = bisect_right(run, since, key=_order)
            ready.append(run[:end])
            waiting[archive] = run[end:]
            if end == len(run):
                del waiting[archive]
        yield list(merge_runs(ready))
    yield list(merge_runs(list(waiting.values())))


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in `path`, ordered by url key, time and id."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrivals = (list(zip(*(c.to_pylist() for c in batch.columns), strict=True)) for batch in batches if batch.num_rows)
        for merged in merge_blocks(arrivals):
            if merged:
                yield _batch(merged, CAPTURE)

    runs = saved(read_runs(spark, path))
    tasks = max(runs.count() // RANGE + 1, spark.sparkContext.defaultParallelism)
    ranges = runs.repartitionByRange(tasks, *ORDER, "archive", "position")
    return ranges.sortWithinPartitions(*SINCE, "archive", *ORDER).mapInArrow(merge, _fields(CAPTURE))


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page of `pages` and list the archives' captures.

    The pages have no time of capture; their ids stand for seconds.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    kind = pages.schema["page_id"].dataType
    path = result_folder(spark)
    write_archives(
        pages.select(
            F.col("page_id").alias("capture_id"),
            "url",
            F.timestamp_seconds(F.coalesce("page_id", F.lit(0))).alias("captured_at"),
            text_of("html").alias("payload"),
        ),
        path,
    )
    return capture_history(spark, path).select(
        F.col("capture_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "url_key",
        "captured_at",
    )
