"""Web archives: write pages as WARC records, read them back, and keep one sorted index of all captures.

Each task writes one archive whose records are sorted by URL key and time, a
sorted run.  The index of all archives comes from merging those runs: captures
are range partitioned, and each partition merges its part of every run with a
loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.storage import shared_folder

END = "\r\n\r\n"
#: Captures that a task of the index merges on average.
TASK_ROWS = 50_000
CAPTURES = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, url string, archive string, place long")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base 32: five hexadecimal digits make four of base 32."""
    digits = F.sha1(text.cast("binary"))
    fours = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """The host with its parts in reverse, then the path and query, all in lower case: ``com,example)/path?x``."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(rest, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


def write_archives(pages: DataFrame, folder: str, first_capture: str = "2024-01-01 00:00:00", least_bytes: int = 0) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as one WARC record to gzip files in ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest ``page_id`` becomes a response record and the others revisit it.
    Rows that repeat that ``page_id`` are responses too.  A null payload is
    empty.  A page is taken to be captured ``page_id`` seconds after
    ``first_capture``, counted anew after 68 years; a row without ``page_id`` is
    captured at that time.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    copies = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    page = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("none"))
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    time = F.timestamp_seconds(F.unix_timestamp(F.lit(first_capture)) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 31)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page("page_id"), F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""),
        F.lit("\r\nWARC-Date: "), F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), page("original"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit(END))
    (pages.join(copies, "digest", "left").withColumn("time", time).withColumn("block", block)
     .select(F.concat(head, "block").alias("value"), url_key(F.col("url")).alias("key"), "time", "page_id")
     .sortWithinPartitions("key", "time", "page_id").select("value")
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each WARC record in a stream of bytes."""
    data, head, size = bytearray(), None, 0
    for chunk in chunks:
        data += chunk
        while head is not None or b"\r\n\r\n" in data:
            if head is None:
                cut = data.index(b"\r\n\r\n")
                head = dict(line.split(": ", 1) for line in data[:cut].decode().strip().split("\r\n")[1:])
                size = int(head["Content-Length"])
                del data[: cut + 4]
            if len(data) < size + 4:
                break
            yield head, bytes(data[:size])
            del data[: size + 4]
            head = None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with the size and digest of its full payload.

    Archives are read as streams, so a task holds one record at a time.  A
    response whose payload doesn't match its digest raises an error.
    """

    def page(name: str) -> int | None:
        name = name.removeprefix("<urn:page:").removesuffix(">")
        return None if name == "none" else int(name)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file, value) for batch in batches for file, value in zip(batch.column("archive").to_pylist(), batch.column("value").cast(pa.binary()).to_pylist(), strict=True))
        out: list[tuple] = []
        for file, values in groupby(rows, key=lambda row: row[0]):
            for place, (head, block) in enumerate(records(value + b"\r\n\r\n" for _, value in values)):
                http, payload = block.split(b"\r\n\r\n", 1)
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{file}: the payload of record {head['WARC-Record-ID']} doesn't match its digest")
                refers = page(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None
                size = int(http.rsplit(b"Content-Length: ", 1)[1])
                out.append((head["WARC-Date"], page(head["WARC-Record-ID"]), head["WARC-Type"], refers, size, digest, head["WARC-Target-URI"], file, place))
                if len(out) == 4096:
                    yield table(out)
                    out = []
        if out:
            yield table(out)

    schema = "captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, archive string, place long"
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = [x.split()[0] for x in schema.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    lines = spark.read.option("lineSep", END).text(folder).select("value", F.col("_metadata.file_name").alias("archive"))
    return lines.mapInArrow(read, schema).withColumn("url_key", url_key(F.col("url")))


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists.  Each inner node of the loser tree keeps the run that lost there, so a step replays one path."""
    heads = [iter(run) for run in runs]
    values = [next(head, None) for head in heads]
    k = len(runs)
    losers = [-1] * k

    def less(a: int, b: int) -> bool:
        return values[b] is None or values[a] is not None and (values[a], a) < (values[b], b)

    def replay(run: int, build: bool = False) -> int:
        node = (run + k) // 2
        while node:
            if losers[node] < 0 and build:
                losers[node] = run
                return -1
            if less(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, replay(run, build=True))
    while k and values[winner] is not None:
        yield values[winner]
        values[winner] = next(heads[winner], None)
        winner = replay(winner)


def capture_index(captures: DataFrame, parts: int | None = None) -> DataFrame:
    """All captures in order of URL key, time and page, from archives that are sorted runs.

    Partitions follow one another in that order, and so do the rows of each.  A
    task holds one partition; ``parts`` says how many there are, by default as many
    as the session's shuffles have.
    """
    names = [x.split()[0] for x in CAPTURES.split(", ")]
    low = lambda value: (value is not None, value or 0)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        runs: dict[str, list] = {}
        for i, (key, time, page, archive, place) in enumerate(zip(*(table.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id", "archive", "place")), strict=True)):
            runs.setdefault(archive, []).append((key, time, low(page), place, i))
        for run in runs.values():
            run.sort()  # linear on a run that arrives in order
        yield from table.take(pa.array([row[-1] for row in merge_runs(list(runs.values()))], pa.int64())).to_batches()

    order = ["url_key", "captured_at", "page_id"]
    captures = captures.select(names)
    dealt = captures.repartitionByRange(*order) if parts is None else captures.repartitionByRange(parts, *order)
    return dealt.mapInArrow(merge, CAPTURES)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read these back, and return the index of their captures."""
    spark = pages.sparkSession
    folder = f"{shared_folder(spark)}/web-archive-{uuid.uuid4().hex}"
    write_archives(pages, folder, least_bytes=least_bytes)
    return capture_index(read_archives(spark, folder), parts=1 + pages.count() // TASK_ROWS)
