"""Web archives (WARC 1.1): writing pages, reading them back, and a merged capture index.

Pages with equal payloads are stored once: one record holds the response and the
others refer to it ("revisit"). Reading an archive file gives its captures sorted
by URL key, time and page, a sorted run. Runs are cut at common split points, and
within each range a loser tree merges them into capture histories in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm.binary_files import read_files, write_records
from accountpulse.sources.storage import new_location

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_LEAST_SHARED = 1000  # bytes of a payload that is worth a reference
_RECORDS_PER_FILE = 2000
_COLUMNS = (
    "url_key string, captured string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string"
)


def _headers(*lines: tuple[str, Column | str]) -> Column:
    parts = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")) for name, value in lines]
    return F.concat(*parts)


def write_archives(pages: DataFrame, path: str, captured: Column | None = None) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to compressed archive files under ``path``.

    The payload is ``html``; null is empty. Of the pages with equal payloads of at
    least 1,000 bytes the one with the largest id is a response, and the others
    revisit it. ``captured`` is the time of capture as ISO text, by default the first
    of January 1970. White space in URLs is percent-encoded; a null URL is empty.
    """
    url = F.coalesce("url", F.lit(""))
    for sign, code in (("\r", "%0D"), ("\n", "%0A"), ("\t", "%09"), (" ", "%20")):
        url = F.replace(url, F.lit(sign), F.lit(code))
    date = captured if captured is not None else F.lit("1970-01-01T00:00:00Z")
    rows = pages.select("page_id", url.alias("url"), date.alias("captured"), F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    shared = rows.where(F.col("size") >= _LEAST_SHARED).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    rows = rows.join(shared, "digest", "left").withColumn("revisits", F.coalesce(F.col("first") != F.col("page_id"), F.lit(False)))
    name = lambda page: F.concat(F.lit(f"<{_PAGE}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string"))),
        F.lit("\r\n"),
    )
    body = F.concat(http, F.when(F.col("revisits"), "").otherwise(F.col("payload")))
    refers = _headers(("WARC-Refers-To", name(F.col("first"))), ("WARC-Profile", REVISIT_PROFILE))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _headers(
            ("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
            ("WARC-Record-ID", name(F.col("page_id"))),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Date", F.col("captured")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ),
        F.when(F.col("revisits"), refers).otherwise(""),
        _headers(("Content-Type", "application/http;msgtype=response"), ("Content-Length", F.octet_length(body).cast("string"))),
        F.lit("\r\n"),
        body,
    )
    write_records(record, rows, path, END.encode(), _RECORDS_PER_FILE, "gzip")


def _read_headers(file: io.BufferedIOBase) -> dict[str, str]:
    headers = {}
    while (line := file.readline().decode().rstrip("\r\n")) != "":
        key, _, value = line.partition(": ")
        headers[key.lower()] = value
    return headers


def parse_archive(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record headers, HTTP headers and payload of each record."""
    while version := file.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"no record starts with {version[:20]!r}")
        headers = _read_headers(file)
        block = io.BytesIO(file.read(int(headers["content-length"])))
        block.readline()
        yield headers, _read_headers(block), block.read()
        if file.read(len(END)) != END.encode():
            raise ValueError("a record's length is wrong")


def url_key(url: str) -> str:
    """Sort key of a URL: host parts from the last to the first, then path and query; no scheme, port or case."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _page(name: str) -> int | None:
    number = name.strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def _order(capture: tuple) -> tuple:
    key, captured, page = capture[:3]
    return key, captured, page is not None, page or 0


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archive files under ``path``, sorted within each file by URL key, time and page.

    Payload size and digest are those of the whole payload: computed from the
    record's content for responses, and taken from the headers for revisits.
    """
    names = [field.split()[0] for field in _COLUMNS.split(", ")]

    def captures(archive: str, content: bytes) -> Iterator[tuple]:
        for headers, http, payload in parse_archive(gzip.open(io.BytesIO(content))):
            kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
            size = int(http["content-length"])
            if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                raise ValueError(f"damaged payload in {archive}")
            page, refers = _page(headers["warc-record-id"]), headers.get("warc-refers-to")
            url = headers["warc-target-uri"]
            yield url_key(url), headers["warc-date"], page, url, kind, _page(refers) if refers else None, size, digest, archive

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield _batch(sorted(captures(archive, content.as_py()), key=_order), names)

    return read_files(spark, path).mapInArrow(work, _COLUMNS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    whole = {"page_id", "refers_to", "payload_bytes"}
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64() if name in whole else pa.string()) for name, column in zip(names, columns, strict=True)], names
    )


def merge_runs(runs: list[list], order: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: each step replays the matches of one path only."""
    count, done = len(runs), (1,)
    if not count:
        return
    places = [0] * count
    heads = [(0, order(run[0])) if run else done for run in runs]
    losers = [0] * count

    def play(node: int) -> int:
        """The winner below ``node``; the loser of each match stays at its node."""
        if node >= count:
            return node - count
        one, other = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (one, other) if heads[one] <= heads[other] else (other, one)
        return winner

    winner = play(1) if count > 1 else 0
    while heads[winner] != done:
        yield runs[winner][places[winner]]
        places[winner] += 1
        run = runs[winner]
        heads[winner] = (0, order(run[places[winner]])) if places[winner] < len(run) else done
        node = (winner + count) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_captures(captures: DataFrame) -> DataFrame:
    """Merge the sorted runs of all archives into capture histories in global order of URL key, time and page.

    ``captures`` should be a written table: it is read once for split points and once for the merge.
    """
    names = captures.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                runs.setdefault(row[-1], []).append(row)
        for run in runs.values():
            run.sort(key=_order)  # a run arrives in order unless its pieces were fetched out of turn
        merged = []
        for row in merge_runs(list(runs.values()), _order):
            merged.append(row)
            if len(merged) == 10_000:
                yield _batch(merged, names)
                merged = []
        yield _batch(merged, names)

    return captures.repartitionByRange("url_key", "captured", "page_id").mapInArrow(work, captures.schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and merge their indexes; one row per capture."""
    path, runs = new_location(spark, "archives"), new_location(spark, "capture-runs")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    read_captures(spark, path).write.parquet(runs)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"]
    return merge_captures(spark.read.parquet(runs)).select(*columns)
