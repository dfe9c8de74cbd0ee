"""WARC archives of web pages: writing, reading back, and one ordered capture index.

Archives are gzip files of WARC/1.1 records.  Readers take them as a stream of
parts between blank lines, so neither an archive nor a record run is held whole.
The index is built by external merging: readers emit runs of captures sorted by
URL key and time, runs are dealt out by key range, and each range merges its
runs through a loser tree.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.storage import shared_folder

BREAK = "\r\n\r\n"
RUN_ROWS = 50_000
CAPTURE = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured", pa.string()),
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("refers_to", pa.int64()),
    ]
)
CAPTURE_DDL = (
    "url_key string, captured string, page_id long, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long"
)


def _lines(*parts: tuple[str, Column | str]) -> Column:
    """Header lines; one whose value is null is left out."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(f"{k}: "), v if isinstance(v, Column) else F.lit(v)) for k, v in parts))


def write_archives(pages: DataFrame, path: str, captured: Column | str, least_bytes: int = 100) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``path``.

    Of records with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is a response and the others revisit it; all else are
    responses.  A null html is an empty payload.  ``captured`` is the capture time.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(BREAK),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    time = captured if isinstance(captured, Column) else F.lit(captured)
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name),
        ("WARC-Date", time),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    records = (
        pages.join(firsts, "digest", "left")
        .withColumn("block", block)
        .select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(BREAK), "block").alias("value"))
    )
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    """Sort key of a URL: host from the top-level domain down, then path and query."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _capture(header: bytes, block: bytes) -> tuple:
    """Index row of a record; a response whose payload is not what its headers say is an error."""
    fields = dict(line.split(": ", 1) for line in header.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block.partition(BREAK.encode())
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response":
        found = len(payload), hashlib.sha256(payload).hexdigest()
        if found != (length, digest):
            raise ValueError(f"damaged payload in record {fields.get('WARC-Record-ID')}")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return (
        url_key(fields.get("WARC-Target-URI", "")),
        fields["WARC-Date"],
        page("WARC-Record-ID"),
        fields["WARC-Type"],
        digest,
        length,
        page("WARC-Refers-To"),
    )


def _records(parts: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """(header, block) of each record from the parts between blank lines.

    A block may hold blank lines itself; its length says how many parts it takes.
    """
    gap = BREAK.encode()
    for header in parts:
        header = header.lstrip(b"\r\n")
        if not header:
            continue
        length = int(header.rpartition(b"Content-Length: ")[2])
        block, held = [], 0
        while held < length or not block:
            part = next(parts)
            block += [part, gap]
            held += len(part) + len(gap)
        yield header, b"".join(block)[:length]


def _order(capture: tuple) -> tuple:
    key, time, page = capture[:3]
    return key, time, page is not None, page or 0


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*captures), CAPTURE)], schema=CAPTURE)


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of archive parts (value), in sorted runs of up to RUN_ROWS."""
    parts = (value.as_py() or b"" for batch in batches for value in batch.column(0))
    run: list[tuple] = []
    for header, block in _records(parts):
        run.append(_capture(header, block))
        if len(run) == RUN_ROWS:
            yield _batch(sorted(run, key=_order))
            run = []
    if run:
        yield _batch(sorted(run, key=_order))


class LoserTree:
    """Merges sorted iterators: each inner node keeps the loser of its match."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [0] * len(runs)
        self.winner = self._play(1) if runs else 0

    def _next(self, run: int) -> tuple:
        item = next(self.runs[run], None)
        return (True,) if item is None else (False, _order(item), run, item)

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        won, self.losers[node] = (a, b) if self.heads[a][:3] <= self.heads[b][:3] else (b, a)
        return won

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and not self.heads[self.winner][0]:
            run = self.winner
            yield self.heads[run][3]
            self.heads[run] = self._next(run)
            node = (run + len(self.runs)) // 2
            while node:
                if self.heads[self.losers[node]][:3] < self.heads[run][:3]:
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of one key range in order.  A run ends where the order falls.

    Runs wait in an unnamed file, of which one batch per run is in memory.
    """
    with tempfile.TemporaryFile() as file:
        runs: list[list[tuple[int, int]]] = []
        last = None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            cuts = [0] + [i for i in range(1, len(rows)) if _order(rows[i]) < _order(rows[i - 1])] + [len(rows)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:  # an empty batch
                    continue
                if a or last is None or _order(rows[a]) < last:
                    runs.append([])
                for start in range(a, b, 1024):
                    data = batch.slice(start, min(1024, b - start)).serialize()
                    runs[-1].append((file.tell(), data.size))
                    file.write(data)
                last = _order(rows[b - 1])

        def read(places: list[tuple[int, int]]) -> Iterator[tuple]:
            for start, size in places:
                file.seek(start)
                batch = pa.ipc.read_record_batch(pa.py_buffer(file.read(size)), CAPTURE)
                yield from zip(*(c.to_pylist() for c in batch.columns))

        out = []
        for capture in LoserTree([read(places) for places in runs]):
            out.append(capture)
            if len(out) == RUN_ROWS:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives below ``path``, ordered by URL key, time and page."""
    parts = spark.read.option("lineSep", BREAK).text(path).select(F.col("value").cast("binary"))
    runs = parts.mapInArrow(read_runs, CAPTURE_DDL)
    dealt = runs.repartitionByRange("url_key", "captured", "page_id")
    return dealt.mapInArrow(merge_runs, CAPTURE_DDL)


def archive_pages(pages: DataFrame, captured: Column | str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as new archives in the shared folder and return their capture index.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for
    revisits too.  Rows that repeat a page_id have a record each.
    """
    spark = pages.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(pages, path, captured)
    return capture_index(spark, path)
