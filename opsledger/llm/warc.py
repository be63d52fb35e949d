"""Web archives: write pages as WARC records, read them back, and order their captures.

Every task writes archives of gzip members, one per record, and rolls over to a new file at a size
limit. A payload that occurs more than once is stored once; its other captures are
revisit records that refer to it. Reading an archive back yields its captures sorted by URL key and time:
a sorted run. The runs are dealt out by key ranges, and each range merges the parts it gets of all
runs with a loser tree, which names the next capture after comparing it along one path
only. The result is one globally ordered capture history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import sys
import uuid
from functools import partial
from typing import Any, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import ship, stored, utf8
from opsledger.session import work_dir

ship(sys.modules[__name__])

ARCHIVE_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: Column) -> Column:
    """Sortable key of a URL: the host's labels from the last to the first, then path and query."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_extract(plain, r"^[^/?#]*", 0)
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(labels, F.lit(")"), F.regexp_replace(F.substring(plain, F.length(host) + 1, F.length(plain)), "#.*$", ""))


def record(page: dict[str, Any]) -> bytes:
    """One WARC record; a revisit has the page's HTTP header but not its payload."""
    payload = page["payload"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if page["refers_to"] is not None else http + payload
    header = {"WARC-Type": "response" if page["refers_to"] is None else "revisit",
              "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": page["captured_at"],
              "WARC-Target-URI": page["url"], "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "X-Page-Id": page["page_id"], "X-Url-Key": page["url_key"], "X-Refers-To-Page-Id": page["refers_to"],
              "WARC-Profile": None if page["refers_to"] is None else PROFILE,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in header.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write archives under names that no other attempt of the task uses, and return those names."""
    store, base = fs.FileSystem.from_uri(folder)
    names, out = [], None
    for batch in batches:
        for i in range(batch.num_rows):
            if out is None:
                names.append(f"{base}/{uuid.uuid4().hex}.warc.gz")
                out = store.open_output_stream(names[-1], compression=None)
            out.write(gzip.compress(record({n: batch.column(n)[i].as_py() for n in batch.schema.names}), 3, mtime=0))
            if out.tell() > ARCHIVE_BYTES:
                out.close()
                out = None
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])


def records(stream: Any) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record doesn't begin with its version")
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            header[name] = value.strip()
        block = stream.read(int(header["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record doesn't end where its length says")
        yield header, block


def _capture(header: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
    if header["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("a payload differs from its digest")
    number = lambda name: int(header[name]) if name in header else None
    return (header.get("X-Url-Key", ""), header["WARC-Date"], number("X-Page-Id"), size, digest,
            header["WARC-Type"], number("X-Refers-To-Page-Id"))


RUN = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                 ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                 ("refers_to", pa.int64())])
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")


def order(capture: tuple) -> tuple:
    """Captures sort by URL key, time and page, those without a page last."""
    return capture[0], capture[1], capture[2] is None, capture[2] or 0


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(RUN.names, c)) for c in captures], schema=RUN)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The captures of each archive as one sorted run."""
    store, _ = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for name in batch.column(0).to_pylist():
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                yield _batch(sorted((_capture(*r) for r in records(stream)), key=order))


class LoserTree:
    """Merges sorted runs; each inner node keeps the loser of the match played there."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [0] * max(len(runs), 1)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            left, right = winners[2 * node], winners[2 * node + 1]
            wins = self._before(left, right)
            winners[node], self.losers[node] = (left, right) if wins else (right, left)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _next(self, run: int) -> tuple | None:
        capture = next(self.runs[run], None)
        return None if capture is None else (order(capture), capture)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x[0] <= y[0])

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run][1]
            self.heads[run] = self._next(run)
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what a key range got of each run. A run ends where the order breaks, so nothing is
    assumed of how the runs arrive."""
    runs: list[list[tuple]] = []
    last = None
    for batch in batches:
        for capture in zip(*(c.to_pylist() for c in batch.columns)):
            key = order(capture)
            if last is None or key < last:
                runs.append([])
            runs[-1].append(capture)
            last = key
    ready: list[tuple] = []
    for capture in LoserTree([iter(run) for run in runs]):
        ready.append(capture)
        if len(ready) == 10_000:
            yield _batch(ready)
            ready = []
    yield _batch(ready)


def archive_pages(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z", folder: str | None = None,
                  least_revisit: int = 0) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives, read them back and return their captures.

    Returns url_key, captured_at, page_id, payload_bytes, payload_digest (base32 SHA-1),
    record_type and refers_to, in global order of URL key, time and page. The payload is the
    html in UTF-8, empty if missing. Of equal payloads of at least `least_revisit` bytes the one with the
    smallest page_id is a response and the others revisit it; smaller ones are all
    responses. Rows that repeat a page_id are captures of their own, and those equal to
    the response's page_id are responses too, as are rows without one. Archives go to `folder`, by default a new one in the shared work
    folder. `captured_at` is the time of the crawl. Other columns are not read.
    """
    folder = folder or f"{work_dir(pages.sparkSession)}/opsledger/llm/archives-{uuid.uuid4().hex}"
    folder = folder if ":" in folder else f"file://{folder}"
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    html = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", url_key(F.col("url")).alias("url_key"),
                        utf8(F.col("html")).alias("payload"))
    first = (html.filter(F.octet_length("payload") >= least_revisit).groupBy(F.sha1("payload").alias("digest"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1").select("digest", "first"))
    # Only pages that repeat are joined, by digest; the others are written where they are read.
    rows = html.withColumn("digest", F.sha1("payload")).join(first, "digest", "left")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    archives = stored(rows.select("page_id", "url", "url_key", F.lit(captured_at).alias("captured_at"), "payload",
                                  refers_to.alias("refers_to"))
                      .mapInArrow(partial(_write, folder=folder), "archive string"), "archive-names")
    runs = stored(archives.repartition(max(archives.count(), 1), "archive")
                  .mapInArrow(partial(_read, folder=folder), CAPTURE), "capture-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, CAPTURE)
