"""WARC archives of captured pages, and their merged capture index.

Payloads that were captured before are stored once; later copies become
revisit records.  Reading the archives gives one sorted run of index entries
per file.  The runs are dealt out by key range, and each range merges its
pieces with a loser tree, so the index is in one global order of URL key,
capture time and page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.llm.worktables import WorkTables

#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
#: Files are read back whole, so none holds more than 32 MB of payloads, or one
#: page.  Pages of up to so many bytes share files of so many records.
FILE_SHAPES = ((1 << 13, 4096), (1 << 17, 256), (1 << 21, 16), (1 << 31, 1))

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY_SCHEMA = (
    "url_key string, captured_at string, page_id bigint, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, file string, offset bigint"
)


def url_key(url: Column) -> Column:
    """Sortable key: host labels from the top domain down, then the path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def utc_text(seconds: Column) -> Column:
    """Seconds since 1970 as an ISO time in UTC, whatever the session's zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    parts = [F.floor(F.pmod(seconds, F.lit(span)) / unit) for span, unit in ((86400, 3600), (3600, 60), (60, 1))]
    return F.concat(day.cast("string"), F.lit("T"), F.format_string("%02d:%02d:%02dZ", *parts))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: str = "captured_at",
    work: WorkTables | None = None,
) -> None:
    """Write one WARC record per row below ``path``.

    Of equal payloads of ``REVISIT_BYTES`` or more, the one with the largest
    page id is stored; rows repeating that id are stored too, all others
    refer to it.  Null pages have an empty payload, null urls an empty
    target; blanks and control characters in urls are percent-encoded as
    blanks.
    """
    work = work or WorkTables(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html), F.lit(""))
    captures = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        utc_text(F.unix_seconds(F.col(captured_at).cast("timestamp"))).alias("captured_at"),
        payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("bytes"),
        F.sha1(payload.cast("binary")).alias("digest"),
    )
    copies = (
        captures.filter(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    captures = captures.join(work.write(copies, "copies"), ["digest", "bytes"], "left")
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    def header(key: str, value: Column) -> Column:
        return F.concat(F.lit(f"{key}: "), value, F.lit(_CRLF))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        header("Content-Length", F.col("bytes").cast("string")),
        F.lit(_CRLF),
    )
    block_bytes = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("page_id"))),
        header("WARC-Date", F.coalesce("captured_at", F.lit(""))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            revisit, F.concat(header("WARC-Profile", F.lit(_REVISIT_PROFILE)), header("WARC-Refers-To", name(F.col("holder"))))
        ).otherwise(""),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", block_bytes.cast("string")),
        F.lit(_CRLF),
        http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    stored = F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    largest = captures.agg(F.max(stored)).first()[0] or 0
    lowest = -1
    for limit, records in FILE_SHAPES:
        if lowest < largest:
            own = captures.filter((stored > lowest) & (stored <= limit)).select(record.alias("value"))
            # Two line ends close a record, which is what parts the writer's rows.
            own.write.options(lineSep=_CRLF * 2, maxRecordsPerFile=records).text(f"{path}/up-to-{limit}")
        lowest = limit


def parse_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split(_CRLF)[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        yield at, headers, content[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def _page(name: str | None) -> int | None:
    number = (name or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def _entry(file: str, offset: int, headers: dict[str, str], block: bytes) -> dict:
    """Index entry of a record; a stored payload is measured and digested anew."""
    head, payload = block.split(b"\r\n\r\n", 1)
    revisit = headers["WARC-Type"] == "revisit"
    length = int(head.rsplit(b"Content-Length: ", 1)[1])
    return {
        "url": headers["WARC-Target-URI"],
        "captured_at": headers["WARC-Date"],
        "page_id": _page(headers["WARC-Record-ID"]),
        "record_type": headers["WARC-Type"],
        "refers_to": _page(headers.get("WARC-Refers-To")),
        "payload_bytes": length if revisit else len(payload),
        "payload_digest": headers["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
        "file": file,
        "offset": offset,
    }


class LoserTree:
    """Merges sorted runs; each step replays one path from leaf to root."""

    def __init__(self, runs: Iterable[Iterable[tuple]]) -> None:
        self.runs = [iter(run) for run in runs]
        self.heads = [self._next(i) for i in range(len(self.runs))]
        self.losers = [0] * len(self.runs)
        self.winner = self._play(1) if len(self.runs) > 1 else 0

    def _next(self, run: int) -> tuple:
        item = next(self.runs[run], None)
        return (True,) if item is None else (False, item)

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        one, two = self._play(2 * node), self._play(2 * node + 1)
        if self.heads[two] < self.heads[one]:
            one, two = two, one
        self.losers[node] = two
        return one

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and not self.heads[self.winner][0]:
            yield self.heads[self.winner][1]
            best = self.winner
            self.heads[best] = self._next(best)
            node = (best + len(self.runs)) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[best]:
                    best, self.losers[node] = self.losers[node], best
                node //= 2
            self.winner = best


def sorted_runs(keys: list[tuple]) -> list[list[tuple]]:
    """Cut rows into runs wherever the order breaks."""
    runs: list[list[tuple]] = []
    for key in keys:
        if runs and runs[-1][-1] <= key:
            runs[-1].append(key)
        else:
            runs.append([key])
    return runs


def capture_index(spark: SparkSession, path: str, work: WorkTables | None = None) -> DataFrame:
    """Index entries (``ENTRY_SCHEMA``) of all archives below ``path``.

    Rows are in order of URL key, capture time and page id, within each
    partition and from one partition to the next.  An empty folder gives no
    rows.
    """
    work = work or WorkTables(spark, "warc-index")
    raw = ENTRY_SCHEMA.replace("url_key", "url")
    names = [field.split()[0] for field in ENTRY_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                entries = [_entry(file.as_py(), *record) for record in parse_records(content.as_py())]
                if entries:
                    yield pa.RecordBatch.from_pylist(entries, _entry_types("url"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        key = zip(
            table["url_key"].to_pylist(),
            table["captured_at"].to_pylist(),
            ((p is not None, p or 0) for p in table["page_id"].to_pylist()),
            range(len(table)),
        )
        order = [k[-1] for k in LoserTree(sorted_runs(list(key)))]
        yield from table.take(pa.array(order)).to_batches(max_chunksize=10_000)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")
    entries = files.mapInArrow(read, raw).withColumn("url_key", url_key(F.col("url"))).select(*names)
    order = ["url_key", "captured_at", "page_id"]
    runs = work.write(entries.sortWithinPartitions(*order), "runs")
    return runs.repartitionByRange(*order).mapInArrow(merge, ENTRY_SCHEMA)


def _entry_types(first: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    fields = [field.split() for field in ENTRY_SCHEMA.split(", ")]
    return pa.schema([(first if name == "url_key" else name, kinds[kind]) for name, kind in fields])
