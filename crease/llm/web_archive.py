"""WARC archives of crawled pages, and their captures in one global order.

Every task writes its pages to an archive of gzip members, one a record. Among
pages with equal payloads, that with the largest id is stored as a response; the
others become revisit records that name it. The task's index of its archive,
sorted by URL key, time and page id, is a run.

The runs are merged into capture histories as in an external sort. Merging uses
a loser tree, which finds the next capture with one comparison per level:

1. While there are more runs than one task should read at once, groups of them
   are merged into longer runs.
2. The captures are cut at quantiles of a sample of their places in the order.
   These are URL key, time and page id together, so the captures of a single URL
   may fill several parts. For each part one task merges its stretch of every run.

Runs are read in small portions, so a task's memory does not grow with the data.

A null payload counts as empty. A null URL has an empty key. Pages without a
capture time share the time of the crawl. A page without an id sorts first and is
always a response. An empty table gives no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm import shared_files
from crease.llm.shared_files import stored
from crease.llm.workers import with_package
from crease.session import fresh_dir

CRAWLED = "1970-01-01T00:00:00Z"
FENCE = 64  # captures of a run between two noted offsets
WAYS = 256  # runs that one task merges
PARTS = 32  # of the history, unless it has more captures than these hold
PART_CAPTURES = 1 << 20
SAMPLES_PER_PART = 50
NO_ID = -(1 << 63)

Capture = tuple[str, str, int, str, int, int]  # URL key, time, page_id, archive, offset, length
Place = tuple[str, str, int]  # of a capture in the order: its first three fields


def url_key(url: str | None) -> str:
    """The URL with its host's names reversed, so that a site's pages sort together."""
    url = _clean(url or "").strip().lower()
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = parts.netloc.rpartition("@")[2]
    except ValueError:  # brackets that are no address
        return url
    name, _, port = host.partition(":") if not host.startswith("[") else (host, "", "")
    name = name.removeprefix("www.")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(name.split('.')))}{':' + port if port else ''}){parts.path or '/'}{query}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _clean(value: str) -> str:
    return re.sub(r"[\t\r\n]+", " ", value)


def record(page_id: int | None, url: str | None, time: str, payload: bytes, original: int | None) -> bytes:
    """A response record, or a revisit record if `original` holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", time), ("WARC-Target-URI", _clean(url or "")), ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
    ]
    if original is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{original}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of a record that `record` wrote, its payload checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(number) if (number := fields.get(name, "")[len("<urn:page:") : -1]) else None
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
    }


RUN = "run string, captures long, fences array<struct<url_key: string, time: string, page_id: long, offset: long>>, size long"
FENCES = pa.list_(pa.struct([("url_key", pa.string()), ("time", pa.string()), ("page_id", pa.int64()), ("offset", pa.int64())]))


def _capture(line: bytes) -> Capture:
    key, time, page, archive, offset, length = line.decode().split("\t")
    return key, time, int(page), archive, int(offset), int(length)


def _write_run(name: str, captures: Iterable[Capture]) -> pa.RecordBatch:
    """Store captures that are in order; returns the run's row."""
    fences, n, size = [], 0, 0
    with shared_files.open_output(name) as index:
        for n, capture in enumerate(captures, 1):
            if n % FENCE == 1:
                fences.append(dict(zip(("url_key", "time", "page_id", "offset"), (*capture[:3], size))))
            line = "\t".join(map(str, capture)).encode() + b"\n"
            index.write(line)
            size += len(line)
    columns = [pa.array([name]), pa.array([n], pa.int64()), pa.array([fences], FENCES), pa.array([size], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["run", "captures", "fences", "size"])


def write_archives(pages: DataFrame, folder: str, time_column: str | None = None) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives with sorted indexes; returns the runs."""
    shared_files.make_dir(f"{folder}/archives")
    time = F.coalesce(F.col(time_column).cast("string"), F.lit(CRAWLED)) if time_column else F.lit(CRAWLED)
    html = F.coalesce(F.col("html"), F.lit(""))
    # Only payloads that occur more than once; a page that is alone needs no partner.
    last = pages.groupBy(F.sha2(html, 256).alias("hash")).agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    last = stored(last.select("hash", "last"), "repeated-payloads")
    rows = pages.select(F.col("page_id").cast("long"), "url", time.alias("time"), html.alias("html"), F.sha2(html, 256).alias("own"))
    rows = rows.join(last, F.col("own") == F.col("hash"), "left").select(
        "page_id", "url", "time", "html", F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, captures, at = shared_files.new_name(f"{folder}/archives", ".warc.gz"), [], 0
        sink = None
        for batch in batches:
            for page, url, when, text, original in zip(*(c.to_pylist() for c in batch.columns)):
                sink = sink or shared_files.open_output(name)
                member = gzip.compress(record(page, url, when, text.encode(), original), 5, mtime=0)
                sink.write(member)
                captures.append((url_key(url), _clean(when), NO_ID if page is None else page, name, at, len(member)))
                at += len(member)
        if sink is None:
            return
        sink.close()
        yield _write_run(f"{name}.run", sorted(captures))

    return stored(rows.transform(with_package).mapInArrow(write, RUN), "runs")


class LoserTree:
    """Merges sorted iterators: each inner node keeps the loser of its match, the winner goes up."""

    def __init__(self, sources: list[Iterator[Capture]]):
        self.sources, self.k = sources, max(1, len(sources))
        self.heads = [next(s, None) for s in sources] or [None]
        self.losers = [-1] * self.k
        for i in range(self.k):
            self._play(i)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x <= y)

    def _play(self, winner: int) -> None:
        node = (winner + self.k) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if not self._before(winner, other):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[Capture]:
        while (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.sources[winner], None)
            self._play(winner)


def _stretch(run: str, begin: int, end: int, low: Place | None = None, high: Place | None = None) -> Iterator[Capture]:
    """The captures of a run with low <= place < high, all between two offsets; None leaves a side open."""
    with shared_files.open_input(run) as source:
        source.seek(begin)
        rest = b""
        while begin < end:
            data = source.read(min(1 << 16, end - begin))
            begin += len(data)
            *lines, rest = (rest + data).split(b"\n")
            for line in lines:
                capture = _capture(line)
                if high is not None and capture[:3] >= high:
                    return
                if low is None or capture[:3] >= low:
                    yield capture


def merge_runs(runs: DataFrame, ways: int = WAYS) -> DataFrame:
    """`runs` merged into longer ones until there are at most `ways`."""
    while (n := runs.count()) > ways:
        groups = -(-n // ways)
        folder = fresh_dir(runs.sparkSession, "merged-runs")
        shared_files.make_dir(folder)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns))]
            if own:
                yield _write_run(shared_files.new_name(folder, ".run"), LoserTree([_stretch(run, 0, size) for run, size in own]))

        # Runs take turns at the groups, so that none gets more than its share.
        turn = (F.row_number().over(Window.orderBy("run")) % groups).cast("int")
        dealt = runs.select("run", "size", turn.alias("turn")).repartitionById(groups, "turn").select("run", "size")
        runs = stored(dealt.transform(with_package).mapInArrow(merge, RUN), "runs")
    return runs


def _cuts(runs: DataFrame, parts: int) -> list[Place]:
    """Places that cut the captures of `runs` into at most `parts` parts of about equal size."""
    fences = runs.select(F.explode("fences").alias("f")).select("f.url_key", "f.time", "f.page_id")
    drawn = fences.orderBy(F.xxhash64("url_key", "time", "page_id")).limit(parts * SAMPLES_PER_PART)
    places = sorted(map(tuple, drawn.collect()))
    return sorted({places[len(places) * i // parts] for i in range(1, parts)}) if places else []


HISTORY = "part int, place long, url_key string, time string, page_id long, archive string, offset long, length long"


def capture_history(runs: DataFrame, parts: int = PARTS, ways: int = WAYS) -> DataFrame:
    """All captures in order of URL key, time and page id: sorted by (part, place)."""
    runs = merge_runs(runs, ways)
    captures = runs.agg(F.sum("captures")).first()[0] or 0
    bounds = [None, *_cuts(runs, max(parts, -(-captures // PART_CAPTURES))), None]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for run, fences, size in zip(*(c.to_pylist() for c in batch.columns)):
                places, offsets = [(f["url_key"], f["time"], f["page_id"]) for f in fences], [*(f["offset"] for f in fences), size]
                for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    begin = offsets[max(0, bisect_left(places, low) - 1)] if low is not None else 0
                    end = offsets[bisect_left(places, high)] if high is not None else size
                    if begin < end:
                        out.append((part, run, begin, end))
            kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64()]  # every run has captures
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], ["part", "run", "begin", "end"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [x for batch in batches for x in zip(*(c.to_pylist() for c in batch.columns))]
        rows = []
        for place, capture in enumerate(LoserTree([_stretch(run, begin, end, *bounds[part : part + 2]) for part, run, begin, end in own])):
            rows.append((own[0][0], place, *capture))
            if len(rows) == 5000:
                yield _history(rows)
                rows = []
        if rows:
            yield _history(rows)

    split = runs.select("run", "fences", "size").transform(with_package).mapInArrow(stretches, "part int, run string, begin long, end long")
    return split.repartitionById(len(bounds) - 1, "part").mapInArrow(merge, HISTORY).withColumn("page_id", F.nullif("page_id", F.lit(NO_ID)))


def _history(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], [x.split()[0] for x in HISTORY.split(", ")])


READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url_key string, part int, place long"


def read_captures(history: DataFrame) -> DataFrame:
    """What the archives hold for every capture of `history`, each record read at its offset."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict = {}
        for batch in batches:
            out = []
            for part, place, key, archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive not in files:
                    if len(files) >= 256:
                        files.pop(next(iter(files))).close()
                    files[archive] = shared_files.open_input(archive)
                files[archive].seek(offset)
                out.append((*parse(gzip.decompress(files[archive].read(length))).values(), key, part, place))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
            columns = list(zip(*out)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], [x.split()[0] for x in READ.split(", ")])
        for file in files.values():
            file.close()

    return history.select("part", "place", "url_key", "archive", "offset", "length").transform(with_package).mapInArrow(read, READ)
