"""Web archives: writing pages as WARC records, reading them, and their capture index.

Equal payloads are stored once, as a response; later ones are revisit records that
refer to it. Archives are plain WARC/1.1 files that Spark's text writer makes and
commits, so a repeated task leaves no broken archive. Every archive that is read
gives a run of index lines sorted by url key and time. The index is cut into ranges
of bounded size, and each is merged from its runs by a tournament of losers, so all
captures of a url come out in order of time, over all archives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabquant.llm.words import stored
from tabquant.session import new_work_folder

END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, position long")

#: Most bytes of a page, and how many pages up to that size share an archive: about
#: 128 MB of them, since an archive is read as a whole. Larger pages have their own.
ARCHIVE_SIZES = ((1 << 16, 2_000), (1 << 20, 125), (1 << 24, 8), (1 << 31, 1))


def url_key(url: str) -> str:
    """The url with its host's labels reversed, so that pages of one domain sort side by side."""
    rest = url.partition("://")[2] or url
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def with_originals(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``digest``, ``size`` and ``original``: the smallest page_id with an equal payload.

    ``original`` is null for payloads that occur once or are under ``least_bytes``. All
    else but ``page_id``, ``url``, ``html`` and ``captured_at`` is dropped.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "captured_at", html.alias("html"), F.sha2(html, 256).alias("digest"),
                         F.octet_length(html).cast("long").alias("size"))
    repeated = stored(sized.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    return sized.join(repeated, "digest", "left")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100,
                   archive_sizes: Sequence[tuple[int, int]] = ARCHIVE_SIZES) -> None:
    """Write one record per page into the new folder ``folder``, in archives of bounded size.

    A column ``captured_at`` tells when a page was taken, like ``2024-05-31T12:00:00Z``;
    pages without one count as taken at the start of 1970. A revisit record has no payload, but states the digest and length of the one that
    it refers to. Blanks and control characters in a url are escaped; a null url is empty.
    """
    taken = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(None)
    known = with_originals(pages.select("page_id", "url", "html", F.coalesce(
        taken, F.lit("1970-01-01T00:00:00Z")).alias("captured_at")), least_bytes)
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    safe_url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    head: Column = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.coalesce(record_id(F.col("page_id")), F.lit("<urn:page:>"))),
        line("WARC-Target-URI", safe_url), line("WARC-Date", F.col("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", record_id(F.col("original")))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(""),
        line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))))
    payload = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    least = -1
    for most, records in archive_sizes:
        part = known.where((F.col("size") > least) & (F.col("size") <= most))
        part.select(F.concat(head, F.lit(END), payload).alias("value")).write.mode("append").option(
            "lineSep", END).option("maxRecordsPerFile", records).text(folder)
        least = most


def records_of(archive: bytes) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """Position, headers and payload of every record, by the stated lengths."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        body = archive.index(END.encode(), at) + len(END)
        lines = archive[at:body].decode().split("\r\n")
        headers = dict(h.split(": ", 1) for h in lines[1:] if h)
        end = body + int(headers["Content-Length"])
        yield at, headers, view[body:end]
        at = end + len(END)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One index line per record of all archives in ``folder``; each archive's lines are sorted.

    Sizes and digests of responses are taken from the payloads that were read; one that
    doesn't have the digest in its header is an error. Those of revisits are as stated.
    """
    arrow = to_arrow_schema(StructType.fromDDL(CAPTURE))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                lines = []
                for at, headers, payload in records_of(content.as_py()):
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if headers["WARC-Type"] == "response" and digest != hashlib.sha256(payload).hexdigest():
                        raise ValueError(f"damaged record at byte {at} of {path}")
                    lines.append((url_key(headers["WARC-Target-URI"]), headers["WARC-Date"],
                                  _page(headers["WARC-Record-ID"]), int(headers["X-Payload-Length"]), digest, headers["WARC-Type"],
                                  _page(headers.get("WARC-Refers-To")), path.rpartition("/")[2], at))
                lines.sort(key=_order)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*lines) if lines else [[]] * len(arrow), arrow.types)], schema=arrow)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, CAPTURE)


def _order(line: tuple) -> tuple:
    """Url key and time, then archive and position, which tell all records apart."""
    return line[0], line[1], line[7], line[8]


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs; each inner node of the tree keeps the run that lost there."""
    k = len(runs)
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    rank = lambda r: (heads[r] is None, () if heads[r] is None else _order(heads[r]))
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if rank(a) <= rank(b) else (b, a)
    best = winners[1] if k else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + k) // 2
        while node:
            if rank(losers[node]) < rank(best):
                best, losers[node] = losers[node], best
            node //= 2


def _unpacked(run: pa.Table) -> Iterator[tuple]:
    for at in range(0, len(run), 256):
        yield from zip(*(c.to_pylist() for c in run.slice(at, 256).columns))


def sorted_runs(lines: pa.Table) -> Iterator[Iterator[tuple]]:
    """Cut index lines where an archive ends or the order breaks; each run is unpacked as it is read."""
    if not len(lines):
        return
    lines = lines.combine_chunks()
    pairs = [(lines[c][1:], lines[c][:-1]) for c in ("archive", "url_key", "captured_at", "position")]
    falls = pa.array([False] * (len(lines) - 1))
    for now, before in reversed(pairs[1:]):
        falls = pc.or_(pc.less(now, before), pc.and_(pc.equal(now, before), falls))
    ends = pc.or_(falls, pc.not_equal(*pairs[0])).to_numpy()
    cuts = [0, *(np.flatnonzero(ends) + 1).tolist(), len(lines)]
    for a, b in zip(cuts, cuts[1:]):
        yield _unpacked(lines.slice(a, b - a))


def capture_history(captures: DataFrame, range_lines: int = 250_000) -> DataFrame:
    """All captures in order of url key and time, over all archives.

    ``captures`` are stored index lines. Ranges of about ``range_lines`` are cut by the
    full order, so even a url with a great many captures is spread over several tasks.
    A task holds its range packed and unpacks only the heads of its runs.
    """
    arrow = to_arrow_schema(captures.schema)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = merge_runs(list(sorted_runs(pa.Table.from_batches(batches, schema=arrow))))
        while part := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), arrow.types)], schema=arrow)

    ranges = captures.count() // range_lines + 1
    return captures.repartitionByRange(ranges, "url_key", "captured_at", "archive", "position").mapInArrow(
        merge, captures.schema)


def archive_pages(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read them back and return their history.

    See :func:`write_archives` for the columns.
    """
    folder = new_work_folder(pages.sparkSession, "archives")
    write_archives(pages, folder, least_bytes=least_bytes)
    return capture_history(stored(read_captures(pages.sparkSession, folder), "captures"))
