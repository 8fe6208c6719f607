"""Writing web captures to WARC archives and assembling them again.

A capture is three records: the response (or a revisit, if another capture has
the same payload), the request and metadata.  The last two name the first in
``WARC-Concurrent-To``, and reading joins them through it to one nested row.

Archives are gzip files that Spark's text writer and reader handle as streams
cut at blank lines, so they can be on any file system that Spark can reach, a
lost task is simply repeated, and no archive has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value
from annolytics.llm.joins import broadcast_if_small

CRLF = "\r\n"

#: Ends every record; also the blank line between a record's header and its content.
BLANK_LINE = CRLF + CRLF

#: Payloads of fewer bytes are always stored.
LEAST_REVISIT = 100


def _record_id() -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))


def _lines(**fields: Column | str) -> Column:
    """``Name: value`` lines; fields that are null are left out."""
    return F.concat_ws(CRLF, *[F.concat(F.lit(name.replace("_", "-") + ": "), F.lit(v) if isinstance(v, str) else v.cast("string"))
                               for name, v in fields.items()])


def _record(content: Column, **fields: Column | str) -> Column:
    head = _lines(**fields, Content_Length=F.octet_length(content))
    return F.concat(F.lit("WARC/1.1" + CRLF), head, F.lit(BLANK_LINE), content)


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes ``page_id, url, html`` as one capture per row to new archives in ``path``.

    Of equal payloads of ``LEAST_REVISIT`` bytes or more, that with the smallest
    id is stored, and the others refer to it.  Null html is an empty payload.
    Blanks and line breaks in addresses are percent-encoded.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    captures = pages.select(
        "page_id", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"),
        F.octet_length(html).alias("size"), url.alias("url"))
    shared = captures.where(F.col("size") >= LEAST_REVISIT).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("page_id").alias("_first"),
        F.min_by("url", "page_id").alias("_url"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        "_digest", "_first", "_url").checkpoint()
    again = F.coalesce(F.col("page_id") != F.col("_first"), F.col("_first").isNotNull())
    known = captures.join(broadcast_if_small(shared), F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", "digest", "size", F.when(again, F.col("_first")).alias("refers_to"),
        F.when(again, F.col("_url")).alias("first_url"), _record_id().alias("main"), _record_id().alias("asked"),
        _record_id().alias("about"))

    reply = "HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8"
    same = {"WARC_Date": date, "WARC_Target_URI": F.col("url")}
    payload = F.concat(F.lit("sha256:"), "digest")
    response = _record(
        F.concat(F.lit(reply + BLANK_LINE), "html"), WARC_Type="response", WARC_Record_ID=F.col("main"), **same,
        WARC_Payload_Digest=payload, Content_Type="application/http;msgtype=response")
    revisit = _record(
        F.lit(reply + BLANK_LINE), WARC_Type="revisit", WARC_Record_ID=F.col("main"), **same, WARC_Payload_Digest=payload,
        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        WARC_Refers_To_Target_URI=F.col("first_url"), WARC_Refers_To_Date=date,
        Content_Type="application/http;msgtype=response")
    host = F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract("url", r"^[a-z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    request = _record(
        F.concat(F.lit("GET "), F.when(target == "", F.lit("/")).otherwise(target), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(BLANK_LINE)),
        WARC_Type="request", WARC_Record_ID=F.col("asked"), **same, WARC_Concurrent_To=F.col("main"),
        Content_Type="application/http;msgtype=request")
    metadata = _record(
        F.concat(_lines(page_id=F.col("page_id"), payload_bytes=F.col("size"), refers_to_page=F.col("refers_to")), F.lit(CRLF)),
        WARC_Type="metadata", WARC_Record_ID=F.col("about"), **same, WARC_Concurrent_To=F.col("main"),
        Content_Type="application/warc-fields")
    known.select(F.concat_ws(
        BLANK_LINE, request, F.when(F.col("refers_to").isNull(), response).otherwise(revisit), metadata).alias("value")
    ).write.option("lineSep", BLANK_LINE).option("compression", "gzip").text(path)


#: Header field of each text column of a record.
HEADERS = {
    "record_id": "warc-record-id", "concurrent_to": "warc-concurrent-to", "type": "warc-type", "uri": "warc-target-uri",
    "date": "warc-date", "refers_to_uri": "warc-refers-to-target-uri", "digest": "warc-payload-digest",
    "content_type": "content-type",
}

#: Bytes of content in one batch of records.
BATCH = 8_000_000


def records_of(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and content of each record, from an archive's bytes cut at blank lines.

    An incomplete last record is left out.
    """
    end, rest = BLANK_LINE.encode(), b""
    while True:
        rest = rest.lstrip(b"\r\n")
        while end not in rest:
            piece = next(pieces, None)
            if piece is None:
                return
            rest = (rest + piece + end).lstrip(b"\r\n")
        head, _, rest = rest.partition(end)
        if not head.startswith(b"WARC/"):
            continue
        fields = {}
        for line in head.decode("utf-8", "replace").split(CRLF)[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        size, parts, held = int(fields.get("content-length", 0)), [rest], len(rest)
        while held < size:
            piece = next(pieces, None)
            if piece is None:
                return
            parts += [piece, end]
            held += len(piece) + len(end)
        whole = b"".join(parts)
        rest = whole[size:]
        yield fields, whole[:size]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, held, size = [*HEADERS, "payload"], [], 0

    def batch() -> pa.RecordBatch:
        kinds = [pa.string()] * len(HEADERS) + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)

    rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
    for _, archive in groupby(rows, key=itemgetter(0)):
        for fields, content in records_of(map(itemgetter(1), archive)):
            if fields.get("content-type", "").startswith("application/http"):
                content = content.partition(BLANK_LINE.encode())[2]
            held.append((*map(fields.get, HEADERS.values()), content))
            size += len(content)
            if size > BATCH:
                yield batch()
                held, size = [], 0
    if held:
        yield batch()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip archives in ``path``: header fields and ``payload``.

    The payload of a request or response is what follows its HTTP header.
    """
    pickle_by_value(__name__)
    schema = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
    pieces = spark.read.option("lineSep", BLANK_LINE).text(path)
    return pieces.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(_parse_batches, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and structs ``response``, ``request`` and ``metadata``.

    Records belong together if one names the other in ``concurrent_to``.  Parts
    that an archive lacks are null; a revisit counts as a response.  One shuffle
    joins all three, so drop columns that aren't needed first.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def part(name: str, *types: str) -> Column:
        return F.first(F.when(F.col("type").isin(*types), whole), ignorenulls=True).alias(name)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("response", "response", "revisit", "resource"), part("request", "request"), part("metadata", "metadata"))
