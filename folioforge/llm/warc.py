"""Web archives: write captures as WARC records, read them, and put each capture
together again from its request, response and metadata records.

The three records of a capture name each other: request and metadata carry the id
of the response in ``WARC-Concurrent-To``.  Records are written and read with
Spark's text source, whose line end is here the blank line that ends a record, so
archives can lie wherever Spark reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm.storage import stored
from folioforge.session import fresh_folder
from folioforge.sources.tables import read_table

END = "\r\n\r\n"
# Shorter payloads are always stored: a revisit record would not save anything.
SHORTEST_REVISIT = 100

RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("target_uri", pa.string()),
    ("date", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("fields", pa.map_(pa.string(), pa.string()))])
RECORD_DDL = ("record_id string, type string, concurrent_to string, target_uri string, date string, payload binary, "
              "payload_bytes long, payload_digest string, fields map<string,string>")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """``name: value`` lines; fields that are null are left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v)) for name, v in fields])


def _record(kind: str | Column, body: Column, *fields: tuple[str, Column | str]) -> Column:
    head = _lines(("WARC-Type", kind), *fields, ("Content-Length", F.octet_length(body).cast("string")))
    return F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(END), body)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write a request, a response and a metadata record per row to gzipped archives in ``path``.

    Of equal payloads of at least 100 bytes, the one with the smallest id is stored;
    the others become revisit records without it.  A null payload is empty.  Rows
    that repeat the smallest id too are stored in full, and so are payloads of which
    no row has an id.  Control characters and spaces in urls are written in per cent
    notation.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    # Only payloads that occur twice; as a stored table, so that Spark knows whether
    # it is small enough to broadcast.
    first = stored(rows.where(F.octet_length("html") >= SHORTEST_REVISIT).groupBy("digest")
                   .agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1 and first is not null")
                   .select("digest", "first"), "repeated-payloads")
    rows = rows.join(first, "digest", "left").withColumn("again", F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
    url = F.col("url")
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}")) if code in (9, 10, 13, 32) else url
    rows = rows.select("*", url.alias("uri"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                       *[F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias(k) for k in ("request", "response", "metadata")])
    common = (("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("uri")))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length("html").cast("string"))), F.lit(END),
        F.when(F.col("again"), "").otherwise(F.col("html")))
    asked = F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1"), F.lit(END))
    notes = _lines(("page", F.col("id").cast("string")), ("refers-to-page", F.when(F.col("again"), F.col("first").cast("string"))))
    profile = F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    records = F.array(
        _record("request", asked, ("WARC-Record-ID", F.col("request")), ("WARC-Concurrent-To", F.col("response")), *common,
                ("Content-Type", "application/http;msgtype=request")),
        _record(F.when(F.col("again"), "revisit").otherwise("response"), answer, ("WARC-Record-ID", F.col("response")), *common,
                ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), ("WARC-Profile", profile),
                ("Content-Type", "application/http;msgtype=response")),
        _record("metadata", notes, ("WARC-Record-ID", F.col("metadata")), ("WARC-Concurrent-To", F.col("response")), *common,
                ("Content-Type", "application/warc-fields")))
    rows.select(F.explode(records)).write.option("lineSep", END).option("compression", "gzip").text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.decode().strip().lower(): value.decode().strip() for name, _, value in pairs}


def _parsed(head: dict[str, str], body: bytes) -> dict:
    """One row of ``RECORD``.  The digest is that of the payload itself; for a revisit,
    which has none, digest and size are those it declares."""
    kind = head.get("warc-type")
    row = {"record_id": head.get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
           "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"), "payload": body, "fields": []}
    if "application/http" in head.get("content-type", ""):
        start, _, row["payload"] = body.partition(b"\r\n\r\n")
        row["fields"] = list(_fields(start.partition(b"\r\n")[2]).items())
    elif "warc-fields" in head.get("content-type", ""):
        row["fields"] = list(_fields(body).items())
    row["payload_bytes"] = len(row["payload"])
    if kind == "revisit":
        row["payload"] = None
        row["payload_bytes"] = int(dict(row["fields"]).get("content-length", 0))
        row["payload_digest"] = head.get("warc-payload-digest", "").rpartition(":")[2]
    else:
        row["payload_digest"] = hashlib.sha256(row["payload"]).hexdigest()
    return row


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between blank lines.

    A record's length is in its head, so blank lines inside it do no harm.
    """
    end, rest = END.encode(), b""
    for batch in batches:
        data = rest + b"".join(piece + end for piece in batch.column(0).to_pylist())
        rows, at = [], 0
        while True:
            while data[at:at + 1] in (b"\r", b"\n"):
                at += 1
            stop = data.find(end, at)
            if stop < 0:
                break
            head = _fields(data[at:stop])
            body = stop + len(end)
            after = body + int(head["content-length"])
            if after > len(data):
                break
            rows.append(_parsed(head, data[body:after]))
            at = after
        rest = data[at:]
        yield pa.RecordBatch.from_pylist(rows, RECORD)
    if rest.strip():
        raise ValueError("an archive ends within a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives in ``path``; fails if one is cut short."""
    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(_parse, RECORD_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, target_uri, date, request, response, metadata``.

    Request and metadata records belong to the response or revisit that they are
    concurrent to.  The fields of a record that is missing are null, as are those of a
    response that is only named.  Fields that ``records`` lacks are left out.
    """
    answers = F.col("type").isin("response", "revisit")

    def of(which: Column, *names: str) -> list[Column]:
        return [F.first(F.when(which, F.col(n)), ignorenulls=True) for n in names]

    columns = {"request": ("record_id", "fields"), "response": ("record_id", "type", "payload", "payload_bytes", "payload_digest", "fields"),
               "metadata": ("record_id", "fields")}
    columns = {part: [n for n in names if n in records.columns] for part, names in columns.items()}
    which = {"request": F.col("type") == "request", "response": answers, "metadata": F.col("type") == "metadata"}
    flat = records.groupBy(F.when(answers, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")).alias("capture_id")).agg(
        F.first("target_uri", ignorenulls=True).alias("target_uri"), F.first("date", ignorenulls=True).alias("date"),
        *[c.alias(f"{part}_{n}") for part, names in columns.items() for n, c in zip(names, of(which[part], *names))])
    nested = [F.struct(*[F.col(f"{part}_{n}").alias(n) for n in names]).alias(part) for part, names in columns.items()]
    return flat.select("capture_id", "target_uri", "date", *nested)


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, and list the captures read back from them."""
    path = fresh_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    # Sizes and digests stand in the records, so the payloads need not be moved.
    return assemble_captures(read_archives(spark, path).drop("payload")).select(
        F.col("metadata.fields")["page"].cast("long").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.col("metadata.fields")["refers-to-page"].cast("long").alias("refers_to"))
