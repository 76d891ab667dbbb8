"""Web captures to WARC archives and back.

A capture is three records: the request, the response and its metadata; the
first and last name the response in ``WARC-Concurrent-To``. A payload that an
earlier capture already holds becomes a ``revisit`` record that refers to it.
Reading joins the records of each capture into one nested row.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise

END = "\r\n\r\n"
GZIP = b"\x1f\x8b"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are stored each time.
MIN_REVISIT_BYTES = 100
#: An archive is read as one value, so it stays well below the 2 GB that a value can hold.
CAPTURES_PER_FILE, ARCHIVE_BYTES = 2000, 1 << 29
RECORD = ("type string, record_id string, concurrent_to string, refers_to string, uri string, digest string, "
          "http string, fields string, payload binary")


def record(kind: Column | str, record_id: Column, uri: Column, block: Column, date: str, *headers: Column) -> Column:
    """One WARC record without the line ends that close it; null headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), uri), *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit(END), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write three records per row of ``pages`` as gzip archives under ``path``.

    Of captures with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
    smallest id is stored and the others revisit it. A null payload is empty, a
    null address is left out; ids are unique. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"),
        F.regexp_replace(url_col, r"[\x00-\x20\x7f]", "%20").alias("uri"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Only payloads with copies, and only their digests and ids, are matched; one digest may hold many rows.
    large = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("digest", "key")
    firsts = materialise(large.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"), "warc-firsts")
    revisits = large.join(firsts, "digest").where(F.col("key") != F.col("first")).select("key", "first")
    rows = rows.join(revisits, "key", "left")

    def name(of: Column, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), of.cast("string"), F.lit(f":{kind}>"))

    response, first = name(F.col("id"), "response"), F.col("first")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    host = F.coalesce(F.regexp_extract("uri", r"^\w+://([^/?#]*)", 1), F.lit(""))
    records = [
        record("request", name(F.col("id"), "request"), F.col("uri"),
               F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END)), date,
               concurrent, F.lit("Content-Type: application/http;msgtype=request")),
        record(F.when(first.isNull(), "response").otherwise("revisit"), response, F.col("uri"),
               F.concat(http, F.when(first.isNull(), F.col("payload")).otherwise("")), date,
               F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
               F.concat(F.lit("WARC-Refers-To: "), name(first, "response")),
               F.when(first.isNotNull(), f"WARC-Profile: {REVISIT_PROFILE}"),
               F.lit("Content-Type: application/http;msgtype=response")),
        record("metadata", name(F.col("id"), "metadata"), F.col("uri"), F.concat(F.lit("captureId: "), "id", F.lit("\r\n")),
               date, concurrent, F.lit("Content-Type: application/warc-fields")),
    ]
    size, small = F.octet_length("payload"), ARCHIVE_BYTES // CAPTURES_PER_FILE
    largest = pages.agg(F.max(F.octet_length(payload_col))).first()[0] or 0
    for some, bound in ((size <= small, small), (size > small, largest)):
        if bound == small or largest > small:
            (rows.where(some).select(F.explode(F.array(*records)).alias("value")).write.mode("append").option("lineSep", END).option("compression", "gzip")
             .option("maxRecordsPerFile", 3 * max(1, ARCHIVE_BYTES // bound)).text(path))


def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole archives (``content``, gzip or plain) as one row per record, found by the records' stated lengths."""
    names = [field.split(" ")[0] for field in RECORD.split(", ")]
    kinds = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names])
    for batch in batches:
        for archive in batch.column("content"):
            data, at, rows = archive.as_py(), 0, []
            data = gzip.decompress(data) if data.startswith(GZIP) else data
            while at < len(data):
                body = data.index(END.encode(), at) + len(END)
                version, *lines = data[at:body - len(END)].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"No WARC record at byte {at}")
                header = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                at = body + int(header["content-length"])
                block, http, fields = data[body:at], None, None
                if header["content-type"].startswith("application/http"):
                    http, _, block = block.partition(END.encode())
                else:
                    fields, block = block, None
                rows.append((header["warc-type"], header["warc-record-id"], header.get("warc-concurrent-to"),
                             header.get("warc-refers-to"), header.get("warc-target-uri"), header.get("warc-payload-digest"),
                             http and http.decode(), fields and fields.decode(), block))
                at += len(END)
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k.type) for k in kinds], schema=kinds)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata``.

    A revisit has an empty payload and names the response that holds it. ``stored_bytes`` and ``stored_digest``
    are those of the payload as it lies in the archive, and the payload itself is shuffled only if it is
    selected. Request or metadata are null if an archive lacks them.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse_archives, RECORD)
    stated = F.regexp_extract("http", r"(?i)\r\ncontent-length: *(\d+)", 1).cast("long")
    fields = {"type": F.col("type"), "uri": F.col("uri"), "refers_to": F.col("refers_to"),
              "digest": F.regexp_replace("digest", "^sha256:", ""), "payload_bytes": stated,
              "stored_bytes": F.octet_length("payload").cast("long"), "stored_digest": F.sha2("payload", 256), "payload": F.col("payload")}
    response = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("key"), *(column.alias(f"response_{name}") for name, column in fields.items()))

    def beside(kind: str, *columns: str) -> Column:
        return F.first(F.when(F.col("type") == kind, F.struct("record_id", *columns)), ignorenulls=True).alias(kind)

    others = (records.where(F.col("concurrent_to").isNotNull()).groupBy(F.col("concurrent_to").alias("key"))
              .agg(beside("request", "uri", "http"), beside("metadata", "fields")))
    # The response is nested after the join, so that its unused fields are dropped before it.
    nested = F.struct(F.col("key").alias("record_id"), *(F.col(f"response_{name}").alias(name) for name in fields))
    return response.join(others, "key", "left").select(
        F.regexp_extract("metadata.fields", r"captureId: (.*)\r\n", 1).alias("capture_id"), "request", nested.alias("response"), "metadata")
