"""Convert web archives in the old ARC format to WARC, and read WARC files.

An ARC file opens with a description of itself that names its version and the
fields of the header line before each record; the last field is the record's
length. Each record becomes a WARC record with an identifier made from its
archive and offset, an ISO timestamp, a type and a SHA-256 payload digest. Of
records with the same payload only the first is stored in full; the others
become revisits, which keep the HTTP header and refer to the first.

Archives are rows of ``path`` and ``content``, as Spark's ``binaryFile`` source
reads them, one archive to a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.common import checkpointed, small

#: Shorter payloads are always stored: a revisit would save nothing.
LEAST_SHARED = 100
#: Records in one file, so that a reader can hold a file in memory.
RECORDS_PER_FILE = 2_000
_END = "\r\n\r\n"


def _split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP header and payload; blocks of other protocols are all payload."""
    if block.startswith(b"HTTP/"):
        head, found, payload = block.partition(b"\r\n\r\n")
        if found:
            return head.decode("latin-1"), payload
    return "", block


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record after the archive's own description.

    The field names come from the description, so both versions of the format
    are read alike. If a header line or the description is damaged, the rest of
    the archive is given as one record without fields.
    """
    at, names = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        stop = content.find(b"\n", at)
        line = content[at : stop if stop >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        described = line.startswith("filedesc://")
        # Addresses may hold spaces, the fields after them may not.
        values = line.rsplit(" ", 4 if described else len(names) - 1)
        if stop < 0 or not values[-1].isdigit() or (not described and len(values) != len(names)):
            yield at, {}, content[at:]
            return
        end = stop + 1 + int(values[-1])
        block = content[stop + 1 : end]
        if described:
            about = block.decode("utf-8", "replace").split("\n")
            if len(about) < 2 or not about[1].split():
                yield at, {}, content[at:]
                return
            names = about[1].split()
        else:
            yield at, dict(zip(names, values)), block
        at = end


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC archives, with what WARC needs to know about each."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for offset, fields, block in parse_arc(content or b""):
                    head, payload = _split_http(block)
                    rows.append((
                        path, offset, fields.get("URL"), fields.get("IP-address"), fields.get("Archive-date"),
                        fields.get("Content-type"), head, payload, len(payload), hashlib.sha256(payload).hexdigest(),
                    ))
                yield pd.DataFrame(rows, columns=names)

    schema = (
        "archive string, offset long, url string, ip string, captured string, content_type string, "
        "http_header string, payload binary, payload_bytes long, payload_digest string"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    return archives.select("path", "content").mapInPandas(parse, schema)


def to_warc(records: DataFrame, first_by: Column | None = None) -> DataFrame:
    """Give ARC records their WARC identifier, timestamp and type.

    Of records with the same payload of at least ``LEAST_SHARED`` bytes, the one
    with the smallest ``first_by`` (by default the earliest capture) is a
    ``response``, or a ``resource`` if it has no HTTP header; the others are
    ``revisit`` records and ``refers_to`` names its identifier.
    """
    digits = F.md5(F.concat_ws("#", "archive", "offset"))
    identifier = F.concat(
        F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">")
    )
    moment = F.try_to_timestamp(F.rpad("captured", 14, "0"), F.lit("yyyyMMddHHmmss"))
    order = F.struct(first_by, "captured", "archive", "offset") if first_by is not None else F.struct("captured", "archive", "offset")
    named = records.withColumn("record_id", identifier)
    # Only payloads that occur again are looked up, and without the payloads themselves.
    repeated = checkpointed(
        named.where(F.col("payload_bytes") >= LEAST_SHARED)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min_by("record_id", order).alias("_first"), F.count("*").alias("_times"))
        .where("_times > 1")
        .select("_digest", "_first")
    )
    revisit = F.col("_first").isNotNull() & (F.col("_first") != F.col("record_id"))
    kind = F.when(revisit, "revisit").when(F.col("http_header") == "", "resource").otherwise("response")
    return (
        named.join(small(repeated, repeated.count()), F.col("payload_digest") == F.col("_digest"), "left")
        .withColumn("record_type", kind)
        .withColumn("refers_to", F.when(revisit, F.col("_first")))
        .withColumn("date", F.coalesce(F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z")))
        .drop("_digest", "_first")
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records made by :func:`to_warc` as WARC 1.1 files, a few thousand records each."""
    http = F.col("http_header") != ""
    head = F.when(http, F.concat("http_header", F.lit(_END))).otherwise("").cast("binary")
    block = F.when(F.col("record_type") == "revisit", head).otherwise(F.concat(head, "payload"))
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(
            F.col("record_type") == "revisit", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    # Fields without a value are left out.
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    record = F.concat(F.concat(lines, F.lit(_END)).cast("binary"), block)
    # Two line ends close a WARC record, so the text writer puts the bytes together as they must be.
    records.select(record.cast("string")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, lineSep=_END)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file."""
    at = 0
    while (stop := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:stop].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines if ": " in line)
        start = stop + 4
        at = start + int(fields["Content-Length"])
        yield fields, content[start:at]
        at += 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of WARC files, digests taken anew from the stored payloads.

    A revisit has no payload of its own; its digest is the recorded one and its
    length the one its HTTP header declares.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_warc(content):
                    head, payload = _split_http(block)
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if fields["WARC-Type"] == "revisit":
                        declared = [x for x in head.split("\r\n") if x.lower().startswith("content-length:")]
                        size = int(declared[0].split(":")[1]) if declared else None
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((
                        fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"],
                        fields.get("WARC-Refers-To"), head, size, digest,
                    ))
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    schema = (
        "record_id string, record_type string, url string, date string, refers_to string, http_header string, "
        "payload_bytes long, payload_digest string"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, schema)
