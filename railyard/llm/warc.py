"""WARC archives with identical payloads stored once.

Only headers (id, digest, size) are shuffled by payload digest: of the records
with one payload, the first by id is written as a ``response`` and the others as
``revisit`` records that refer to it.  Payloads stay where they are scanned while
the list of revisit records is small enough to broadcast; beyond that they are
dealt by id and digest together, so copies of one payload never meet in one task.

Archives are gzip files that Spark's text writer and reader handle, in any
store and as bytes.  The reader follows the format itself (header lines, a blank
line, ``Content-Length`` bytes), so it takes archives of any origin.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import stored

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = {
    "record_id": b"warc-record-id", "record_type": b"warc-type", "document_id": b"document-id",
    "url": b"warc-target-uri", "stated_digest": b"warc-payload-digest", "refers_to_record": b"warc-refers-to",
}
BATCH_BYTES = 16 << 20


def _record_id(archive: str, key) -> F.Column:
    """A record id that is the same whenever the record is written again."""
    digest = F.md5(F.concat(F.lit(archive), F.lit(" "), key.cast("string")))
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _line(name: str, value) -> F.Column:
    """A header line; without a value there is no line.  Line breaks are escaped."""
    text = value.cast("string")
    for char, code in (("\r", "%0D"), ("\n", "%0A"), ("\0", "%00")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.coalesce(F.concat(F.lit(f"{name}: "), text, F.lit(BREAK)), F.lit(""))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 100,
) -> None:
    """Write one record for each row into new archives under ``path``.

    Payloads of fewer than ``min_bytes`` bytes are always stored.  A null payload
    is empty; a null url leaves out its header line.  Rows that repeat the id of
    an original are stored like it.  A row without an id refers to the original
    of its payload if that has one.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    )
    _write(rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes")),
           path, min_bytes)


def merge_archives(spark: SparkSession, sources: str | list[str], path: str, min_bytes: int = 100) -> None:
    """Write the captures of existing archives again under ``path``, each payload once.

    Responses and resources keep their payload or become revisit records of an
    equal one; revisit records refer to the record that now holds their payload.
    One whose payload is in none of the archives stays a revisit record without a
    reference.  Ids are compared as text.  Requests, metadata and other records
    are left out.
    """
    records = read_archives(spark, sources).where(F.col("record_type").isin("response", "resource", "revisit"))
    full = records.where("record_type <> 'revisit'").select(
        F.col("document_id").alias("id"), "url", F.col("payload").cast("string").alias("payload"),
        F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"))
    bare = resolve_revisits(records).where("record_type = 'revisit'").select(
        F.col("document_id").alias("id"), "url", F.lit(None).cast("string").alias("payload"),
        F.col("payload_digest").alias("digest"), F.col("payload_bytes").cast("int").alias("bytes"))
    _write(full.unionByName(bare), path, min_bytes)


def _revisits(rows: DataFrame, min_bytes: int) -> DataFrame:
    """(of_id, of_digest, original) of all rows whose payload another row stores."""
    heads = rows.select("id", "digest", "bytes", F.col("payload").isNull().alias("bare"))
    originals = (
        heads.groupBy(F.col("digest").alias("of"))
        .agg(F.min(F.when(~F.col("bare"), F.col("id"))).alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and original is not null")
    )
    again = F.col("bare") | ((F.col("bytes") >= min_bytes) & ~F.col("original").eqNullSafe(F.col("id")))
    return heads.join(originals, F.col("digest") == F.col("of")).where(again).select(
        F.col("id").alias("of_id"), F.col("digest").alias("of_digest"), "original").distinct()


def _write(rows: DataFrame, path: str, min_bytes: int) -> None:
    """Write rows of id, url, payload (null: stored elsewhere), digest and bytes as records."""
    archive = str(uuid.uuid4())
    marks = stored(_revisits(rows, min_bytes), "revisits")
    joined = rows.join(marks, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest")), "left")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        _line("Content-Length", F.col("bytes")), F.lit(BREAK),
    )
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(archive, F.coalesce(F.col("id").cast("string"), "url", "digest"))),
        _line("WARC-Date", F.lit(now)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("revisit"), F.concat(
            _line("WARC-Profile", F.lit(PROFILE)),
            _line("WARC-Refers-To", _record_id(archive, F.col("original"))),
        )).otherwise(""),
        _line("Document-ID", F.col("id")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length("block")),
        F.lit(BREAK), "block",
    )
    revisit = F.col("original").isNotNull() | F.col("payload").isNull()
    records = joined.withColumn("revisit", revisit).withColumn("block", block).select(record.alias("value"))
    records.write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


def _parsed(lines: Iterable[tuple[int, bytes]]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Headers and block of each record, from (file, line) pairs in file order."""
    head: list[bytes] = []
    block: list[bytes] | None = None
    left, current = 0, None
    for file, line in lines:
        if file != current and (head or block is not None):
            break
        current = file
        if block is None:
            if line:
                if not head and not line.startswith(b"WARC/"):
                    raise ValueError("a record does not start with its version line")
                head.append(line)
                continue
            if not head:
                continue
            pairs = (item.partition(b":") for item in head[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
            block, left = [], int(fields[b"content-length"]) + len(BREAK)
            continue
        block.append(line)
        left -= len(line) + len(BREAK)
        if left < 0:
            raise ValueError("a record is longer than its Content-Length")
        if left == 0:
            yield fields, BREAK.encode().join(block)
            head, block = [], None
    if head or block is not None:
        raise ValueError("an archive ends within a record")


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*HEADERS, "payload"]
    types = pa.schema([(name, pa.string()) for name in HEADERS] + [("payload", pa.binary())])
    lines = (pair for batch in batches for pair in zip(*(column.to_pylist() for column in batch.columns)))
    rows, held = [], 0
    for fields, block in _parsed(lines):
        payload = block
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            payload = block.partition(BREAK.encode() * 2)[2]
        values = [fields[key].decode("utf-8", "replace") if key in fields else None for key in HEADERS.values()]
        rows.append([*values, None if fields.get(b"warc-type") == b"revisit" else payload])
        held += len(payload)
        if held > BATCH_BYTES or len(rows) == 5000:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=types)
            rows, held = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=types)


def read_archives(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of gzip-compressed archives, one row each.

    Columns: record_id, record_type, document_id (the record id where the
    archive names no document), url, stated_digest (as written, with the name of
    its hash), refers_to_record and payload (binary; the body of HTTP messages as
    stored, null for revisit records).  A damaged record stops the read with an
    error, and so does an uncompressed archive that Spark splits.
    """
    lines = spark.read.option("lineSep", BREAK).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
    schema = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
    return lines.mapInArrow(_record_batches, schema).withColumn("document_id", F.coalesce("document_id", "record_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of all records with the size and digest of their full payload.

    Columns: document_id, url, record_type, payload_bytes, payload_digest (hex
    SHA-256), refers_to (the original's document_id, for revisit records).  Sizes
    and digests are taken from the stored payloads.  A revisit record is joined to
    the record it names, or without a name to one that states the same digest.
    Without its original it has no size, and a digest only if it states a SHA-256.
    The headers are written to the shared folder first, so the archives are read
    only once.
    """
    heads = stored(records.select(
        "record_id", "document_id", "url", "record_type", "refers_to_record", "stated_digest",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ), "archive-headers")
    columns = ["document_id", "url", "record_type", "payload_bytes", "payload_digest"]
    responses = heads.where("record_type <> 'revisit'")
    originals = responses.select(
        F.explode(F.array("record_id", "stated_digest")).alias("key"),
        F.struct(F.col("document_id").alias("refers_to"), "payload_bytes", "payload_digest").alias("original"),
    ).where("key is not null").groupBy("key").agg(F.min("original").alias("original"))
    revisits = heads.where("record_type = 'revisit'").select(
        "document_id", "url", "record_type", F.coalesce("refers_to_record", "stated_digest").alias("named"),
        F.nullif(F.regexp_extract("stated_digest", "^sha256:([0-9a-f]{64})$", 1), F.lit("")).alias("own_digest"))
    found = revisits.join(originals, F.col("named") == F.col("key"), "left").select(
        "document_id", "url", "record_type", "original.payload_bytes",
        F.coalesce("original.payload_digest", "own_digest").alias("payload_digest"), "original.refers_to")
    return responses.select(*columns, F.lit(None).cast("string").alias("refers_to")).unionByName(found)
