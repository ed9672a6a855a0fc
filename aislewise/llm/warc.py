"""Web pages written to WARC archives and read back as a table of chunks.

A payload larger than ``chunk_bytes`` becomes several records, a response and its continuations
(the format's own segmentation), so that a reader meets bounded rows of record identifier and
chunk number and never holds a whole payload. Digests are carried from chunk to chunk. Of equal
payloads one is stored; the others become revisit records that refer to it.

Spark's text files hold the archives, so any storage that Spark writes to will do. The first
header of every record names the archive's random identifier. No payload can contain it, which
makes it a safe mark to split files at, in parallel and without parsing from the start.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.joins import hottest, join_salting_hot_keys

_LINE = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class Archive:
    """A folder of archive files and the identifier that their records start with."""

    folder: str
    identifier: str

    @property
    def mark(self) -> str:
        return f"WARC/1.1{_LINE}WARC-Warcinfo-ID: <urn:uuid:{self.identifier}>{_LINE}"


def base32_digest(hex_digest: Column) -> Column:
    """A digest in hexadecimal, forty bits at a time, as upper-case base32."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields whose value is NULL are left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)) for name, value in fields])


def write_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                payload_col: str = "html",
                least_revisit: int = 0, chunk_bytes: int = 1 << 16) -> Archive:
    """Write one response or revisit record per page to a new subfolder of ``folder``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with the smallest id
    is the response. A NULL payload is empty; a NULL address is left out. Rows that repeat a
    page with the smallest id are responses each. Pages without an id keep their record and are
    referred to only if no equal page has an id, by an empty one. ``pages`` is read twice and must
    give its rows in the same order, as stored tables do.
    """
    identifier = str(uuid.uuid4())
    archive = Archive(f"{folder.rstrip('/')}/warc-{identifier}", identifier)
    rows = pages.select(F.col(id_col).cast("long").alias("page"),
                        F.regexp_replace(F.col(url_col).cast("string"), r"\s+", "%20").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload"),
                             "number": F.monotonically_increasing_id()})
    first = F.min(F.struct(F.col("page").isNull().alias("unnamed"), "page", "number")).alias("first")
    same = ["digest", "bytes"]
    repeated = rows.where(F.col("bytes") >= least_revisit).groupBy(*same).agg(first, F.count("*").alias("n")).where("n > 1")
    # a payload that very many pages share is spread over tasks
    decided = join_salting_hot_keys(rows, repeated.drop("n"), same, hottest(repeated, same, "n", 64), how="left").withColumn(
        "revisit", F.col("first").isNotNull() & ~F.col("first.page").eqNullSafe(F.col("page")))
    page_uri = f"<urn:page:{identifier}:"

    def uri(page: str, number: str) -> Column:
        return F.concat(F.lit(page_uri), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit("#"), F.col(number).cast("string"))

    answer = _LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=UTF-8", "Content-Length: "])
    http = F.concat(F.lit(answer), F.col("bytes").cast("string"), F.lit(_LINE * 2))
    # chunk numbers first, then one piece for each row, so that no row holds all pieces of a page
    numbers = F.sequence(F.lit(0), F.when(F.col("revisit"), 0).otherwise(F.expr(f"CAST(greatest(bytes - 1, 0) DIV {chunk_bytes} AS INT)")))
    piece = F.expr(f"substring(payload, at * {chunk_bytes} + 1, {chunk_bytes})")
    chunks = decided.select("*", F.explode(numbers).alias("at")).select(
        "url", "digest", "bytes", "revisit", "at", uri("page", "number").alias("uri"), http.alias("http"),
        uri("first.page", "first.number").alias("original"), F.when(F.col("revisit"), F.lit(b"")).otherwise(piece).alias("chunk"))
    start, several = F.col("at") == 0, ~F.col("revisit") & (F.col("bytes") > chunk_bytes)
    block = F.concat(F.when(start, F.col("http")).otherwise("").cast("binary"), F.col("chunk"))
    kind = F.when(F.col("revisit"), "revisit").when(start, "response").otherwise("continuation")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = _headers(
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.concat("uri", F.when(start, "").otherwise(F.concat(F.lit("/"), "at")), F.lit(">"))),
        ("WARC-Segment-Origin-ID", F.when(~start, F.concat("uri", F.lit(">")))),
        ("WARC-Segment-Number", F.when(several, (F.col("at") + 1).cast("string"))),
        ("WARC-Segment-Total-Length",
         F.when(several & (F.col("at") == F.floor((F.col("bytes") - 1) / chunk_bytes)),
                (F.col("bytes") + F.length("http")).cast("string"))),
        ("WARC-Date", now),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(start, F.concat(F.lit("sha1:"), base32_digest(F.col("digest"))))),
        ("WARC-Profile", F.when(F.col("revisit"),
                                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), F.concat("original", F.lit(">")))),
        ("Content-Type", F.when(start, "application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")))
    records = chunks.select(F.concat(F.concat(F.lit(archive.mark), header, F.lit(_LINE)).cast("binary"),
                                     block).cast("string").alias("value"))
    about = "software: aislewise\r\nformat: WARC File Format 1.1\r\n"
    info = _headers(("WARC-Type", F.lit("warcinfo")), ("WARC-Record-ID", F.lit(f"<urn:uuid:{identifier}>")), ("WARC-Date", now),
                    ("Content-Type", F.lit("application/warc-fields")), ("Content-Length", F.lit(str(len(about)))))
    described = pages.sparkSession.range(1).select(F.concat(F.lit(f"WARC/1.1{_LINE}"), info, F.lit(_LINE + about)).alias("value"))
    described.unionByName(records).write.option("lineSep", _LINE * 2).option("compression", "gzip").text(archive.folder)
    return archive


def read_chunks(spark: SparkSession, archive: Archive) -> DataFrame:
    """The archive as one row per record: ``record``, ``number`` (the chunk's, from 1), ``page``,
    ``record_type``, ``refers_to``, ``digest`` and ``bytes`` (as declared, of the full payload; NULL
    for continuations) and ``chunk``, the payload's bytes in this record."""
    lines = spark.read.option("lineSep", archive.mark).text(archive.folder).where(
        (F.length("value") > 0) & ~F.startswith("value", F.lit("WARC/1.1")))  # the record about the archive has no mark
    head = F.substring_index("value", _LINE * 2, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)", 1), F.lit(""))

    def page(uri: Column) -> Column:
        return F.nullif(F.regexp_extract(uri, r"^<urn:page:[^:]*:(\d*-?\d+)", 1), F.lit("")).cast("long")

    parsed = lines.withColumn("head", head).select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("number"),
        field("WARC-Type").alias("record_type"),
        page(field("WARC-Refers-To")).alias("refers_to"),
        F.substring(field("WARC-Payload-Digest"), 6, 32).alias("digest"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5,
                    field("Content-Length").cast("int")).alias("block"))
    http = F.when(F.col("number") == 1, F.concat(F.substring_index(F.col("block").cast("string"), _LINE * 2, 1),
                                                 F.lit(_LINE * 2)))
    return parsed.withColumn("http", http).select(
        "record", "number", page(F.col("record")).alias("page"), "record_type", "refers_to", "digest",
        F.nullif(F.regexp_extract("http", r"\nContent-Length: (\d+)", 1),
                 F.lit("")).cast("long").alias("bytes"),
        F.substring("block", F.coalesce(F.octet_length("http"), F.lit(0)) + 1,
                    F.octet_length("block")).alias("chunk"))


def running_digests(chunks: DataFrame) -> DataFrame:
    """Per chunk, ``bytes_so_far`` and ``sha1_so_far`` (hexadecimal) of its record's payload up to
    and including it. Chunks stream through a task in order; only the digest's state is kept."""

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, state, size = None, None, 0
        for rows in batches:
            sizes, digests = [], []
            for own, chunk in zip(rows["record"], rows["chunk"], strict=True):
                if own != record:
                    record, state, size = own, hashlib.sha1(), 0
                state.update(chunk)
                size += len(chunk)
                sizes.append(size)
                digests.append(state.hexdigest())
            yield pd.DataFrame({"record": rows["record"], "number": rows["number"], "bytes_so_far": sizes,
                                "sha1_so_far": digests})

    ordered = (chunks.select("record", "number", "chunk")
               .repartition("record").sortWithinPartitions("record", "number"))
    return ordered.mapInPandas(carry, "record string, number int, bytes_so_far long, sha1_so_far string")


def read_pages(spark: SparkSession, archive: Archive) -> DataFrame:
    """One row per page of the archive: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``intact``, whether a response's stored bytes have the declared
    length and digest (true for revisits, which store none)."""
    chunks = read_chunks(spark, archive)
    split = (F.col("record_type") == "response") & (F.col("bytes") > F.octet_length("chunk"))
    firsts = chunks.where("number = 1").select(
        "record", "page", "record_type", "refers_to", "digest", "bytes",
        F.when(~split, F.octet_length("chunk")).alias("own_bytes"),
        F.when(~split, F.sha1("chunk")).alias("own_sha1"))
    parts = running_digests(chunks.where((F.col("number") > 1) | split))
    last = F.max_by(F.struct("bytes_so_far", "sha1_so_far"), "number").alias("last")
    pages = firsts.join(parts.groupBy("record").agg(last), "record", "left").withColumns({
        "found": F.coalesce("own_bytes", "last.bytes_so_far"),
        "sha1": base32_digest(F.coalesce("own_sha1", "last.sha1_so_far"))})
    whole = (F.col("found") == F.col("bytes")) & (F.col("sha1") == F.col("digest"))
    intact = (F.col("record_type") == "revisit") | F.coalesce(whole, F.lit(False))
    return pages.select(
        F.col("page").alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.col("sha1"))
        .alias("payload_digest"),
        "record_type", "refers_to", intact.alias("intact"))
