"""Web archives (WARC): writing pages as records, and reading archives back in parallel.

Archives are plain WARC files written and read with Spark's text format, so they
can be split between tasks. A reader's tasks cut their share of a file wherever
a record could begin, which also happens at record marks inside payloads. Every
piece that begins like a record is a candidate and states where its successor
must begin. Starting from the beginning of the file, the chain of successors is
followed by pointer jumping, and only records on that chain are kept; pieces off
the chain are given back to the payload they were cut from.

Most pieces end where their successor begins. Such neighbours form runs inside
the tasks, and only the ends of runs take part in the jumping.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.session import write_shared

VERSION = "WARC/1.0"
RECORD_END = "\r\n\r\n"
# Its first character occurs nowhere else in it, so a mark is found whatever comes before it, even where a task's share
# of a file or a read buffer ends. The rest of a record's end, UNCUT, stays with the piece before the mark.
CUT = "\n" + VERSION
UNCUT = RECORD_END.removesuffix("\n")
PAGE_ID = "urn:page:"
NO_PAGE = "none"
# Payloads that hold record marks are put together again within stretches of this many bytes.
STRETCH = 1 << 20
# RFC 4648 base32 digits, and the digits that Spark's conv() writes for the same values.
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as archives write payload digests."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), CONV32, BASE32)


def write_archives(spark: SparkSession, pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   revisit_from: int = 0) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to WARC files in the new folder ``path``.

    Of the rows whose payloads are equal and at least ``revisit_from`` bytes
    long, the one with the largest page_id becomes a response and the others
    become revisits of it, without payload. A NULL html is an empty payload; a
    NULL url leaves out the address. A row with a NULL page_id gets a record
    name without a number and is read back with a NULL page_id; others never
    refer to it. Line breaks in a url are written as %0D and %0A.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    repeated = (rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Written out, so that its size is known and the join need not move payloads if few are repeated.
    rows = rows.join(write_shared(repeated, spark, "repeated-payloads"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(VERSION + "\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit(NO_PAGE)),
                                         F.lit(">"))),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit(f"<{PAGE_ID}"), F.col("original").cast("string"),
                                                        F.lit(">")))).otherwise(F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit(RECORD_END), body)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives under ``path`` cut wherever a record could begin.

    ``size`` is the distance to the next piece, ``header`` the text up to the
    first blank line, ``reach`` the bytes the record says it takes (NULL if the
    piece does not begin like a record). A header without a blank line was cut
    there, as its payload begins with a record mark. ``ends_run`` is 1 unless the
    next piece begins just where the record ends.
    """
    rows = spark.read.option("lineSep", CUT).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    header = F.substring_index(F.concat("value", F.lit("\n")), RECORD_END, 1)
    length = F.regexp_extract(header, r"(?im)^content-length:[ \t]*(\d{1,15})[ \t]*\r?$", 1)
    begins = F.startswith("value", F.lit("\r\n")) | F.startswith("value", F.lit(VERSION + "\r\n"))
    reach = F.when(begins & (length != ""),
                   F.octet_length(header) + len(RECORD_END) + length.cast("bigint") + len(UNCUT + CUT))
    return rows.select("file", "block", (F.octet_length("value") + len(CUT)).cast("bigint").alias("size"),
                       reach.alias("reach"), header.alias("header"), "value").withColumn(
        "ends_run", F.when(F.col("reach") == F.col("size"), 0).otherwise(1).cast("bigint"))


def _shares(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Per task's share of a file: the bytes and runs that come before it in that file.

    Written out, so that its size is known and joins with it need not move the pieces.
    """
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy("file", "block").agg(F.sum("size").alias("bytes"), F.sum("ends_run").alias("runs"))
    return write_shared(totals.select(
        "file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("runs").over(before), F.lit(0)).alias("runs_before")), spark, "file-shares")


def _placed(pieces: DataFrame, shares: DataFrame, keep: list[str]) -> DataFrame:
    """``pieces`` with their offset ``at`` in the file and the number of their ``run``.

    A task numbers its own pieces as they come; the totals of the shares before
    it in the file, one row per task, are added afterwards.
    """
    def run(batches):
        places: dict[tuple, tuple[int, int]] = {}
        for batch in batches:
            at, number = [], []
            for file, block, size, end in zip(*(batch.column(i).to_pylist() for i in range(4))):
                here, runs = places.get((file, block), (0, 0))
                at.append(here)
                number.append(runs)
                places[file, block] = here + size, runs + end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int64()), pa.array(number, pa.int64())],
                                             [*batch.schema.names, "at", "run"])

    own = pieces.select("file", "block", "size", "ends_run", *keep)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema.fields)
    return own.mapInArrow(run, schema + ", at bigint, run bigint").join(shares, ["file", "block"]).select(
        "file", "size", "ends_run", *keep, (F.col("at") + F.col("bytes_before")).alias("at"),
        (F.col("run") + F.col("runs_before")).alias("run"))


def _reachable_runs(spark: SparkSession, pieces: DataFrame, shares: DataFrame) -> DataFrame:
    """``(file, run, entry)``: runs on the chain that starts with each file, and the offset where it enters them."""
    placed = _placed(pieces, shares, ["reach"])
    ends = write_shared(placed.where("ends_run = 1 AND reach IS NOT NULL").select(
        "file", "run", (F.col("at") + F.col("reach")).alias("entry")), spark, "run-ends")
    jumps = write_shared(ends.join(placed.select("file", F.col("run").alias("next_run"), F.col("at").alias("entry")),
                                   ["file", "entry"]).select("file", "run", "next_run", "entry"), spark, "jumps")
    reached = shares.select("file").distinct().select("file", F.lit(0).cast("bigint").alias("run"),
                                                     F.lit(0).cast("bigint").alias("entry"))
    reached = write_shared(reached, spark, "reached")
    known = 0
    while not jumps.isEmpty() and (now := reached.count()) > known:
        known = now
        more = reached.select("file", "run").join(jumps, ["file", "run"]).select(
            "file", F.col("next_run").alias("run"), "entry")
        reached = write_shared(reached.unionByName(more).groupBy("file", "run").agg(F.min("entry").alias("entry")),
                               spark, "reached")
        then = jumps.select("file", F.col("run").alias("next_run"), F.col("next_run").alias("last"),
                            F.col("entry").alias("last_entry"))
        jumps = write_shared(jumps.join(then, ["file", "next_run"]).select(
            "file", "run", F.col("last").alias("next_run"), F.col("last_entry").alias("entry")), spark, "jumps")
    return reached


def _field(name: str) -> Column:
    value = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``, verified from the start of each file.

    Returns ``(file, at, bytes, record_type, record_id, refers_to, url, digest,
    payload)``; ``at`` is the record's offset and ``bytes`` its length in the
    file. Behind a damaged record, whose stated end is not the start of another
    one, nothing in that file is read.
    """
    pieces = _pieces(spark, path)
    shares = _shares(spark, pieces)
    runs = _reachable_runs(spark, pieces, shares)
    placed = _placed(pieces, shares, ["reach", "header", "value"])
    records = placed.join(runs, ["file", "run"]).where("at >= entry AND reach IS NOT NULL")
    content = F.substring(F.col("value").cast("binary"), F.octet_length("header") + len(RECORD_END) + 1,
                          (F.col("reach") - F.octet_length("header") - len(RECORD_END) - len(UNCUT + CUT)).cast("int"))
    # Pieces begin behind the version, except for a file's first one.
    start = F.greatest(F.col("at") - len(VERSION), F.lit(0))
    fields = ["file", start.alias("at"), (F.col("at") + F.col("reach") - len(VERSION) - start).alias("bytes"),
              F.lower(_field("WARC-Type")).alias("record_type"), _field("WARC-Record-ID").alias("record_id"),
              _field("WARC-Refers-To").alias("refers_to"), _field("WARC-Target-URI").alias("url"),
              _field("WARC-Payload-Digest").alias("digest"), content.alias("payload")]
    cut = records.where("reach > size").select("file", F.col("at").alias("start"), "reach", "header")
    whole = records.where("reach <= size").select(*fields)
    if cut.isEmpty():
        return whole
    stretches = cut.withColumn("stretch", F.explode(F.expr(f"sequence(start div {STRETCH}, (start + reach) div {STRETCH})")))
    parts = placed.select("file", "at", "value", F.expr(f"at div {STRETCH}").alias("stretch")).join(
        stretches, ["file", "stretch"]).where("at >= start AND at < start + reach")
    joined = parts.groupBy("file", F.col("start").alias("at"), "reach", "header").agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("place"), "value"))).alias("parts"))
    joined = joined.withColumn("value", F.array_join("parts.value", CUT))
    return whole.unionByName(joined.where(F.octet_length("value") > F.octet_length("header")).select(*fields))


def page_of(record_id: Column) -> Column:
    """The page_id that :func:`write_archives` put into a record's name, or NULL."""
    return F.regexp_extract(record_id, rf"^<{PAGE_ID}(-?\d+)>$", 1).try_cast("bigint")


def _check_whole(spark: SparkSession, path: str, read: DataFrame) -> None:
    """Raise an error if the records ``read`` don't fill the files under ``path``."""
    there = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("length"))
    found = read.groupBy("file").agg(F.sum("bytes").alias("bytes"))
    short = there.join(found, "file", "left").where("length > 0 AND NOT length <=> bytes").first()
    if short:
        raise RuntimeError(f"records fill {short['bytes'] or 0} of {short['length']} bytes of {short['file']}")


def archived_pages(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """One row per archived page: ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    Length and digest are measured on the payload as read; a revisit has those
    of the response it refers to. Each record gives one row, also where pages
    were written repeatedly or several share a page_id. With ``whole``, a file
    with bytes that belong to no record is an error.
    """
    read = write_shared(read_archives(spark, path).select(
        "file", "bytes", page_of(F.col("record_id")).alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), "record_type",
        page_of(F.col("refers_to")).alias("refers_to"), F.substring_index("digest", ":", -1).alias("stated")),
        spark, "records")
    if whole:
        _check_whole(spark, path, read)
    pages = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = read.where("record_type = 'response'").select(*pages)
    original = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes",
                                "payload_digest").dropDuplicates(["refers_to", "payload_digest"])
    revisits = read.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to", F.col("stated").alias("payload_digest")).join(
        original, ["refers_to", "payload_digest"])
    return responses.unionByName(revisits.select(*pages))
