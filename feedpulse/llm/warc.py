"""Pages in WARC archives: writing them with revisits for equal payloads, and reading them back.

Reading does not trust the magic line that starts a record, since payloads may contain it.
Tasks cut the archives at every magic line and emit, for each candidate record, the offset
where its successor must start. From the start of each file, pointer jumping along these
offsets marks the records that are really reachable; all other candidates are parts of payloads.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table
from feedpulse.session import materialize, work_dir

MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"
_HTTP = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{_END}"

#: Corrections of at most this many rows are broadcast, more are joined by shuffling.
_SMALL = 100_000


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, as archives write it: five bytes make eight letters."""
    digest = F.sha1(payload.cast("binary"))
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to compressed archives below ``path``.

    Of pages with equal payloads, the one with the largest id is a response and the others
    revisit it; rows that repeat the largest id are responses too. A null html is an empty
    payload. A null id is smaller than all others.
    """
    html = F.coalesce("html", F.lit(""))
    told = pages.select("page_id", "url", html.alias("html"), payload_digest(html).alias("digest"), F.octet_length(html).alias("bytes"))
    first = (told.groupBy("digest", "bytes").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    told = told.join(first, ["digest", "bytes"], "left")
    revisit = F.col("response_id").isNotNull() & ~F.col("response_id").eqNullSafe(F.col("page_id"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    block = F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP), F.col("html")))
    line = lambda field, value: F.concat(F.lit(f"{field}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, line("WARC-Refers-To", name("response_id"))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    told.select(record.alias("record")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _reachable(candidates: pa.Table) -> pa.Table:
    """Corrections for one archive: parts of records that hold magic lines, and false records (part -1)."""
    rows = candidates.sort_by([("block", "ascending"), ("id", "ascending")])
    ids, sizes = rows["id"].to_numpy(), rows["bytes"].to_numpy()
    starts = np.cumsum(sizes + len(MAGIC)) - sizes - 2 * len(MAGIC)  # of the magic line before each piece
    starts, ids = starts[1:], ids[1:]  # what comes before the first magic line is no record
    lengths = rows["record_bytes"].fill_null(-1).to_numpy()[1:]
    if not len(ids) or starts[0] != 0:
        return pa.table({"id": ids[lengths >= 0], "record": ids[lengths >= 0], "part": np.full((lengths >= 0).sum(), -1, np.int32)})
    after = starts + len(MAGIC) + lengths
    jump = np.append(np.searchsorted(starts, after), len(ids))
    lost = (lengths < 0) | (np.append(starts, -1)[jump[:-1]] != after)
    jump[:-1][lost] = len(ids)
    reached = np.zeros(len(ids) + 1, bool)
    reached[0] = True
    for _ in range(len(ids).bit_length()):  # each round doubles the distance that is covered
        reached[jump[reached]] = True
        jump = jump[jump]
    real = reached[:-1] & (lengths >= 0)
    head = np.maximum.accumulate(np.where(real, np.arange(len(ids)), 0))
    part = np.where(starts < after[head], np.arange(len(ids)) - head, -1)
    many = np.append(part[1:] > 0, False) | (part > 0) | ((part < 0) | ~real[head]) & (lengths >= 0)
    return pa.table({"id": ids[many], "record": ids[head][many], "part": part[many].astype(np.int32)})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: type, record_id, uri, digest, payload_length, refers_to, payload.

    An archive must start with a record; what follows a damaged record is left out.
    """
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        # Archives are scanned twice, and row ids must agree. Left open, this follows the number of cores at the time.
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    value = F.col("value")
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"))
    head = F.substring_index(value, _END, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length: *(\d{1,18})\r?$", 1).try_cast("long")
    candidates = pieces.select("file", "block", "id", F.octet_length(value).cast("long").alias("bytes"),
                               (F.octet_length(head) + 2 * len(_END) + length).alias("record_bytes"))
    corrections = materialize(candidates.groupBy("file").applyInArrow(_reachable, "id long, record long, part int"), "warc-corrections")
    few = corrections.count() <= _SMALL
    joined = pieces.select("id", "value").join(F.broadcast(corrections) if few else corrections, "id", "left")
    whole = joined.where(F.col("part").isNull() & length.isNotNull()).select("value")
    parts = F.array_sort(F.collect_list(F.struct("part", "value")))
    rejoined = joined.where("part >= 0").groupBy("record").agg(F.array_join(F.transform(parts, lambda x: x["value"]), MAGIC).alias("value"))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))
    record = whole.union(rejoined.select("value")).select(head.alias("head"), F.expr("substring(value, char_length(substring_index(value, '\r\n\r\n', 1)) + 5)").alias("block"))
    block = F.expr("left(block, char_length(block) - 4)")
    payload = F.when(field("WARC-Type") == "response", F.expr("substring(block, instr(block, '\r\n\r\n') + 4)")).otherwise(F.col("block"))
    return record.withColumn("block", block).select(
        field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("uri"),
        field("WARC-Payload-Digest").alias("digest"), field("WARC-Payload-Length").try_cast("long").alias("payload_length"),
        field("WARC-Refers-To").alias("refers_to"), payload.alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report what they hold per page."""
    path = work_dir(spark, "archives")
    write_archives(corpus_table(spark, folder, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    response = F.col("type") == "response"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(response, payload_digest(F.col("payload"))).otherwise(F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(~response, page("refers_to")).alias("refers_to"))
