"""Web archives: write pages as WARC records and read archives back, whatever payloads hold.

Archives are plain text files to Spark: the writer puts one record per row, and the reader
splits at the record magic, which needs no more than a split of a file per task.  The magic
may also stand inside a payload.  Each piece therefore names the offset at which its record
would end, and following these links from the start of the file tells true records from
look-alikes; only records of more than one piece are put together again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.sources.tables import new_run_folder

MAGIC = "WARC/1.1\r\n"
#: Payloads below this size are stored again rather than as a revisit.
MIN_REVISIT_BYTES = 1000
_GAP = "\r\n\r\n"


def _fields(*pairs: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in pairs])


def write_archives(pages: DataFrame, written_at: str = "1970-01-01T00:00:00Z") -> str:
    """Write a record per row of ``pages`` (page_id, url, html) into a new folder; return it.

    Of equal payloads of at least :data:`MIN_REVISIT_BYTES` the one with the largest page_id is
    the response, the others are revisits of it.  Null html is an empty payload; line breaks
    in a URL are percent-encoded.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"))
    copies = rows.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    # Stored first, so that Spark knows how few repeated payloads there are before it moves pages.
    rows = rows.join(stored(copies.filter("n > 1").drop("n"), "repeated-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("response") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _fields(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size"))), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = _fields(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("response"), F.lit(">")))),
        ("WARC-Date", F.lit(written_at)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    path = new_run_folder(pages.sparkSession, "archives")
    # The writer ends each row with the last of the record's line breaks.
    rows.select(F.concat(F.lit(MAGIC), head, F.lit("\r\n"), block, F.lit("\r\n"))).write.option("lineSep", "\r\n").text(path)
    return path


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def follow_boundaries(pieces: pa.Table) -> pa.Table:
    """Pieces of one file that are not a whole record by themselves, with the piece that starts
    their record (null before the first record).

    ``reach`` is the length of the record that would start at a piece.  Links are followed from
    the first byte by pointer jumping: in each round every piece already reached reaches the
    one that its pointer, doubled each time, names.
    """
    order = np.lexsort((pieces["piece"].to_numpy(), pieces["block"].to_numpy()))
    piece, size = pieces["piece"].to_numpy()[order], pieces["size"].to_numpy()[order].astype(np.int64)
    reach = pieces["reach"].fill_null(-1).to_numpy()[order]
    # The magic before piece i starts after the earlier pieces and the magics between them.
    start = np.cumsum(size) - size + (np.arange(len(size)) - 1) * len(MAGIC)
    end = np.append(start[1:], start[-1] + len(MAGIC) + size[-1])
    target = np.where(reach >= 0, start + reach, -1)
    n = len(start)
    jump = np.minimum(np.searchsorted(start, target), n - 1)
    jump = np.where((start[jump] == target) & (jump > np.arange(n)), jump, np.arange(n))
    reached = np.zeros(n, bool)
    reached[1:2] = start[1:2] == 0
    for _ in range(n.bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    whole = reached & (target == end)
    parts = ~whole & (np.arange(n) > 0)
    return pa.table({"piece": piece[parts], "owner": pa.array(piece[owner[parts]], mask=owner[parts] < 0)})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: type, record_id, refers_to, url, http_length,
    payload_digest (as recorded) and payload (binary).

    Bytes that no record from the start of the file leads to are left out; a last record that
    was cut short keeps the payload it has.  The offsets of one file's pieces, some 30 bytes
    each, are handled in one task.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", _GAP, 1)
    block_size = _field(head, "Content-Length").try_cast("long")
    pieces = stored(
        text.select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("piece"),
            F.octet_length("value").alias("size"),
            (len(MAGIC) + F.octet_length(head) + 2 * len(_GAP) + block_size).alias("reach"),
            "value",
        ),
        "archive-pieces",
    )
    links = pieces.select("file_path", "block", "piece", "size", "reach").groupBy("file_path")
    odd = stored(links.applyInArrow(follow_boundaries, "piece bigint, owner bigint"), "archive-parts")
    marked = pieces.filter("size > 0").select("piece", "value").join(odd.withColumn("part", F.lit(True)), "piece", "left")
    whole = marked.filter("part is null").select("value")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "value"))), lambda p: p["value"]), MAGIC)
    split = marked.filter("owner is not null").groupBy("owner").agg(joined.alias("value")).select("value")

    body = F.octet_length(head) + len(_GAP)
    rows = whole.union(split).select(head.alias("head"), F.substring(F.col("value").cast("binary"), body + 1, block_size.cast("int")).alias("block"))
    http = F.substring_index(F.col("block").cast("string"), _GAP, 1)
    record = lambda name: F.regexp_extract(_field(F.col("head"), name), "^<(.*)>$", 1)
    return rows.select(
        _field(F.col("head"), "WARC-Type").alias("type"),
        record("WARC-Record-ID").alias("record_id"),
        record("WARC-Refers-To").alias("refers_to"),
        _field(F.col("head"), "WARC-Target-URI").alias("url"),
        _field(http, "Content-Length").try_cast("long").alias("http_length"),
        F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.substring("block", F.octet_length(http) + len(_GAP) + 1, F.octet_length("block")).alias("payload"),
    )
