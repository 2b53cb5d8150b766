"""A web archive that stores each distinct payload once.

An archive is a folder of two Parquet tables: ``payloads`` holds every
distinct payload under its SHA-256, ``records`` the exact WARC header block of
every record.  Reading joins them back into whole records and checks each
stored payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are never written as revisits.
REVISIT_BYTES = 100
_END = "\r\n"


def write_archive(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one WARC record per page to a new archive at ``path``.

    Of the pages with an equal payload of at least ``REVISIT_BYTES``, the one
    with the smallest id is the response and the others revisit it.  Null
    payloads are empty.  ``date`` is the records' WARC-Date.
    """
    payload = F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Copies are combined in each task before the shuffle, so a page with many copies stays small.
    stored = rows.groupBy("digest").agg(F.any_value("payload").alias("payload"), F.min("id").alias("first"))
    stored.write.option("compression", "zstd").parquet(f"{path}/payloads")

    firsts = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first", F.octet_length("payload").alias("size"))
    revisit = (F.col("size") >= REVISIT_BYTES) & (F.col("id") > F.col("first"))

    def field(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_END))

    def page(value) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.1" + _END),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page(F.col("id"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(
            field("WARC-Refers-To", page(F.col("first"))),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit(_END),
    )
    records = rows.select("id", "url", "digest").join(firsts, "digest").select(header.alias("header"))
    records.write.option("compression", "zstd").parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, rebuilt.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the id of
    the page a revisit repeats), ``payload_digest``, ``payload_bytes``,
    ``payload`` (the full payload, also for revisits) and ``record`` (the
    record's exact bytes).  Fails if a stored payload doesn't match its digest.
    """

    def field(name: str) -> F.Column:
        return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)

    def page(name: str) -> F.Column:
        found = F.regexp_extract("header", rf"\r\n{name}: <urn:page:([^\r>]*)>\r\n", 1)
        return F.when(found != "", found).cast("bigint")

    digest = F.sha2("payload", 256)
    verified = F.when(digest == F.col("digest"), digest).otherwise(F.raise_error(F.lit("a payload does not match its digest")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        verified.alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"), "payload"
    )
    records = spark.read.parquet(f"{path}/records").withColumn("payload_digest", F.substring_index(field("WARC-Payload-Digest"), ":", -1))
    block = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return records.join(payloads, "payload_digest").select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), "payload_digest", "payload_bytes", "payload",
        F.concat(F.encode("header", "UTF-8"), block, F.encode(F.lit(_END * 2), "UTF-8")).alias("record"),
    )
