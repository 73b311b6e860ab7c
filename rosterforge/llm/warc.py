"""A content-addressed archive of web records.

``write_archive`` stores two Parquet tables: ``payloads`` holds every distinct payload once, under
its SHA-256 address, and ``records`` holds each record's exact WARC header and the address of its
payload. ``read_records`` joins them back to the original records and ``write_warc_files`` saves
those as plain WARC files.

Of the records with the same payload, the one with the smallest id is a ``response``. The others
are ``revisit`` records that refer to it. A revisit has a header only, as the standard has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: Digits of Spark's base 32 and those of RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as WARC headers write it: 32 base-32 characters without padding."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are 20 bits, hence four base-32 digits.
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), SPARK_DIGITS, RFC_DIGITS)


def _line(name: str, value: Column | str) -> Column:
    """A header line, or nothing if its value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _header(date: str) -> Column:
    """The WARC header, for a response followed by the HTTP header of its payload."""
    revisit = F.col("refers_to").isNotNull()
    record_id = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                          "Content-Length: "), F.col("payload_bytes").cast("string"),
                    F.lit(END + END))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", record_id(F.col("page_id"))),
        # A line break in an address would end its header line.
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _line("WARC-Refers-To", record_id(F.col("refers_to"))),
        F.when(revisit, _line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.when(revisit, F.lit("0")).otherwise(
            (F.length(http) + F.col("payload_bytes")).cast("string"))),
        F.lit(END), F.when(revisit, "").otherwise(http))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``folder``.

    A NULL page is stored as an empty payload and a NULL address is left out of the header.
    Payloads of fewer than ``least_bytes`` bytes never become revisits. Rows that repeat a page id
    are records of their own, and equal ones refer to the shared id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         payload.alias("payload"))
    described = pages.select(
        "page_id", "url", F.sha2("payload", 256).alias("address"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    first = described.groupBy("address").agg(F.min("page_id").alias("first_id"))
    revisits = (F.col("payload_bytes") >= least_bytes) & (F.col("page_id") > F.col("first_id"))
    records = described.join(first, "address") \
        .withColumn("refers_to", F.when(revisits, F.col("first_id")))
    records.select("page_id", "address", F.encode(_header(date), "UTF-8").alias("header")) \
        .write.parquet(f"{folder}/records")

    # One row for each payload and task leaves the map side, however often the payload occurs.
    pages.groupBy(F.sha2("payload", 256).alias("address")) \
        .agg(F.first("payload").alias("payload")) \
        .write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_payload_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored payload's address, length and SHA-1, computed from its bytes. A payload whose
    bytes no longer match its address stops the job."""
    stored = spark.read.parquet(f"{folder}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("address")) \
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))))
    return stored.select(checked.alias("address"), base32_sha1(F.col("payload")).alias("payload_digest"),
                         F.octet_length("payload").cast("long").alias("payload_bytes"))


def _field(name: str) -> Column:
    value = F.regexp_extract(F.decode("header", "UTF-8"), f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, from its stored header and payload: ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    page = lambda name: F.regexp_extract(_field(name), "<urn:page:(-?[0-9]+)>", 1).cast("long")
    records = spark.read.parquet(f"{folder}/records").select(
        page("WARC-Record-ID").alias("page_id"), _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"), "address")
    return records.join(read_payload_facts(spark, folder), "address").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The complete records: ``page_id`` and ``record``, its bytes without the closing blank lines."""
    records = spark.read.parquet(f"{folder}/records")
    revisit = _field("WARC-Type") == "revisit"
    bodies = records.where(~revisit).join(spark.read.parquet(f"{folder}/payloads"), "address") \
        .select("page_id", F.concat("header", "payload").alias("record"))
    return bodies.unionByName(records.where(revisit).select("page_id", F.col("header").alias("record")))


def write_warc_files(spark: SparkSession, folder: str, target: str) -> None:
    """Save the archive as uncompressed WARC files in the new folder ``target``."""
    read_records(spark, folder).select(F.col("record").cast("string")) \
        .write.option("lineSep", END + END).text(target)
