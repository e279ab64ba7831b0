"""Media that messages carry, found again in phone backups.

A backup keeps a file under the SHA-1 of its domain and path.  An attachment's
``filename`` is its path on the device, which gives that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.model import Archive

FILE = ["archive_id", "file_id"]
ATTACHMENT = ["archive_id", "attachment_id"]
#: The backup domain of attached media, and how paths in it begin on the device.
MEDIA_DOMAIN = "MediaDomain"
MEDIA_ROOTS = ("~/", "/var/mobile/")


def backup_name(filename: str = "filename") -> Column:
    """The name under which a backup keeps the file; NULL outside the media domain."""
    path = F.lit(None).cast("string")
    for root in MEDIA_ROOTS:
        path = F.when(F.startswith(filename, F.lit(root)), F.substr(filename, F.lit(len(root) + 1))).otherwise(path)
    return F.sha1(F.concat(F.lit(f"{MEDIA_DOMAIN}-"), path))


def backup_digests(files: DataFrame) -> DataFrame:
    """Size and SHA-256 of every backup file, taken where it is read, so that no
    content is shuffled."""
    return files.where("content IS NOT NULL").select(
        *FILE, F.octet_length("content").cast("long").alias("size"), F.sha2("content", 256).alias("sha256")
    )


def attachment_files(a: Archive, attachments: DataFrame, attached: DataFrame, digests: DataFrame) -> DataFrame:
    """Per attachment and message that carries it: whether its file is complete,
    incomplete or missing, with its ``size``, ``sha256`` and ``file_id``.

    An attachment that no existing message carries has one row without a message.
    """
    carried = attached.select(*ATTACHMENT, "message_id").join(a.message.select("archive_id", "message_id"), ["archive_id", "message_id"], "left_semi")
    status = F.when(F.col("size").isNull(), "missing").when(F.col("size") < F.col("total_bytes"), "incomplete").otherwise("complete")
    return (
        attachments.withColumn("file_id", backup_name())
        .join(digests, FILE, "left")
        .join(carried, ATTACHMENT, "left")
        .select(*ATTACHMENT, "message_id", "transfer_name", "mime_type", status.alias("status"), "size", "sha256", "file_id")
    )


def write_distinct_files(found: DataFrame, files: DataFrame, path: str) -> None:
    """Write the content of each distinct file in ``found`` once, whatever the
    number of archives and names it has: ``sha256, size, content``.

    Copies are told apart by their digests, so contents are shuffled once at most.
    Bloom filters on ``sha256`` let a reader who asks for one file skip all other
    row groups.
    """
    one = found.where("sha256 IS NOT NULL").groupBy("sha256", "size").agg(F.min(F.struct(*FILE)).alias("copy"))
    chosen = one.select("copy.*", "sha256", "size")
    (
        files.join(chosen, FILE)
        .select("sha256", "size", "content")
        .write.mode("errorifexists")
        .option("parquet.bloom.filter.enabled#sha256", "true")
        .parquet(path)
    )
