"""Schemas of the archive tables and the ``Archive`` bundle that carries them.

Every table carries ``archive_id`` (one message database).  Integer ids are the
database's own row ids, so they are only unique together with ``archive_id``:
every join and grouping key in this library includes it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ARCHIVE_FILES_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("device_id", StringType()),
    ("path", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampNTZType()),
    ("header", BinaryType()),
    ("journal_mode", StringType()),
    ("has_wal", BooleanType()),
    ("table_names", ArrayType(StringType())),
    ("os_build", StringType()),
    ("listed_at", TimestampNTZType()),
)

MESSAGE_COLUMNS_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("cid", IntegerType()),
    ("name", StringType()),
    ("decl_type", StringType()),
    ("not_null", IntegerType()),
    ("dflt_value", StringType()),
    ("pk", IntegerType()),
)

HANDLE_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("handle_id", LongType()),
    ("contact_identifier", StringType()),
    ("uncanonicalized_id", StringType()),
    ("handle_service", StringType()),
    ("country", StringType()),
)

CHAT_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("chat_id", LongType()),
    ("guid", StringType()),
    ("chat_identifier", StringType()),
    ("display_name", StringType()),
    ("style", IntegerType()),
    ("service_name", StringType()),
)

CHAT_HANDLE_JOIN_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("chat_id", LongType()),
    ("handle_id", LongType()),
)

CHAT_MESSAGE_JOIN_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("chat_id", LongType()),
    ("message_id", LongType()),
)

MESSAGE_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("message_id", LongType()),
    ("guid", StringType()),
    ("text", StringType()),
    ("attributed_body", BinaryType()),
    ("payload_data", BinaryType()),
    ("date_ns", LongType()),
    ("date_read", LongType()),
    ("date_delivered", LongType()),
    ("is_from_me", LongType()),
    ("handle_id", LongType()),
    ("service", StringType()),
    ("account", StringType()),
    ("subject", StringType()),
    ("cache_has_attachments", LongType()),
    ("balloon_bundle_id", StringType()),
    ("associated_message_type", LongType()),
    ("associated_message_guid", StringType()),
    ("message_summary_info", BinaryType()),
)

MESSAGE_REPLIES_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("message_id", LongType()),
    ("thread_originator_guid", StringType()),
)

ATTACHMENT_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("attachment_id", LongType()),
    ("guid", StringType()),
    ("filename", StringType()),
    ("mime_type", StringType()),
    ("transfer_name", StringType()),
    ("total_bytes", LongType()),
)

MESSAGE_ATTACHMENT_JOIN_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("message_id", LongType()),
    ("attachment_id", LongType()),
)

BACKUP_FILES_SCHEMA = _schema(
    ("archive_id", StringType()),
    ("file_id", StringType()),
    ("content", BinaryType()),
)

#: A further message column, where older databases keep some texts.  Archives
#: read from database files and from the store have it.
BODY = StructField("body", StringType(), True)

# The five tables of one message database, in load order.
ARCHIVE_TABLES = ("handle", "chat", "chat_handle_join", "chat_message_join", "message")

TABLE_SCHEMAS = {
    "archive_files": ARCHIVE_FILES_SCHEMA,
    "message_columns": MESSAGE_COLUMNS_SCHEMA,
    "handle": HANDLE_SCHEMA,
    "chat": CHAT_SCHEMA,
    "chat_handle_join": CHAT_HANDLE_JOIN_SCHEMA,
    "chat_message_join": CHAT_MESSAGE_JOIN_SCHEMA,
    "message": MESSAGE_SCHEMA,
    "message_replies": MESSAGE_REPLIES_SCHEMA,
    "attachment": ATTACHMENT_SCHEMA,
    "message_attachment_join": MESSAGE_ATTACHMENT_JOIN_SCHEMA,
    "backup_files": BACKUP_FILES_SCHEMA,
}

# Row-identifying columns of each table; they are never NULL in a loaded store.
TABLE_KEYS = {
    "handle": ("archive_id", "handle_id"),
    "chat": ("archive_id", "chat_id"),
    "chat_handle_join": ("archive_id", "chat_id", "handle_id"),
    "chat_message_join": ("archive_id", "chat_id", "message_id"),
    "message": ("archive_id", "message_id"),
}

# Key of one contact: a handle row of one archive.
CONTACT = ["archive_id", "handle_id"]


@dataclass(frozen=True)
class Archive:
    """The tables of any number of message databases, told apart by ``archive_id``.

    ``archive_files`` (the listing of database files) and ``message_columns``
    (each database's declared message columns) are optional: only the catalog,
    ingest and capture operators need them.
    """

    handle: DataFrame
    chat: DataFrame
    chat_handle_join: DataFrame
    chat_message_join: DataFrame
    message: DataFrame
    archive_files: DataFrame | None = None
    message_columns: DataFrame | None = None

    def with_tables(self, **tables: DataFrame) -> "Archive":
        return replace(self, **tables)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under ``path`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def load_archive(spark: SparkSession, path: str, with_catalog: bool = True) -> Archive:
    """Load the archive tables stored as ``<path>/<table>.parquet``.

    Schemas are explicit, never inferred, so a drifting file fails loudly
    instead of silently changing a column's type.
    """
    tables = {name: read_table(spark, path, name) for name in ARCHIVE_TABLES}
    if with_catalog:
        tables["archive_files"] = read_table(spark, path, "archive_files")
        tables["message_columns"] = read_table(spark, path, "message_columns")
    return Archive(**tables)
