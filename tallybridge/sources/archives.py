"""Extract ZIP archives on the executors. Decompression is the only step that needs Python."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType

from tallybridge.plans.shipping import register_pickle_by_value
from tallybridge.schemas import TEXT, schema_of

register_pickle_by_value(__name__)

_BATCH_BYTES = 32 << 20

# Exceptions raised when reading truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def extract_archive_members(archives: DataFrame) -> DataFrame:
    """Extract members as ``archive_id``, ``member_no``, ``member_name``, ``content``, ``status``.

    Each member is one row, numbered from 1 in archive order, with status 'folder', 'empty',
    'not_utf8' or 'text'. An archive that cannot be read in full, or has no members, produces a
    single 'unreadable' row numbered 0 instead of failing the job.
    """
    schema = schema_of(
        archive_id=archives.schema["archive_id"].dataType,
        member_no=IntegerType(),
        member_name=TEXT,
        content=BinaryType(),
    )
    arrow_schema = to_arrow_schema(schema)
    members = archives.select("archive_id", "zip_bytes").mapInArrow(
        lambda batches: _unzip_batches(batches, arrow_schema), schema
    )
    return members.withColumn(
        "status",
        F.when(F.col("member_no") == 0, "unreadable")
        .when(F.col("member_name").endswith("/"), "folder")
        .when(F.octet_length("content") == 0, "empty")
        .when(~F.is_valid_utf8(F.col("content").cast("string")), "not_utf8")
        .otherwise("text"),
    )


def build_member_inventory(members: DataFrame) -> DataFrame:
    """Return the size, SHA-256 digest and status of each member, without its content."""
    return members.select(
        "archive_id",
        "member_no",
        "member_name",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
        "status",
    )


def decode_members(members: DataFrame) -> DataFrame:
    """Decode and repartition members as ``archive_id``, ``member_no``, ``csv_text`` and ``lost``.

    Non-text members get an empty ``csv_text``. For unreadable archives and non-UTF-8 members, whose
    postings are missing until the bank resends them, ``lost`` holds the member name and status.
    """
    status = F.col("status")
    text = F.when(status == "text", F.col("content").cast("string")).otherwise("")
    failure = F.when(
        status.isin("unreadable", "not_utf8"), F.struct("member_name", status)
    )
    decoded = members.select(
        "archive_id", "member_no", text.alias("csv_text"), failure.alias("lost")
    )
    return decoded.repartition("archive_id", "member_no")


def _unzip_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator:
    """Yield members in size-bounded Arrow batches, regardless of an archive's uncompressed size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for archive_id, zip_bytes in zip(*batch.columns):
            for member_no, name, content in _unzip(zip_bytes.as_py()):
                buffer.append(
                    dict(
                        zip(
                            schema.names, (archive_id.as_py(), member_no, name, content)
                        )
                    )
                )
                buffered_bytes += len(content or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _unzip(zip_bytes: bytes) -> Iterator[tuple[int, str | None, bytes | None]]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        members = archive.infolist()
        contents = _read_verified_contents(archive)
    except _CORRUPT_ARCHIVE_ERRORS:
        members, contents = [], []
    if not members:
        yield 0, None, None
    for member_no, (member, content) in enumerate(zip(members, contents), start=1):
        yield member_no, member.orig_filename, content


def _read_verified_contents(archive: zipfile.ZipFile) -> Iterator[bytes]:
    """Verify every member's checksum, then return an iterator over the member contents.

    A large archive is decompressed twice, so that only one member is in memory at a time.
    """
    members = archive.infolist()
    if sum(member.file_size for member in members) <= _BATCH_BYTES:
        return iter([archive.read(member) for member in members])
    for member in members:
        with archive.open(member) as stream:
            while stream.read(_BATCH_BYTES):
                pass
    return map(archive.read, members)
