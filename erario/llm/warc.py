"""Read and write WARC archives (ISO 28500), streaming each file in a single task.

The reader accounts for every byte. An unparseable byte range, up to the next valid record, is
emitted as its own row, so corruption is reported without aborting the scan.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.errors import ErarioError
from erario.folders import escape_glob, path_exists, qualify_path
from erario.llm.workers import prepare_workers
from erario.operators.reuse import materialize

MAX_RECORD_BYTES = 256 * 2**20

_SEGMENT_SCHEMA = (
    "archive string, offset long, length long, digest string, intact boolean,"
    " record_id string, record_type string, url string, content binary"
)
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13
_BUFFER_BYTES = 2**22
_MAX_LINE_BYTES = 2**24


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Spark folder URI."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))


def _format_record(captured_at: datetime) -> Column:
    content = F.coalesce("html", F.lit("")).cast("binary")
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url")))
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            record_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(content, 256)),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(content).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    return F.concat(header, F.lit(_BLANK_LINE), content, F.lit(_BLANK_LINE))


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 2**30
) -> DataFrame:
    """Write each (`page_id`, `url`, `html`) row as a gzipped WARC record under a new folder.

    No shuffle is needed: each task rolls over to a new file at `archive_bytes`. Files are renamed
    into place once complete, so a failed task leaves no partial archive. Null html is written as
    empty content, a null url is omitted from the header, and duplicate rows are kept. Returns each
    `archive` with its `records` count, or no rows for empty input.
    """
    spark = pages.sparkSession
    if path_exists(spark, folder := qualify_path(spark, folder)):
        raise ErarioError(f"{folder} already exists")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        records = (record.as_py() for batch in batches for record in batch["record"])
        for file_index, first_record in enumerate(records):
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
            )
            temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                temp_path, None, _BUFFER_BYTES
            ) as archive:
                for record_count, record in enumerate(
                    chain([first_record], records), 1
                ):
                    archive.write(gzip.compress(record, compresslevel=4, mtime=0))
                    if archive.tell() >= archive_bytes:
                        break
            filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"archive": [name], "records": [record_count]})

    prepare_workers(spark)
    records = pages.select(_format_record(captured_at).alias("record"))
    return materialize(
        records.mapInArrow(write_partition, "archive string, records long"), "archives"
    )


def read_warc(spark: SparkSession, folder: str, with_content: bool = True) -> DataFrame:
    """Read the .warc and .warc.gz files under a folder, one row per record or corrupt segment.

    `archive` is the path relative to the folder. `offset`, `length` and the SHA-256 `digest` refer
    to the stored bytes. Records also have `record_id`, `record_type`, `url` and, if requested,
    `content`, and are `intact` unless their block digest check fails. A gzip member is corrupt
    unless it holds exactly one record of at most `MAX_RECORD_BYTES`. A missing folder has no rows.
    """
    folder = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder)
        rows, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            file = filesystem.open_input_file(f"{root}/{name}")
            with io.BufferedReader(file, _BUFFER_BYTES) as stream:
                for row in scan_archive(stream, name.endswith(".gz")):
                    content = row["content"] if with_content else None
                    rows.append(row | {"archive": name, "content": content})
                    buffered_bytes += max(row["length"], len(content or b""))
                    if buffered_bytes > _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    if not path_exists(spark, folder):
        return spark.createDataFrame(schema.empty_table())
    prepare_workers(spark)
    listing = spark.read.format("binaryFile").load(
        escape_glob(folder), recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_paths = listing.select(
        F.substr("path", F.lit(len(folder) + 2)).alias("archive")
    )
    return relative_paths.mapInArrow(read_partition, _SEGMENT_SCHEMA)


class _WarcRecord(NamedTuple):
    fields: dict[str, str]
    content: bytes

    def matches_digest(self) -> bool:
        """Verify the hex or Base32 block digest. Return True if it is missing or unsupported."""
        algorithm, _, expected = (
            self.fields.get("warc-block-digest", "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return True
        digest = hashlib.new(algorithm, self.content).digest()
        return (
            expected == digest.hex()
            or expected == base64.b32encode(digest).decode().lower()
        )


def scan_archive(stream: BinaryIO, is_gzipped: bool) -> Iterator[dict]:
    """Yield the `read_warc` rows for one seekable file. The segments cover it with no gaps."""
    parse, marker = (
        (_read_gzipped_record, _GZIP_START)
        if is_gzipped
        else (_read_plain_record, _RECORD_START)
    )
    file_size = stream.seek(0, io.SEEK_END)
    previous_end = offset = 0
    while offset < file_size:
        stream.seek(offset)
        if not (record := parse(stream)):
            offset = _find_marker(stream, marker, offset + 1, file_size)
            continue
        end = stream.tell()
        if previous_end < offset:
            yield _build_segment_row(stream, previous_end, offset, None)
        yield _build_segment_row(stream, offset, end, record)
        previous_end = offset = end
    if previous_end < file_size:
        yield _build_segment_row(stream, previous_end, file_size, None)


def _build_segment_row(
    stream: BinaryIO, start: int, end: int, record: _WarcRecord | None
) -> dict:
    digest = hashlib.sha256()
    stream.seek(start)
    for offset in range(start, end, _BUFFER_BYTES):
        digest.update(stream.read(min(_BUFFER_BYTES, end - offset)))
    fields = record.fields if record else {}
    return {
        "offset": start,
        "length": end - start,
        "digest": digest.hexdigest(),
        "intact": bool(record) and record.matches_digest(),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "content": record and record.content,
    }


def _find_marker(stream: BinaryIO, marker: bytes, start: int, file_size: int) -> int:
    """Return the offset of the next marker, or the file size if there is none."""
    for offset in range(start, file_size, _READ_BYTES):
        stream.seek(offset)
        if (match_index := stream.read(_READ_BYTES + len(marker)).find(marker)) >= 0:
            return offset + match_index
    return file_size


def _read_plain_record(stream: BinaryIO) -> _WarcRecord | None:
    """Parse the record at the current offset and advance past it. Return None if malformed."""
    if not stream.readline(_READ_BYTES).startswith(_RECORD_START):
        return None
    fields = {}
    while (line := stream.readline(_MAX_LINE_BYTES)) != b"\r\n":
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon and not line.startswith((b" ", b"\t")):
            return None
        fields[name.lower()] = value.strip()
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > MAX_RECORD_BYTES:
        return None
    content = stream.read(int(length))
    return (
        _WarcRecord(fields, content)
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _read_gzipped_record(stream: BinaryIO) -> _WarcRecord | None:
    """Parse one gzip member as a record and advance past it. Return None if malformed."""
    decompressor = zlib.decompressobj(wbits=31)
    decompressed = io.BytesIO()
    try:
        while not decompressor.eof:
            if (
                not (chunk := stream.read(_READ_BYTES))
                or decompressed.tell() > MAX_RECORD_BYTES
            ):
                return None
            decompressed.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    decompressed.seek(0)
    record = _read_plain_record(decompressed)
    return None if decompressed.read(1) else record
