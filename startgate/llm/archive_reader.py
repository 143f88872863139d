"""Read web archives inside ZIP packages, such as WACZ files, without extracting them.

The ZIP central directory gives the offset of each stored archive, and the package's CDXJ indexes give
each record's offset within it. Records are fetched with range reads, with the task count scaling
with data size. Filter the index before calling ``read_records`` to read only the matching ranges.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, first, floor, struct

from startgate.llm import warc
from startgate.llm.archive_writer import PAGE_ID_FIELD, resolve_filesystem
from startgate.llm.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    Member,
    ReadAt,
    list_members,
)

# Size of the package split assigned to one task, and the maximum size of a coalesced read.
RANGE_BYTES = 4 << 20
# Records separated by at most this many bytes are coalesced into one read request.
_MAX_GAP_BYTES = 16 << 10
_CHUNK_BYTES = 1 << 20
_INFLATE_BYTES = 16 << 10
_BATCH_ROWS = 256

_ARCHIVE_NAME = re.compile(r"\.warc(\.gz)?$")
_INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
_INDEX_SCHEMA = "path string, offset long, length long, url string, mime string"
_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to string, url string, "
    "captured_at string, page_id string, payload_digest string, payload binary, error string"
)
_RECORD_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
    PAGE_ID_FIELD.lower(),
)
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``path`` of every package in a folder, without opening any of them."""
    return (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
        .select("path")
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the ``offset`` and ``length`` of every record for each distinct, non-null package ``path``.

    ``url`` and ``mime`` come from the index. Unindexed archives are scanned instead, and both columns
    are null for their records. Raises ``CorruptArchiveError`` if the central directory is corrupt or
    an archive is ZIP-compressed, which prevents range reads.
    """
    paths_df = packages_df.select("path").dropna().distinct()

    def index_packages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location for batch in batches for location in batch["path"].to_pylist()
        )
        return _to_record_batches(
            (entry for location in locations for entry in _index_package(location)),
            _INDEX_SCHEMA,
        )

    return _repartition_for_reads(paths_df, "path").mapInArrow(
        index_packages, _INDEX_SCHEMA
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read one record per index row, returning its type, ids, ``url``, ``captured_at`` and ``payload``.

    ``payload_digest`` is computed from the payload. Revisit records have no payload and use the digest
    from their header. Unreadable records have only ``path``, ``offset`` and ``error`` set.
    """
    ranges_df = _repartition_for_reads(
        index_df.select("path", "offset", "length"),
        "path",
        floor(col("offset") / RANGE_BYTES),
    )
    records_df = ranges_df.sortWithinPartitions("path", "offset").mapInArrow(
        lambda batches: _to_record_batches(_fetch_records(batches), _RECORD_SCHEMA),
        _RECORD_SCHEMA,
    )
    return records_df.withColumns(
        {
            "captured_at": col("captured_at").try_cast("timestamp"),
            "page_id": col("page_id").try_cast("long"),
        }
    )


def resolve_revisits(records_df: DataFrame, *payload_columns: str) -> DataFrame:
    """Join each revisit to its response to fill in ``payload_columns`` and add ``response_page_id``.

    These columns are null if the response is missing from ``records_df``. The input is scanned twice.
    """
    is_revisit = col("record_type").eqNullSafe(warc.REVISIT)
    content = struct(col("page_id").alias("response_page_id"), *payload_columns)
    non_revisits_df = records_df.filter(~is_revisit)
    revisits_df = records_df.filter(is_revisit).drop(*payload_columns)
    responses_df = non_revisits_df.groupBy(col("record_id").alias("refers_to")).agg(
        first(content).alias("content")
    )
    resolved_df = revisits_df.join(
        responses_df.select("refers_to", "content.*"), "refers_to", "left"
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)


def _repartition_for_reads(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count, since AQE would otherwise coalesce these small but I/O-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _index_package(location: str) -> Iterator[tuple]:
    file_system, path = resolve_filesystem(location)
    with file_system.open_input_file(path) as package:
        try:
            yield from (
                (location, *entry)
                for entry in _read_index_entries(package.read_at, package.size())
            )
        except (ValueError, KeyError, zlib.error) as error:
            raise CorruptArchiveError(f"{location}: {error!r}") from error


def _read_index_entries(read_at: ReadAt, file_size: int) -> Iterator[tuple]:
    members = list(list_members(read_at, file_size))
    archives = [member for member in members if _ARCHIVE_NAME.search(member.name)]
    if compressed_names := [
        member.name for member in archives if member.method != STORED
    ]:
        raise CorruptArchiveError(
            f"{compressed_names[0]} is compressed by the ZIP file, so its records cannot be read by range"
        )

    archives_by_name = {member.name.rpartition("/")[2]: member for member in archives}
    unindexed = set(archives)
    for index in (member for member in members if _INDEX_NAME.search(member.name)):
        for line in _iter_lines(_read_decompressed_chunks(read_at, index)):
            # A CDXJ line has a sort key, a timestamp and a JSON object. Lines starting with ! are index metadata.
            if b" {" in line and not line.startswith(b"!"):
                entry = json.loads(line[line.index(b" {") :])
                archive = archives_by_name[entry["filename"].rpartition("/")[2]]
                unindexed.discard(archive)
                yield archive.offset + int(entry["offset"]), int(
                    entry["length"]
                ), entry.get("url"), entry.get("mime")

    for archive in sorted(unindexed):
        offset = archive.offset
        if archive.name.endswith(".gz"):
            lengths = warc.gzip_member_lengths(_read_raw_chunks(read_at, archive))
        else:
            lengths = warc.plain_record_lengths(read_at, offset, offset + archive.size)
        for length in lengths:
            yield offset, length, None, None
            offset += length


def _read_raw_chunks(read_at: ReadAt, member: Member) -> Iterator[bytes]:
    """Fetch a member's bytes with large reads, and yield chunks small enough to decompress in one call."""
    for start in range(0, member.stored_size, _CHUNK_BYTES):
        chunk = read_at(
            min(_CHUNK_BYTES, member.stored_size - start), member.offset + start
        )
        yield from (
            chunk[i : i + _INFLATE_BYTES] for i in range(0, len(chunk), _INFLATE_BYTES)
        )


def _read_decompressed_chunks(read_at: ReadAt, member: Member) -> Iterator[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    chunks = _read_raw_chunks(read_at, member)
    chunks = _inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    return _inflate(chunks, warc.GZIP_WINDOW) if member.name.endswith(".gz") else chunks


def _inflate(chunks: Iterable[bytes], window: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for location, package_rows in groupby(rows, itemgetter(0)):
        file_system, path = resolve_filesystem(location)
        with file_system.open_input_file(path) as package:
            for request in _coalesce_ranges(
                (offset, length) for _, offset, length in package_rows
            ):
                start, end = (
                    min(bound, package.size())
                    for bound in (request[0][0], max(map(sum, request)))
                )
                data = package.read_at(end - start, start)
                for offset, length in request:
                    yield location, offset, *_parse_record(
                        data[offset - start : offset - start + length]
                    )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single request."""
    request = []
    for offset, length in ranges:
        if request and (
            offset > sum(request[-1]) + _MAX_GAP_BYTES
            or offset + length > request[0][0] + RANGE_BYTES
        ):
            yield request
            request = []
        request.append((offset, length))
    yield request


def _parse_record(data: bytes) -> tuple:
    try:
        headers, payload = warc.read_record(data)
    except CorruptArchiveError as error:
        return *[None] * (len(_RECORD_FIELDS) + 2), str(error)
    is_revisit = headers.get("warc-type") == warc.REVISIT
    digest = (
        headers.get("warc-payload-digest")
        if is_revisit
        else warc.payload_digest(payload)
    )
    return (
        *map(headers.get, _RECORD_FIELDS),
        digest,
        None if is_revisit else payload,
        None,
    )


def _to_record_batches(
    rows: Iterator[tuple], ddl_schema: str
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, ddl_schema.split(","))
    )
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)
