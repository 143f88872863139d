"""Write pages as WACZ packages: ZIP files containing a WARC archive, stored without ZIP compression, and its index.

Each task attempt writes its own uniquely named packages. The returned DataFrame lists only those
from successful attempts, so orphaned files from a lost executor are never read.
"""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, md5, sha2, unhex

from startgate.llm import warc
from startgate.llm.tables import broadcast_if_small, or_empty, store

PAGE_ID_FIELD = "Page-ID"
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
# Roll over to a new package at either limit. The record limit bounds the index, which is sorted in memory.
MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 100_000
COMPRESSION_LEVEL = 3

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdx"
_PAGE_LIST = "pages/pages.jsonl"


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location to a file system and path. Plain paths must be mounted on every node."""
    if re.match(r"[a-z][a-z0-9]*:/", location):
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", location), safe="/:@")
        )
    return fs.LocalFileSystem(), location


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    package_records: int = MAX_PACKAGE_RECORDS,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each package's ``path`` and ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the highest id become response records and the
    rest become revisit records. Null ids sort lowest, and a null URL is written as ``about:blank``.
    Duplicate rows produce duplicate records, empty input produces no packages, and other columns are ignored.
    """
    payload = or_empty("html").cast("binary")
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    revisits_df = broadcast_if_small(
        store(_find_revisits(pages_df.filter(length("payload") >= min_revisit_bytes)))
    )
    records_df = (
        pages_df.withColumn("record", _record_key(col("page_id")))
        .join(revisits_df, "record", "left")
        .select("page_id", "url", "payload", "record", "response")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in rows:
            location = f"{folder.rstrip('/')}/pages-{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                location,
                chain([first_row], rows),
                captured_at.astimezone(UTC),
                package_records,
            )
            yield pa.record_batch({"path": [location], "n_records": [n_records]})

    return store(records_df.mapInArrow(write_partition, "path string, n_records long"))


def _record_key(page_id: Column) -> Column:
    return unhex(md5(concat_ws(":", page_id, F.hex("content"))))


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Map each revisit's record key to its response's key. Joining on the revisit key avoids skew from hot payloads."""
    hashes_df = store(pages_df.select("page_id", "content"))
    hash_counts_df = hashes_df.groupBy("content").agg(
        F.max("page_id").alias("response_id"), count("*").alias("n_pages")
    )
    return (
        hashes_df.join(store(hash_counts_df.filter(col("n_pages") > 1)), "content")
        .filter(~col("page_id").eqNullSafe(col("response_id")))
        .select(
            _record_key(col("page_id")).alias("record"),
            _record_key(col("response_id")).alias("response"),
        )
        .distinct()
    )


def _write_package(
    location: str, rows: Iterator[dict], captured_at: datetime, max_records: int
) -> int:
    """Write rows until the package is full and return the count. The ``.part`` file is renamed only once complete."""
    file_system, path = resolve_filesystem(location)
    file_system.create_dir(path.rpartition("/")[0])
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index = []
    page_list = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def serialise_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            url = warc.encode_target_uri(row["url"])
            digest = warc.payload_digest(row["payload"])
            headers = {
                "WARC-Record-ID": _record_id(row["record"]),
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": digest,
                PAGE_ID_FIELD: row["page_id"],
            }
            record = warc.write_record(
                headers, row["payload"], _record_id(row["response"]), COMPRESSION_LEVEL
            )
            entry = {
                "url": url,
                "mime": "warc/revisit" if row["response"] else "text/html",
                "status": 200,
                "digest": digest,
                "offset": offset,
                "length": len(record),
                "filename": _ARCHIVE.partition("/")[2],
            }
            index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
            page_list.append(json.dumps({"url": url, "ts": date}))
            yield record
            offset += len(record)
            if offset >= MAX_PACKAGE_BYTES or len(index) >= max_records:
                return

    with file_system.open_output_stream(
        f"{path}.part", compression=None, buffer_size=1 << 20
    ) as sink:
        with zipfile.ZipFile(sink, "w") as package:
            resources = [
                _add_member(package, _ARCHIVE, serialise_records(), zipfile.ZIP_STORED),
                _add_member(
                    package,
                    _INDEX,
                    [_encode_lines(sorted(index))],
                    zipfile.ZIP_DEFLATED,
                ),
                _add_member(
                    package,
                    _PAGE_LIST,
                    [_encode_lines(page_list)],
                    zipfile.ZIP_DEFLATED,
                ),
            ]
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(
                package,
                "datapackage.json",
                [json.dumps(manifest).encode()],
                zipfile.ZIP_DEFLATED,
            )
    file_system.move(f"{path}.part", path)
    return len(index)


def _add_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes], compress_type: int
) -> dict:
    """Stream a member into the package and return its manifest entry."""
    member = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    member.compress_type = compress_type
    with package.open(member, "w", force_zip64=True) as member_file:
        for chunk in chunks:
            member_file.write(chunk)
            digest.update(chunk)
    file_name = name.rpartition("/")[2]
    return {
        "name": file_name,
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": member.file_size,
    }


def _encode_lines(lines: list[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _record_id(key: bytes | None) -> str | None:
    return key and f"<urn:uuid:{uuid.UUID(bytes=key, version=3)}>"


def _surt_key(url: str) -> str:
    """Convert a URL to the SURT sort key used by web archive indexes: lowercase, host labels reversed, no fragment."""
    parts = re.match(r"[^/]*://(?:www\.)?([^/?#]*)/?([^#]*)", url.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
        if parts
        else url.lower()
    )
