"""Test ZIP directory parsing against the standard library, and web archive round trips. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from startgate.llm import archive_reader, archive_writer, queries, warc, zip_directory
from startgate.llm.zip_directory import CorruptArchiveError
from tests.llm.corpora import make_partitioned_df, with_conflicting_columns

FAKE_ARCHIVE_MARKERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
PAGE_ROWS = [
    *((n, f"http://hot.test/{n}", "<p>hot</p>") for n in range(30)),
    *((n, f"https://www.site.test/{n}?é", f"<p>é {n}</p>") for n in range(30, 50)),
    (60, None, None),
    (61, "", ""),
    (62, "http://a.test/ \r\nWARC-Type: revisit", FAKE_ARCHIVE_MARKERS),
    (63, "x", "long " * 1_000_000),
    (29, "http://hot.test/29", "<p>hot</p>"),
    (3, "http://hot.test/3", "<p>hot</p>"),
    (3, "y", "other"),
    (None, "z", "<p>hot</p>"),
    (None, "z", "alone"),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        make_partitioned_df(
            spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
        )
    )


def make_range_reader(data):
    return lambda n_bytes, offset: data[offset : offset + n_bytes]


def build_zip_archive(members, compression=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        zip_file.comment = comment
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def build_warc_record(payload):
    return warc.write_record({"WARC-Target-URI": "http://a.test/"}, payload, None, 1)


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 5])
def test_list_members_supports_zip_and_zip64(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    members = {"a.warc": b"first member", "empty": b"", "dir/é.txt": b"abc"}
    data = build_zip_archive(members, comment=b"PK\x05\x06" + b"decoy" * 9)
    assert (b"PK\x06\x06" in data) == (zip64_limit == 5)
    actual = zip_directory.list_members(make_range_reader(data), len(data))
    assert {
        member.name: data[member.offset : member.offset + member.size]
        for member in actual
    } == members


@pytest.mark.parametrize(
    # The first three inputs are intentionally corrupt.
    "data",
    [
        b"",
        b"no zip" * 9,
        build_zip_archive({"a.warc": b"x"})[9:],
        build_zip_archive({"a.warc": b"x"}, zipfile.ZIP_DEFLATED),
    ],
    ids=["empty", "other", "cut", "deflated"],
)
def test_rejects_corrupt_or_unsupported_packages(data):
    with pytest.raises(CorruptArchiveError):
        list(archive_reader._read_index_entries(make_range_reader(data), len(data)))


def test_scans_unindexed_archives_and_reports_corrupt_records(spark, tmp_path):
    indexed_warc = build_warc_record(b"skipped") + build_warc_record(b"indexed")
    index_entry = {
        "filename": "c.warc.gz",
        "offset": str(len(build_warc_record(b"skipped"))),
        "length": len(build_warc_record(b"indexed")),
    }
    (tmp_path / "other tool.zip").write_bytes(
        build_zip_archive(
            {
                # The last record is intentionally truncated.
                "a.warc.gz": build_warc_record(b"one")
                + build_warc_record(b"two")
                + build_warc_record(b"cut")[:-20],
                "b.warc": gzip.decompress(
                    build_warc_record(b"three")
                    + build_warc_record(FAKE_ARCHIVE_MARKERS.encode())
                ),
                "archive/c.warc.gz": indexed_warc,
                "indexes/index.cdx.gz": gzip.compress(b"!meta 0 {}\n")
                + gzip.compress(f"a)/ 0 {json.dumps(index_entry)}".encode()),
            }
        )
    )
    index_df = archive_reader.read_index(
        archive_reader.list_packages(spark, str(tmp_path))
    )
    records = archive_reader.read_records(index_df).orderBy("offset").collect()
    assert [row.payload for row in records] == [
        b"one",
        b"two",
        None,
        b"three",
        FAKE_ARCHIVE_MARKERS.encode(),
        b"indexed",
    ]
    assert [bool(row.error) for row in records] == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_packages_are_valid_and_payloads_round_trip(spark, tmp_path):
    packages_df = archive_writer.write_packages(
        create_pages_df(spark, PAGE_ROWS), str(tmp_path), 1, package_records=8
    )
    assert max(row.n_records for row in packages_df.collect()) == 8
    for path in tmp_path.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )

    index_df = archive_reader.read_index(packages_df)
    records = archive_reader.resolve_revisits(
        archive_reader.read_records(index_df), "payload"
    ).collect()
    assert Counter((row.page_id, row.payload) for row in records) == Counter(
        (n, (h or "").encode()) for n, _, h in PAGE_ROWS
    )
    assert {row.record_type for row in records if not row.payload} == {"response"}
    single_record_df = archive_reader.read_records(
        index_df.filter("url = 'https://www.site.test/41?%C3%A9'")
    )
    assert [row.payload.decode() for row in single_record_df.collect()] == [
        "<p>é 41</p>"
    ]


@pytest.mark.parametrize("pages", [PAGE_ROWS, []], ids=["odd", "empty"])
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, pages):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        max_page_id = max(
            (
                n
                for n, _, other_html in pages
                if (other_html or "") == (html or "") and n is not None
            ),
            default=None,
        )
        type_and_target = (
            ("response", None) if max_page_id == page_id else ("revisit", max_page_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_target,
        )

    create_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.archive_round_trip(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(n, html) for n, _, html in pages
    )
