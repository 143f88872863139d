"""Locate the members of a ZIP archive using range reads, with ZIP64 support for files over 4 GB.

Only the end of the file and one local header per member are read, so a large archive in an object
store can be listed without downloading it.
"""

import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

STORED, DEFLATED = 0, 8
_EXTRA_64 = 1
_SEE_EXTRA_64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11

ReadAt = Callable[[int, int], bytes]


class CorruptArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


class Member(NamedTuple):
    """A file in a ZIP archive. Its data occupies ``stored_size`` bytes starting at ``offset`` in the archive."""

    name: str
    method: int
    offset: int
    stored_size: int
    size: int


class _RecordFormat(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise CorruptArchiveError(
                f"The record {self.signature!r} is not where it should be"
            )
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


# Record signatures and fixed-size fields, as defined in the ZIP specification.
_EOCD = _RecordFormat(b"PK\x05\x06", "<4H2LH")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<LQL")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<Q2H2L4Q")
_CENTRAL_DIRECTORY_HEADER = _RecordFormat(b"PK\x01\x02", "<6H3L5H2L")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<5H3L2H")


def list_members(read_at: ReadAt, file_size: int) -> Iterator[Member]:
    """Yield the members listed in the central directory. ``read_at(n_bytes, offset)`` reads a byte range."""
    n_entries, directory_size, directory_offset = _locate_directory(read_at, file_size)
    if directory_offset + directory_size > file_size:
        raise CorruptArchiveError("The central directory lies outside the file")
    directory = read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(n_entries):
        entry = _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        (
            _,
            _,
            flags,
            method,
            _,
            _,
            _,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            _,
            _,
            _,
            header_offset,
        ) = entry
        pos += _CENTRAL_DIRECTORY_HEADER.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        size, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset], extra
        )
        pos += name_len + extra_len + comment_len

        # The local header repeats the name, but its extra field may have a different length.
        *_, name_len, extra_len = _LOCAL_HEADER.unpack(
            read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + name_len + extra_len,
            stored_size,
            size,
        )


def _locate_directory(read_at: ReadAt, file_size: int) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset, using the ZIP64 record if present."""
    tail_size = min(file_size, _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT)
    tail = read_at(tail_size, file_size - tail_size)
    # The archive comment may contain the signature, so accept only a record whose comment ends exactly at EOF.
    pos = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        *_, n_entries, directory_size, directory_offset, comment_len = _EOCD.unpack(
            tail, pos
        )
        if pos + _EOCD.size + comment_len == len(tail):
            break
    else:
        raise CorruptArchiveError("There is no end of central directory")

    locator_pos = pos - _ZIP64_EOCD_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_pos):
        _, record_offset, _ = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_pos)
        *_, n_entries, directory_size, directory_offset = _ZIP64_EOCD.unpack(
            read_at(_ZIP64_EOCD.size, record_offset)
        )
    return n_entries, directory_size, directory_offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace the values that overflowed 32 bits, in order, with those in the ZIP64 extra field."""
    n_overflowed, pos = values.count(_SEE_EXTRA_64), 0
    while n_overflowed:
        if pos + 4 + 8 * n_overflowed > len(extra):
            raise CorruptArchiveError("A ZIP64 field is missing")
        tag, length = struct.unpack_from("<2H", extra, pos)
        if tag == _EXTRA_64:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _SEE_EXTRA_64 else value
                for value in values
            ]
        pos += 4 + length
    return values
