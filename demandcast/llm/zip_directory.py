"""List the members of a ZIP file using a few range reads, following PKWARE's APPNOTE.

Only the end of the file and the central directory are read, and nothing is extracted. Files and
members larger than 4 GiB, and archives with more than 65,535 members, use the ZIP64 records.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED = 0
DEFLATED = 8


class _RecordFormat(NamedTuple):
    """A ZIP record type: its signature and the struct layout of the fields this module uses."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def is_at(self, data: bytes, offset: int) -> bool:
        return 0 <= offset <= len(data) - self.size and data.startswith(
            self.signature, offset
        )

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not self.is_at(data, offset):
            raise ValueError(
                f"The ZIP file is damaged: a record {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, min(offset, file.size())))


_END = _RecordFormat(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<16xI12xQQQ")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED_FLAG = 1
_UTF8_FLAG = 1 << 11


class Member(NamedTuple):
    """A file in the archive, whose ``stored_size`` bytes follow the header at ``header_offset``."""

    name: str
    method: int
    size: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data.

        Reads the local header, because its extra field can differ from the central directory's.
        """
        name_length, extra_length = _LOCAL_HEADER.read(file, self.header_offset)
        return self.header_offset + _LOCAL_HEADER.size + name_length + extra_length


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield a ZIP file's members. Raises ``ValueError`` if it is corrupt, split or encrypted."""
    count, size, offset = _find_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(count):
        flags, method, stored_size, size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError("The ZIP file is encrypted")
        name_start = pos + _DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[extra_start : extra_start + lengths[1]]
        yield Member(
            name, method, *_apply_zip64_extra([size, stored_size, header_offset], extra)
        )
        pos = name_start + sum(lengths)


def _find_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    tail_length = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_length, file.size() - tail_length)

    # The signature may also appear in the comment, but only the real record's comment ends at EOF.
    for comment_length in range(_MAX_COMMENT_BYTES + 1):
        pos = len(tail) - comment_length - _END.size
        if _END.is_at(tail, pos) and _END.unpack(tail, pos)[-1] == comment_length:
            break
    else:
        raise ValueError("Not a ZIP file, or one whose end is missing")

    disk, *fields, _ = _END.unpack(tail, pos)
    if _ZIP64_LOCATOR.is_at(tail, pos - _ZIP64_LOCATOR.size):
        disk, *fields = _ZIP64_END.read(
            file, *_ZIP64_LOCATOR.unpack(tail, pos - _ZIP64_LOCATOR.size)
        )
    if disk:
        raise ValueError("The ZIP file is split over several parts")
    return fields


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace the values that overflowed 32 bits with those in the ZIP64 extra field, in order."""
    if _ZIP64_SENTINEL not in values:
        return values
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    raise ValueError("A ZIP64 member lacks its sizes")
