"""Reading members of ZIP packages in place, by byte ranges."""

from __future__ import annotations

import copyreg
import struct
import zlib
from typing import NamedTuple

from pyarrow.fs import FileSystem

END = struct.Struct("<4s4H2LH")           # end of the central directory
END64_LOCATOR = struct.Struct("<4sLQL")   # where the ZIP64 end record is
END64 = struct.Struct("<4sQ2H2L4Q")       # ZIP64 end of the central directory
ENTRY = struct.Struct("<4s6H3L5H2L")      # one member in the central directory
LOCAL = struct.Struct("<4s5H3L2H")        # header in front of a member's data
# Functions that are sent to executors take these along.
copyreg.pickle(struct.Struct, lambda layout: (struct.Struct, (layout.format,)))
FULL_32, FULL_16, ZIP64_EXTRA = 0xFFFFFFFF, 0xFFFF, 1
STORED, DEFLATED = 0, 8


class Member(NamedTuple):
    """A packaged file: how it is kept, its sizes and where its local header starts."""
    name: str
    method: int
    packed_size: int
    size: int
    header_start: int


def open_file(location: str):
    """A local path or a URI, opened for reading at any position."""
    filesystem, path = FileSystem.from_uri(location)
    return filesystem.open_input_file(path)


def read_directory(file) -> list[Member]:
    """All members of a package, from its central directory; ZIP64 values are resolved."""
    size = file.size()
    tail_start = max(0, size - END.size - FULL_16)   # a comment of up to 65,535 bytes may follow
    tail = file.read_at(size - tail_start, tail_start)
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and (at + END.size > len(tail) or at + END.size + END.unpack_from(tail, at)[7] != len(tail)):
        at = tail.rfind(b"PK\5\6", 0, at)            # these bytes were part of the comment
    if at < 0:
        raise ValueError("not a ZIP package: its end record is missing")
    _, _, _, _, count, length, start, _ = END.unpack_from(tail, at)
    end = tail_start + at
    if FULL_16 == count or FULL_32 in (length, start):
        locator = file.read_at(END64_LOCATOR.size, end - END64_LOCATOR.size) if end >= END64_LOCATOR.size else b""
        if locator[:4] == b"PK\6\7":
            record = END64.unpack(file.read_at(END64.size, END64_LOCATOR.unpack(locator)[2]))
            count, length, start = record[7:]
    directory, members, at = file.read_at(length, start), [], 0
    for _ in range(count):
        entry = ENTRY.unpack_from(directory, at)
        name_size, extra_size, comment_size = entry[10:13]
        if entry[0] != b"PK\1\2":
            raise ValueError("damaged ZIP package: a directory entry is missing")
        name = directory[at + ENTRY.size:at + ENTRY.size + name_size]
        extra = directory[at + ENTRY.size + name_size:at + ENTRY.size + name_size + extra_size]
        packed, full, header = _wide(extra, entry[8], entry[9], entry[16])
        members.append(Member(name.decode("utf-8" if entry[3] & 0x800 else "cp437"), entry[4], packed, full, header))
        at += ENTRY.size + name_size + extra_size + comment_size
    return members


def _wide(extra: bytes, packed: int, full: int, header: int) -> tuple[int, int, int]:
    """Replace values that don't fit 32 bits by those in the ZIP64 extra field, which holds only these."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == ZIP64_EXTRA:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            full = next(values) if full == FULL_32 else full
            packed = next(values) if packed == FULL_32 else packed
            header = next(values) if header == FULL_32 else header
        at += 4 + size
    return packed, full, header


def data_start(file, member: Member) -> int:
    """The position of a member's first data byte."""
    local = LOCAL.unpack(file.read_at(LOCAL.size, member.header_start))
    if local[0] != b"PK\3\4":
        raise ValueError(f"damaged ZIP package: no data for {member.name}")
    return member.header_start + LOCAL.size + local[9] + local[10]


def read_member(file, member: Member) -> bytes:
    """A whole member, for small ones such as indexes."""
    data = file.read_at(member.packed_size, data_start(file, member))
    if member.method == DEFLATED:
        return zlib.decompress(data, -zlib.MAX_WBITS)
    if member.method != STORED:
        raise ValueError(f"{member.name}: compression method {member.method} isn't supported")
    return data
