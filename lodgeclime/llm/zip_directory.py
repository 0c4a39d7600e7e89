"""List the members of a ZIP or ZIP64 file using a few range reads from the end of the file."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from lodgeclime.llm.files import read_range

STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20

# Signatures and struct formats of the ZIP records. Unused fields are skipped with `x`.
END = b"PK\x05\x06", "<H4xHIIH"
END64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
END64 = b"PK\x06\x06", "<12xI12xQQQ"
CENTRAL_HEADER = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
ZIP64_EXTRA = 1
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800


class ZipMember(NamedTuple):
    name: str
    method: int
    crc: int
    plain_bytes: int
    stored_bytes: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    entry_count, length, offset = _locate_directory(file)
    directory = read_range(file, offset, length)
    pos = 0
    members = []
    for _ in range(entry_count):
        entry = _unpack(CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            crc,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = entry
        name_offset = pos + _size(CENTRAL_HEADER)
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        members.append(
            ZipMember(
                name,
                method,
                crc,
                *_apply_zip64_extra(
                    [uncompressed_size, compressed_size, header_offset], extra
                ),
            )
        )
        pos = name_offset + sum(lengths)
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. This needs the local header, which has its own extra fields."""
    header = read_range(file, member.header_offset, _size(LOCAL_HEADER))
    return member.header_offset + len(header) + sum(_unpack(LOCAL_HEADER, header))


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's uncompressed content in chunks, verifying its CRC at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.stored_bytes
    offsets = range(start, end, READ_BYTES)
    chunks = (
        read_range(file, offset, min(READ_BYTES, end - offset)) for offset in offsets
    )
    crc = 0
    for chunk in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} is damaged")


def inflate(parts: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress complete, concatenated streams, yielding at most `READ_BYTES` at a time."""
    decompressor = None
    for part in parts:
        is_output_full = False
        while part or is_output_full:
            decompressor = decompressor or zlib.decompressobj(wbits)
            output = decompressor.decompress(part, READ_BYTES)
            yield output
            if decompressor.eof:
                part = decompressor.unused_data
                is_output_full = False
                decompressor = None
            else:
                part = decompressor.unconsumed_tail
                is_output_full = len(output) == READ_BYTES
    if decompressor:
        raise ValueError("a compressed stream was cut short")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, length and offset of the central directory."""
    tail_start = max(file.size() - _size(END64_LOCATOR) - _size(END) - 0xFFFF, 0)
    tail = read_range(file, tail_start, file.size() - tail_start)
    # The archive comment may also contain the signature. The real record's comment ends at EOF.
    pos = max(len(tail) - _size(END) + 1, 0)
    while (pos := tail.rfind(END[0], 0, pos + 3)) >= 0:
        disk_number, *directory_info, comment_bytes = _unpack(END, tail, pos)
        if pos + _size(END) + comment_bytes == len(tail):
            break
    else:
        raise ValueError("no end of a ZIP directory was found")
    locator_offset = pos - _size(END64_LOCATOR)
    if locator_offset >= 0 and tail.startswith(END64_LOCATOR[0], locator_offset):
        (end64_offset,) = _unpack(END64_LOCATOR, tail, locator_offset)
        disk_number, *directory_info = _unpack(
            END64, read_range(file, end64_offset, _size(END64))
        )
    if disk_number:
        raise ValueError("the ZIP file is one part of several")
    return tuple(directory_info)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return [
                next(zip64_values, value) if value == 0xFFFFFFFF else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _size(record_spec: tuple[bytes, str]) -> int:
    return len(record_spec[0]) + struct.calcsize(record_spec[1])


def _unpack(record_spec: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, offset) or offset + _size(record_spec) > len(
        data
    ):
        raise ValueError("the ZIP directory is damaged")
    return struct.unpack_from(layout, data, offset + len(signature))
