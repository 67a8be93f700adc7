"""Encode WARC records (ISO 28500) as gzip members and read them from arbitrary byte ranges."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10
_MAX_HEADER_BYTES = 16 << 20
# Maximum size of a stored (uncompressed) deflate block. Longer runs are interrupted by a block header.
_MAX_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A record spanning bytes `offset` to `end`, with lowercase field names. Corrupt records have empty `fields`."""

    offset: int
    end: int | None
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the status line and headers if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class Archive:
    """Reader for a seekable WARC file of `size` bytes with one gzip member per record."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._size = size

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in a byte range, with a corrupt-record marker wherever parsing fails.

        Records just before corrupt data can't be confirmed as sync points. They belong to the split
        that reaches them sequentially, so the combined output is the same however the file is split.
        """
        offset = 0 if start == 0 else self._next_confirmed(start, stop)
        while offset < self._size and (offset < stop or not self._is_confirmed(offset)):
            record = self._record_at(offset)
            yield record or Record(offset, None, {}, b"")
            offset = record.end if record else self._next_confirmed(offset + 1, stop)

    def _next_confirmed(self, start: int, stop: int) -> int:
        """Return the first confirmed record offset in a range, or the file size if there is none."""
        for window_start in range(start, stop, _READ_BYTES):
            self._file.seek(window_start)
            window = self._file.read(
                min(_READ_BYTES, stop - window_start) + len(_GZIP_MAGIC) - 1
            )
            magic_index = -1
            while (magic_index := window.find(_GZIP_MAGIC, magic_index + 1)) >= 0:
                if self._is_confirmed(window_start + magic_index):
                    return window_start + magic_index
        return self._size

    def _is_confirmed(self, start: int) -> bool:
        """Check that valid records run from `start` to EOF or beyond one stored block, ruling out a nested archive."""
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            record = self._record_at(offset)
            if not record:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Parse the gzip member at `offset`. Return None unless its checksum, version line and length are valid."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()

        def read_more() -> bool:
            compressed = b"" if decompressor.eof else self._file.read(_READ_BYTES)
            content.extend(decompressor.decompress(compressed))
            return bool(compressed)

        try:
            while _BLANK_LINE not in content:
                if len(content) > _MAX_HEADER_BYTES or not read_more():
                    return None
                if not _VERSION.startswith(content[: len(_VERSION)]):
                    return None
            header = content[: content.index(_BLANK_LINE)]
            fields = _parse_fields(header)
            block_start = len(header) + len(_BLANK_LINE)
            block_end = block_start + int(fields["content-length"])
            while len(content) <= block_end + len(_BLANK_LINE) and read_more():
                continue
        except (zlib.error, KeyError, ValueError):
            return None
        if not decompressor.eof or content[block_end:] != _BLANK_LINE:
            return None
        end = self._file.tell() - len(decompressor.unused_data)
        return Record(offset, end, fields, bytes(content[block_start:block_end]))


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
