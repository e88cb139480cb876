"""Read and write record bundles in the Zstandard seekable format.

Records are grouped into frames that are compressed independently. Two skippable frames follow: a directory, which maps
each record id to its frame and its offset in that frame, and the standard seek table. Any Zstandard decoder can read a
bundle as its concatenated records, and a random-access reader only needs to decompress one frame to fetch a record.
"""

import itertools
import json
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard

FRAME_BYTES = 512 * 1024
BUNDLE_BYTES = 32 * 1024**2
BUNDLE_RECORDS = 200_000
COMPRESSION_LEVEL = 3
SEEKABLE_MAGIC = struct.pack("<I", 0x8F92EAB1)
_SEEK_TABLE_MAGIC = 0x184D2A5E
_DIRECTORY_MAGIC = 0x184D2A50
_UINT32_PAIR = struct.Struct("<II")
_FOOTER = struct.Struct("<IB4s")


class RecordLocation(NamedTuple):
    """Byte ranges of a record's compressed frame in the bundle, and of the record in the decompressed frame."""

    record_id: str
    frame_start: int
    frame_bytes: int
    offset: int
    length: int


def make_bundles(
    records: Iterable[tuple[str, bytes]], frame_bytes: int, bundle_bytes: int
) -> Iterator[bytes]:
    """Pack ``(record_id, content)`` pairs into bundles.

    Frames and bundles roll over once they reach their target size. Records are never split.
    """
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, write_checksum=True
    ).compress
    frames, directory, size = [], [], 0
    for group in _group_into_frames(records, frame_bytes):
        offsets = itertools.accumulate(
            (len(content) for _, content in group), initial=0
        )
        directory += [
            (record_id, len(frames), offset, len(content))
            for (record_id, content), offset in zip(group, offsets)
        ]
        uncompressed = b"".join(content for _, content in group)
        frames.append((compress(uncompressed), len(uncompressed)))
        size += len(frames[-1][0])
        if size >= bundle_bytes or len(directory) >= BUNDLE_RECORDS:
            yield _finalize_bundle(frames, directory)
            frames, directory, size = [], [], 0
    if frames:
        yield _finalize_bundle(frames, directory)


def locate_records(bundle: bytes) -> list[RecordLocation]:
    """Parse the seek table and directory and return the location of every record, in order."""
    if not bundle.endswith(SEEKABLE_MAGIC):
        raise ValueError("the bundle is cut short, or has no seek table")
    num_frames, _, _ = _FOOTER.unpack(bundle[-_FOOTER.size :])
    sizes = [
        size
        for size, _ in _UINT32_PAIR.iter_unpack(
            bundle[-_FOOTER.size - num_frames * _UINT32_PAIR.size : -_FOOTER.size]
        )
    ]
    starts = list(itertools.accumulate(sizes, initial=0))
    directory = json.loads(
        zstandard.decompress(bundle[starts[-2] + _UINT32_PAIR.size : starts[-1]])
    )
    return [
        RecordLocation(record_id, starts[frame], sizes[frame], offset, length)
        for record_id, frame, offset, length in directory
    ]


def read_records_at(
    file: pa.NativeFile, locations: Iterable[RecordLocation]
) -> Iterator[list[bytes]]:
    """Yield the records at ``locations``, one list per frame, reading only the frames that contain them."""
    for (start, size), group in itertools.groupby(
        locations, lambda loc: (loc.frame_start, loc.frame_bytes)
    ):
        frame = zstandard.decompress(file.read_at(size, start))
        yield [frame[loc.offset : loc.offset + loc.length] for loc in group]


def _group_into_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    group, size = [], 0
    for record in records:
        group.append(record)
        size += len(record[1])
        if size >= frame_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _UINT32_PAIR.pack(magic, len(content)) + content


def _finalize_bundle(frames: list[tuple[bytes, int]], directory: list[tuple]) -> bytes:
    frames = [
        *frames,
        (
            _build_skippable_frame(
                _DIRECTORY_MAGIC, zstandard.compress(json.dumps(directory).encode())
            ),
            0,
        ),
    ]
    entries = b"".join(
        _UINT32_PAIR.pack(len(frame), uncompressed_size)
        for frame, uncompressed_size in frames
    )
    seek_table = _build_skippable_frame(
        _SEEK_TABLE_MAGIC, entries + _FOOTER.pack(len(frames), 0, SEEKABLE_MAGIC)
    )
    return b"".join([*(frame for frame, _ in frames), seek_table])
