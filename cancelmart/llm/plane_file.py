"""File format that stores token IDs as independently compressed bit or byte planes.

    chunk 0: plane 0 | plane 1 | ...     each plane is a zstandard frame with a checksum
    chunk 1: ...
    footer                               a single-row Arrow IPC stream, see below
    footer size (8 bytes, little-endian) | "IDPLANE1"

Each chunk holds `block_ids` consecutive 32-bit IDs; only the last may hold fewer. Plane k contains
byte k (or bit k) of every ID. High-order planes are skewed or all zero and compress very well, so
one format suits any vocabulary size. The footer stores `block_ids`, `plane_bits`, the chunk index
`plane_ends` (the end offset of each plane), and the documents' `doc_ids` and `lengths`. This allows
any range of IDs to be read with a single seek.
"""

from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from cancelmart.llm.codec import ID_TYPE

_MAGIC = b"IDPLANE1"
_SIZE_BYTES = 8


@dataclass(frozen=True)
class Layout:
    """Chunk size in tokens and plane width in bits (8 for byte planes, 1 for bit planes)."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "a chunk needs at least one id, and planes are 1 or 8 bits wide"
            )

    @property
    def planes_per_chunk(self) -> int:
        """The number of planes in a chunk: 4 byte planes or 32 bit planes."""
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def to_planes(self, token_ids: np.ndarray) -> np.ndarray:
        """Transpose a chunk of token IDs into one row of bytes per plane."""
        byte_matrix = token_ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize)
        if self.plane_bits == 1:
            byte_matrix = np.packbits(
                np.unpackbits(byte_matrix, axis=1, bitorder="little"), axis=0
            )
        return np.ascontiguousarray(byte_matrix.T)

    def to_ids(self, planes: list[bytes]) -> np.ndarray:
        """Invert `to_planes`. With bit planes, a partial final chunk may be zero-padded."""
        byte_matrix = np.stack(
            [np.frombuffer(plane, np.uint8) for plane in planes], axis=1
        )
        if self.plane_bits == 1:
            byte_matrix = np.packbits(
                np.unpackbits(byte_matrix, axis=0), axis=1, bitorder="little"
            )
        return byte_matrix.view(ID_TYPE).ravel()[: self.block_ids]


class PlaneWriter:
    """Appends documents to an open file, buffering only the indexes and one partial chunk."""

    def __init__(self, sink: pa.NativeFile, layout: Layout):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._plane_ends = []
        self._doc_ids = []
        self._lengths = []
        self.n_tokens = self.n_documents = 0

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents from their concatenated `token_ids` and per-document `lengths`."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._pending, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % self._layout.block_ids
        for chunk in token_ids[:aligned_length].reshape(-1, self._layout.block_ids):
            self._write_chunk(chunk)
        self._pending = token_ids[aligned_length:]

    def finish(self) -> None:
        """Flush the final chunk and write the footer."""
        if len(self._pending):
            self._write_chunk(self._pending)
        list_fields = {
            "plane_ends": pa.array(self._plane_ends, pa.int64()),
            "doc_ids": pa.concat_arrays(self._doc_ids),
            "lengths": pa.array(np.concatenate(self._lengths)),
        }
        footer = pa.record_batch(
            {name: [value] for name, value in asdict(self._layout).items()}
            | {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_fields.items()
            }
        )
        buffer = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(buffer, footer.schema, options=options) as stream:
            stream.write_batch(footer)
        footer_bytes = buffer.getvalue().to_pybytes()
        self._sink.write(
            footer_bytes + len(footer_bytes).to_bytes(_SIZE_BYTES, "little") + _MAGIC
        )

    def _write_chunk(self, token_ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(token_ids):
            self._sink.write(self._compressor.compress(plane))
            self._plane_ends.append(self._sink.tell())


class PlaneReader:
    """Random-access reader for an open file. Document k spans `bounds[k]` to `bounds[k + 1]`."""

    def __init__(self, source: pa.NativeFile):
        footer_end = source.size() - _SIZE_BYTES - len(_MAGIC)
        trailer = source.read_at(_SIZE_BYTES + len(_MAGIC), max(footer_end, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a finished file of token planes")
        footer_size = int.from_bytes(trailer[:_SIZE_BYTES], "little")
        footer = pa.ipc.open_stream(
            source.read_at(footer_size, footer_end - footer_size)
        ).read_next_batch()
        self._source = source
        self._offsets = np.append(0, footer["plane_ends"].values.to_numpy())
        self.layout = Layout(
            footer["block_ids"][0].as_py(), footer["plane_bits"][0].as_py()
        )
        self.doc_ids = footer["doc_ids"].values
        self.bounds = np.append(0, np.cumsum(footer["lengths"].values.to_numpy()))

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at positions [`start`, `end`), fetching only the required chunks."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the file has no ids {start} to {end}")
        if start == end:
            return np.empty(0, ID_TYPE)
        chunk_size = self.layout.block_ids
        planes_per_chunk = self.layout.planes_per_chunk
        first_chunk = start // chunk_size
        last_chunk = (end - 1) // chunk_size
        offsets = self._offsets[
            first_chunk * planes_per_chunk : (last_chunk + 1) * planes_per_chunk + 1
        ]
        compressed = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            decompress(compressed[a:b]) for a, b in pairwise(offsets - offsets[0])
        ]
        chunks = (
            planes[i : i + planes_per_chunk]
            for i in range(0, len(planes), planes_per_chunk)
        )
        token_ids = np.concatenate([self.layout.to_ids(chunk) for chunk in chunks])
        return token_ids[
            start - first_chunk * chunk_size : end - first_chunk * chunk_size
        ]
