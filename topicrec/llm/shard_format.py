"""Binary file format for a shard of token ids. Reading and writing do not require Spark.

Ids are bit-packed at ``bits`` bits each, least significant bit first, in byte-aligned blocks.
The blocks are followed by these little-endian 64-bit integers:

    block_tokens   the token offset of each block, then the total token count
    block_bytes    the byte offset of each block, then the end offset of the last block
    doc_tokens     the token offset of each document, then the total token count
    doc_ids        the id of each document except the first ``n_nameless``, whose ids are null
    footer         bits, n_blocks, n_docs, n_nameless, and the eight-byte ``MAGIC``
"""

import numpy as np
import pyarrow as pa

MAGIC = b"TOKPACK1"
BLOCK_TOKENS = 1 << 16
_INT64_DTYPE = np.dtype("<i8")
_FOOTER_BYTES = 4 * _INT64_DTYPE.itemsize + len(MAGIC)


def get_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to store any id in a vocabulary."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using ``bits`` bits each."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit {bits} bits")
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return as_bytes[:, : bits // 8].tobytes()
    as_bits = np.unpackbits(as_bytes, axis=1, count=bits, bitorder="little")
    return np.packbits(as_bits, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids by loading eight bytes at each id's offset, shifting and masking."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    bit_positions = bit_offset + bits * np.arange(count)
    shifted = windows[bit_positions >> 3] >> (bit_positions & 7).view(np.uint64)
    return (shifted & ((1 << bits) - 1)).astype("<u4")


class ShardWriter:
    """Appends documents to an output stream. Call ``finish`` to finalize the shard."""

    def __init__(self, stream: pa.NativeFile, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._block_tokens, self._block_bytes = [0], [0]
        self._doc_tokens = [np.zeros(1, _INT64_DTYPE)]
        self._doc_ids = []
        self._n_nameless = 0
        self.n_docs = 0

    @property
    def n_tokens(self) -> int:
        """The number of tokens written so far."""
        return self._block_tokens[-1]

    def append(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Append documents of ``sizes`` tokens each. Those with a null doc_id must come first."""
        self.n_docs += len(doc_ids)
        self._n_nameless += doc_ids.null_count
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._doc_tokens.append(self.n_tokens + np.cumsum(sizes))
        for start in range(0, len(ids), BLOCK_TOKENS):
            block = ids[start : start + BLOCK_TOKENS]
            bytes_written = self._stream.write(pack(block, self._bits))
            self._block_tokens.append(self.n_tokens + len(block))
            self._block_bytes.append(self._block_bytes[-1] + bytes_written)

    def finish(self) -> None:
        """Write the offsets and the footer."""
        footer = [
            self._bits,
            len(self._block_tokens) - 1,
            self.n_docs,
            self._n_nameless,
        ]
        tables = [
            self._block_tokens,
            self._block_bytes,
            *self._doc_tokens,
            *self._doc_ids,
            footer,
        ]
        self._stream.write(
            np.concatenate(tables).astype(_INT64_DTYPE).tobytes() + MAGIC
        )


class ShardReader:
    """Provides random access to the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        end = max(0, file.size() - _FOOTER_BYTES)
        footer = file.read_at(_FOOTER_BYTES, end)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("Not a whole shard of token ids")
        footer_fields = np.frombuffer(footer, _INT64_DTYPE, 4).tolist()
        self.bits, n_blocks, self.n_docs, self._n_nameless = footer_fields
        self._doc_tables = (
            end - (2 * self.n_docs + 1 - self._n_nameless) * _INT64_DTYPE.itemsize
        )
        n_offsets = 2 * (n_blocks + 1)
        offsets = self._numbers(
            self._doc_tables - n_offsets * _INT64_DTYPE.itemsize, n_offsets
        )
        self._block_tokens, self._block_bytes = offsets.reshape(2, -1)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """Return the document ids and their token boundaries."""
        values = self._numbers(self._doc_tables, 2 * self.n_docs + 1 - self._n_nameless)
        bounds, doc_ids = np.split(values, [self.n_docs + 1])
        return [None] * self._n_nameless + doc_ids.tolist(), bounds

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, fetching only the required bytes."""
        if not 0 <= start <= end <= self._block_tokens[-1]:
            raise IndexError(f"The shard has no ids from {start} to {end}")
        parts = [np.empty(0, "<u4")]
        while start < end:
            block = self._block_tokens.searchsorted(start, side="right") - 1
            count = min(end, self._block_tokens[block + 1]) - start
            byte_offset, bit_offset = divmod(
                (start - self._block_tokens[block]) * self.bits, 8
            )
            n_bytes = (bit_offset + count * self.bits + 7) // 8
            data = self._file.read_at(n_bytes, self._block_bytes[block] + byte_offset)
            parts.append(unpack(data, self.bits, count, bit_offset))
            start += count
        return np.concatenate(parts)

    def _numbers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * _INT64_DTYPE.itemsize, offset), _INT64_DTYPE
        )
