"""Compression of token id segments with a static range asymmetric numeral system (rANS; Duda, 2013; Giesen, 2014).

The ids are split into equal-sized blocks that share one frequency table and are otherwise independent. Within a block,
ids are assigned round-robin to ``N_LANES`` interleaved coders that write to one stream. Each step is vectorized across
all lanes and blocks. The layout is little-endian:

    header       magic ``TANS``, version u8, precision u8, lanes u16, steps u32, blocks u32, symbols u32, ids u64
    table        per symbol: id u32, frequency u32; the frequencies sum to 2 ** precision
    checkpoints  per block: the position of its first word u64, the CRC-32 of its ids u32, each lane's state u64
    checksum     the CRC-32 of everything above, u32
    words        the blocks' streams, as u32

A block holds ``steps * lanes`` ids. The final block is padded by repeating the last id.
"""

import struct
import zlib

import numpy as np

N_LANES = 32
IDS_PER_BLOCK = 1 << 15

_MAGIC, _VERSION = b"TANS", 1
_HEADER = struct.Struct("<4sBBHIIIQ")
_CHECKSUM = struct.Struct("<I")
_FREQUENCY_TABLE_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("position", "<u8"), ("crc32", "<u4"), ("states", "<u8", N_LANES)]
)
# Between symbols, each state stays in the interval [L, L * 2 ** 32), where L is this bound.
_STATE_LOWER_BOUND = 1 << 31


class CorruptSegment(ValueError):
    """Raised when the data is not a valid segment produced by ``compress``."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def compress(ids: np.ndarray, ids_per_block: int = IDS_PER_BLOCK) -> bytes:
    """Compress a non-empty array of token ids into a segment."""
    n_blocks = -(-len(ids) // ids_per_block)
    n_steps = -(-len(ids) // (n_blocks * N_LANES))
    blocks = np.pad(ids, (0, n_blocks * n_steps * N_LANES - len(ids)), "edge").reshape(
        n_blocks, n_steps, N_LANES
    )
    precision, frequencies = _normalize_frequencies(np.bincount(ids))
    cumulative_freqs = np.cumsum(frequencies) - frequencies

    states = np.full((n_blocks, N_LANES), _STATE_LOWER_BOUND, np.int64)
    words = np.empty(blocks.shape, "<u4")
    is_emitted = np.empty(blocks.shape, bool)
    for step in reversed(range(n_steps)):
        symbols = blocks[:, step].astype(np.intp)
        frequency = frequencies[symbols]
        needs_renorm = states >> (63 - precision) >= frequency
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(states >> 32 * needs_renorm, frequency)
        states = (quotient << precision) + remainder + cumulative_freqs[symbols]

    used_ids = np.flatnonzero(frequencies)
    table = np.rec.fromarrays([used_ids, frequencies[used_ids]], _FREQUENCY_TABLE_DTYPE)
    lengths = np.array([np.count_nonzero(block) for block in is_emitted])
    checkpoints = np.rec.fromarrays(
        [np.cumsum(lengths) - lengths, list(map(checksum, blocks)), states],
        _CHECKPOINT_DTYPE,
    )
    header = _HEADER.pack(
        _MAGIC, _VERSION, precision, N_LANES, n_steps, n_blocks, len(table), len(ids)
    )
    metadata = header + table.tobytes() + checkpoints.tobytes()
    return metadata + _CHECKSUM.pack(zlib.crc32(metadata)) + words[is_emitted].tobytes()


def _normalize_frequencies(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """Scale counts to a sum of ``2 ** precision``, with at least 1 for every id that occurs."""
    n_symbols = int(np.count_nonzero(counts))
    precision = n_symbols.bit_length() + 5
    frequencies = counts * ((1 << precision) - n_symbols) // counts.sum() + (counts > 0)
    frequencies[counts.argmax()] += (1 << precision) - frequencies.sum()
    return precision, frequencies


class Segment:
    """Reader for a compressed segment. Raises ``CorruptSegment`` when it encounters corrupt data."""

    def __init__(self, data: bytes) -> None:
        try:
            (
                magic,
                version,
                self._precision,
                lanes,
                self._steps,
                blocks,
                symbols,
                self.n_ids,
            ) = _HEADER.unpack_from(data)
            self._table = np.frombuffer(
                data, _FREQUENCY_TABLE_DTYPE, symbols, _HEADER.size
            )
            self._checkpoints = np.frombuffer(
                data, _CHECKPOINT_DTYPE, blocks, _HEADER.size + self._table.nbytes
            )
            metadata_size = _HEADER.size + self._table.nbytes + self._checkpoints.nbytes
            (metadata_crc32,) = _CHECKSUM.unpack_from(data, metadata_size)
            self._words = np.frombuffer(
                data, "<u4", offset=metadata_size + _CHECKSUM.size
            )
        except (struct.error, ValueError) as error:
            raise CorruptSegment("The segment is cut short") from error
        if (magic, version, lanes, metadata_crc32) != (
            _MAGIC,
            _VERSION,
            N_LANES,
            zlib.crc32(data[:metadata_size]),
        ):
            raise CorruptSegment("The segment's header is damaged or of another format")

    def read(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding only the blocks that contain them."""
        end = self.n_ids if end is None else min(end, self.n_ids)
        block_size = self._steps * N_LANES
        first_block = start // block_size
        blocks = self._decode(self._checkpoints[first_block : -(-end // block_size)])
        return blocks.ravel()[
            start - first_block * block_size : end - first_block * block_size
        ]

    def _decode(self, checkpoints: np.ndarray) -> np.ndarray:
        ids = self._table["id"].copy()
        frequencies = self._table["frequency"].astype(np.int64)
        cumulative_freqs = np.cumsum(frequencies) - frequencies
        slot_to_symbol = np.repeat(np.arange(len(ids), dtype=np.int32), frequencies)

        states = checkpoints["states"].astype(np.int64).ravel()
        positions = checkpoints["position"].astype(np.int64)
        blocks = np.empty((len(checkpoints), self._steps, N_LANES), "<u4")
        for step in range(self._steps):
            slots = states & ((1 << self._precision) - 1)
            symbols = slot_to_symbol[slots].astype(np.intp)
            blocks[:, step] = ids[symbols].reshape(-1, N_LANES)
            states = (
                frequencies[symbols] * (states >> self._precision)
                + slots
                - cumulative_freqs[symbols]
            )
            # Renormalize: lanes below the lower bound read the next words from their block's stream, in lane order.
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            words_read = np.bincount(renorm_lanes // N_LANES, minlength=len(positions))
            positions += words_read
            if positions.max(initial=0) > len(self._words):
                raise CorruptSegment("A block's stream ends early")
            word_indices = np.repeat(
                positions - np.cumsum(words_read), words_read
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | self._words[word_indices]
            )
        if (states != _STATE_LOWER_BOUND).any() or list(
            map(checksum, blocks)
        ) != checkpoints["crc32"].tolist():
            raise CorruptSegment("A block does not match its checksum")
        return blocks
