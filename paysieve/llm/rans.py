"""Static range asymmetric numeral systems (Duda, 2013), with interleaved lanes (Giesen, 2014).

A sequence of ids is split into blocks. Each block distributes its ids round-robin across ``LANES``
coders, which have 64-bit states and share one stream of 32-bit words. A block's checkpoint (the
coder states and the stream length) and CRC-32 allow it to be decoded and verified independently.
All blocks in a frame are processed together, with each step vectorized in NumPy.

Frame layout (little-endian): ``MAGIC``, the number of ids (uint64), one ``CHECKPOINT`` per block,
and the blocks' words.
"""

import struct
import zlib

import numpy as np

MAGIC = b"rANS0001"
SCALE_BITS = 20
LANES = 16
STEPS = 256
BLOCK_IDS = LANES * STEPS
CHECKPOINT = np.dtype([("states", "<u8", LANES), ("n_words", "<u4"), ("crc32", "<u4")])

_HEADER = "<8sQ"
_WORD_BITS = 32
_LOWEST_STATE = 2**31


class CorruptFrameError(ValueError):
    """Raised when a frame is malformed or doesn't match its checksums or frequency table."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to sum to ``2**SCALE_BITS``, giving every observed id at least 1."""
    remaining = 2**SCALE_BITS - np.count_nonzero(counts)
    if remaining < 0:
        raise ValueError(f"At most {2**SCALE_BITS} different ids can be coded.")
    frequencies = (counts > 0) + np.floor(
        counts / max(counts.sum(), 1) * remaining
    ).astype(np.int64)
    frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes frames using a fixed frequency table indexed by id."""

    def __init__(self, frequencies: np.ndarray) -> None:
        # An extra symbol pads the last block. It spans the full range, so states are unaffected.
        self._padding = len(frequencies)
        self._widths = np.append(frequencies, 2**SCALE_BITS).astype(np.uint64)
        self._starts = np.append(np.cumsum(frequencies) - frequencies, 0).astype(
            np.uint64
        )
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as a frame. Encoding runs in reverse so that decoding can run forward."""
        if not self._widths[: self._padding].take(ids).all():
            raise ValueError("An id is missing from the frequency table.")
        n_blocks = -(-len(ids) // BLOCK_IDS)
        symbols = np.full((n_blocks, STEPS, LANES), self._padding, np.int32)
        symbols.reshape(-1)[: len(ids)] = ids
        states = np.full((n_blocks, LANES), _LOWEST_STATE, np.uint64)
        words = np.empty(symbols.shape, "<u4")
        emitted = np.empty(symbols.shape, bool)
        for step in reversed(range(STEPS)):
            symbol = symbols[:, step].astype(np.intp)
            width = self._widths.take(symbol)
            needs_renorm = states >= width << (63 - SCALE_BITS)
            words[:, step], emitted[:, step] = states, needs_renorm
            states >>= needs_renorm * np.uint64(_WORD_BITS)
            states += states // width * (2**SCALE_BITS - width) + self._starts.take(
                symbol
            )

        checkpoints = np.empty(n_blocks, CHECKPOINT)
        checkpoints["states"] = states
        checkpoints["n_words"] = [np.count_nonzero(block) for block in emitted]
        checkpoints["crc32"] = _block_checksums(ids)
        stream = np.compress(emitted.ravel(), words)
        return (
            struct.pack(_HEADER, MAGIC, len(ids))
            + checkpoints.tobytes()
            + stream.tobytes()
        )

    def decode(
        self, frame: bytes, first_block: int = 0, end_block: int | None = None
    ) -> np.ndarray:
        """Decode a frame, or a range of its blocks, and verify the ids against the checksums."""
        n_ids, checkpoints, words = _parse_frame(frame)
        lengths = checkpoints["n_words"].astype(np.int64)
        last_read = (np.cumsum(lengths) - lengths - 1)[first_block:end_block, None]
        checkpoints = checkpoints[first_block:end_block]
        states = checkpoints["states"].copy()
        ids = np.empty((len(checkpoints), STEPS, LANES), np.int32)
        for step in range(STEPS):
            slot = states & (2**SCALE_BITS - 1)
            ids[:, step] = symbol = self._symbol_at.take(slot.view(np.int64)).astype(
                np.intp
            )
            states >>= SCALE_BITS
            states *= self._widths.take(symbol)
            states += slot - self._starts.take(symbol)
            needs_renorm = states < _LOWEST_STATE
            read_positions = last_read + np.cumsum(needs_renorm, axis=1)
            states <<= needs_renorm * np.uint64(_WORD_BITS)
            states += words.take(read_positions, mode="clip") * needs_renorm
            last_read = read_positions[:, -1:]

        ids = ids.reshape(-1)[: n_ids - first_block * BLOCK_IDS]
        if _block_checksums(ids) != checkpoints["crc32"].tolist():
            raise CorruptFrameError("A block of token ids fails its checksum.")
        return ids


def _block_checksums(ids: np.ndarray) -> list[int]:
    blocks = (ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS))
    return [zlib.crc32(block.astype("<u4")) for block in blocks]


def _parse_frame(frame: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Parse a frame into its id count, checkpoints and words.

    A padding word is appended so that the word array is never empty.
    """
    if not frame.startswith(MAGIC):
        raise CorruptFrameError("This is not a frame of token ids.")
    header_size = struct.calcsize(_HEADER)
    try:
        _, n_ids = struct.unpack_from(_HEADER, frame)
        checkpoints = np.frombuffer(
            frame, CHECKPOINT, -(-n_ids // BLOCK_IDS), header_size
        )
        words = np.frombuffer(
            frame + bytes(4), "<u4", offset=header_size + checkpoints.nbytes
        )
    except (struct.error, ValueError) as error:
        raise CorruptFrameError("A frame of token ids is cut short.") from error
    return n_ids, checkpoints, words
