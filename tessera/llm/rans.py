"""Static range asymmetric numeral coding of token ids in independent blocks.

All blocks share one frequency table.  The ids of a block are dealt over ``LANES`` coder states, which numpy advances
together, and many blocks are coded side by side.  A coded block holds the final states (the checkpoint from which a
decoder starts), the 32-bit words that the states gave off, and a checksum of its ids, so any block can be decoded
alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
LANES = 64
BLOCK_IDS = LANES * 512
WORD = np.uint64(32)


class FrequencyTable:
    """Frequencies of ids scaled to a sum of 2**20; every id that occurs keeps at least one part."""

    def __init__(self, scaled: np.ndarray):
        self.scaled = scaled.astype(np.uint64)
        self.start = (np.cumsum(self.scaled) - self.scaled).astype(np.uint64)
        self._owner: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        seen = counts > 0
        if int(seen.sum()) > 1 << SCALE_BITS:
            raise ValueError("more distinct ids than parts in the frequency table")
        scaled = np.where(seen, np.maximum(1, np.floor(counts / max(1, counts.sum()) * (1 << SCALE_BITS))), 0)
        scaled = scaled.astype(np.int64)
        off = (1 << SCALE_BITS) - int(scaled.sum())
        by_size = np.argsort(-scaled, kind="stable")
        for i in by_size if seen.any() else ():
            # A surplus goes to the most frequent id; a deficit is taken from the frequent ids in turn.
            change = max(off, -int(scaled[i] // 2)) if off < 0 else off
            scaled[i] += change
            off -= change
            if off == 0:
                break
        return cls(scaled)

    @property
    def owner(self) -> np.ndarray:
        """The id that owns each of the 2**20 parts."""
        if self._owner is None:
            self._owner = np.repeat(np.arange(len(self.scaled), dtype=np.uint32), self.scaled.astype(np.int64))
        return self._owner


@dataclass
class Block:
    n_ids: int
    crc32: int
    states: np.ndarray
    words: np.ndarray


def encode_blocks(ids: np.ndarray, table: FrequencyTable) -> list[Block]:
    """Codes ``ids`` in blocks of ``BLOCK_IDS``; what is left over makes a shorter last block."""
    whole = len(ids) // BLOCK_IDS * BLOCK_IDS
    return [block for part in (ids[:whole], ids[whole:]) if len(part)
            for block in _encode_side_by_side(part, min(len(part), BLOCK_IDS), table)]


def _encode_side_by_side(ids: np.ndarray, block_ids: int, table: FrequencyTable) -> list[Block]:
    """Codes blocks of equal length; the last step of a block is filled up with its last id."""
    steps = -(-block_ids // LANES)
    rows = ids.reshape(-1, block_ids)
    padded = np.repeat(rows[:, -1:], steps * LANES, axis=1).astype(np.int64)
    padded[:, :block_ids] = rows
    symbols = padded.reshape(len(rows), steps, LANES).transpose(1, 0, 2).reshape(steps, -1)
    state = np.full(len(rows) * LANES, LOW)
    given = np.zeros(symbols.shape, dtype=np.uint32)
    gives = np.zeros(symbols.shape, dtype=bool)
    # Coding runs backwards, so that decoding runs forwards.
    for step in range(steps - 1, -1, -1):
        part = table.scaled[symbols[step]]
        full = state >= part << np.uint64(63 - SCALE_BITS)
        given[step] = state.astype(np.uint32)
        gives[step] = full
        state = np.where(full, state >> WORD, state)
        quotient = state // part
        state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * part) + table.start[symbols[step]]
    blocks = []
    for b, row in enumerate(rows):
        own = slice(b * LANES, (b + 1) * LANES)
        blocks.append(Block(block_ids, zlib.crc32(row.astype("<u4").tobytes()), state[own].copy(),
                            given[:, own][gives[:, own]]))
    return blocks


def decode_blocks(blocks: list[Block], table: FrequencyTable) -> np.ndarray:
    """The ids of the blocks, in order, checked against their checksums."""
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    steps = max(-(-b.n_ids // LANES) for b in blocks)
    state = np.concatenate([b.states for b in blocks])
    sizes = np.array([len(b.words) for b in blocks])
    stream = np.concatenate([b.words for b in blocks] + [np.zeros(LANES, np.uint32)]).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    out = np.empty((steps, len(state)), dtype=np.uint32)
    part_mask = np.uint64((1 << SCALE_BITS) - 1)
    for step in range(steps):
        slot = state & part_mask
        symbol = table.owner[slot]
        out[step] = symbol
        state = table.scaled[symbol] * (state >> np.uint64(SCALE_BITS)) + slot - table.start[symbol]
        short = state < LOW
        by_block = short.reshape(len(blocks), LANES)
        position = (at[:, None] + np.cumsum(by_block, axis=1) - 1)[by_block]
        # A block that is shorter than the others runs past its end here; those ids are cut off below.
        state[short] = (state[short] << WORD) | stream[np.minimum(position, len(stream) - 1)]
        at = at + by_block.sum(axis=1)
    ids = out.reshape(steps, len(blocks), LANES).transpose(1, 0, 2).reshape(len(blocks), -1)
    parts = [row[:b.n_ids] for row, b in zip(ids, blocks)]
    for part, block in zip(parts, blocks):
        if zlib.crc32(part.astype("<u4").tobytes()) != block.crc32:
            raise ValueError("checksum of a token block does not match")
    return np.concatenate(parts)
