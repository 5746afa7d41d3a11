"""Static range asymmetric numeral system over numpy lanes.

One frequency table serves all blocks. In a block, symbol ``i`` belongs to lane
``i % lanes`` and all lanes advance together. Checkpoints keep the lanes' states
and the place in the word stream, so that each stretch between two checkpoints
decodes alone; a checksum guards every stretch.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

TABLE_BITS = 20
LOWEST_STATE = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LANES = 512
STEPS_BETWEEN_CHECKPOINTS = 128


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to a sum of 2 ** TABLE_BITS; a symbol that occurs keeps at least 1."""
    size = 1 << TABLE_BITS
    present = counts > 0
    if present.sum() > size:
        raise ValueError(f"{present.sum()} different symbols don't fit a table of {size}")
    if not present.any():
        return np.zeros(len(counts), np.int64)
    spare = size - int(present.sum())
    exact = counts / counts.sum() * spare
    scaled = np.floor(exact).astype(np.int64)
    missing = spare - int(scaled.sum())
    scaled[np.argsort(scaled - exact, kind="stable")[:missing]] += 1
    return scaled + present


@dataclass
class Block:
    """``words`` is the coded stream; arrays with one entry per stretch describe where and how it restarts."""

    n: int
    words: bytes
    offsets: list[int]
    states: bytes
    checksums: list[int]


class Coder:
    """Encodes and decodes blocks of symbols under one table of scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self.limit = self.frequency << np.uint64(63 - TABLE_BITS)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.bits, self.mask = np.uint64(TABLE_BITS), np.uint64((1 << TABLE_BITS) - 1)

    def encode(self, symbols: np.ndarray) -> Block:
        """Runs backwards, so that decoding runs forwards."""
        n, steps = len(symbols), -(-len(symbols) // LANES)
        state = np.full(LANES, LOWEST_STATE)
        frequency, start, limit = self.frequency[symbols], self.start[symbols], self.limit[symbols]
        pieces, states = [], []
        for step in range(steps - 1, -1, -1):
            part = slice(step * LANES, min(n, (step + 1) * LANES))
            x, f = state[:part.stop - part.start], frequency[part]
            full = x >= limit[part]
            pieces.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD_BITS, x)
            whole = x // f
            state[:len(x)] = (whole << self.bits) + (x - whole * f) + start[part]
            if step % STEPS_BETWEEN_CHECKPOINTS == 0:
                states.append(state.copy())
        pieces.reverse()
        states.reverse()
        ends = np.cumsum([0] + [len(p) for p in pieces])
        offsets = ends[:-1:STEPS_BETWEEN_CHECKPOINTS].tolist()
        words = np.concatenate(pieces).tobytes() if pieces else b""
        stretches = zip(offsets, [*offsets[1:], len(words) // 4])
        return Block(n, words, offsets, b"".join(s.astype("<u8").tobytes() for s in states),
                     [crc32(words[4 * a:4 * b]) for a, b in stretches])

    def decode_stretch(self, block: Block, k: int) -> np.ndarray:
        """The symbols between checkpoint ``k`` and the next."""
        size = LANES * STEPS_BETWEEN_CHECKPOINTS
        n = min(block.n - k * size, size)
        end = block.offsets[k + 1] if k + 1 < len(block.offsets) else len(block.words) // 4
        raw = block.words[4 * block.offsets[k]:4 * end]
        if crc32(raw) != block.checksums[k]:
            raise ValueError(f"checksum of stretch {k} differs: the block is damaged")
        words, at = np.frombuffer(raw, "<u4").astype(np.uint64), 0
        state = np.frombuffer(block.states, "<u8", LANES, 8 * LANES * k).astype(np.uint64)
        out = np.empty(n, np.uint32)
        for first in range(0, n, LANES):
            x = state[:min(LANES, n - first)]
            slot = x & self.mask
            symbol = self.symbol[slot]
            out[first:first + len(x)] = symbol
            x = self.frequency[symbol] * (x >> self.bits) + slot - self.start[symbol]
            low = np.flatnonzero(x < LOWEST_STATE)
            x[low] = x[low] << WORD_BITS | words[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
        return out

    def decode(self, block: Block) -> np.ndarray:
        """All symbols of a block."""
        parts = [self.decode_stretch(block, k) for k in range(len(block.offsets))]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)
