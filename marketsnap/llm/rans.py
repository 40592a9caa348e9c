"""Static range asymmetric numeral system (rANS) for token ids, with interleaved states.

A frequency table shared by all blocks gives each id a share of 2^20 slots.  A block's ids are
dealt to lanes in turn, and each lane is a coder of its own, so that one array operation codes a
whole step.  Every SEGMENT steps the lanes' states and the place in the code are noted: a
decoder can begin at any of these checkpoints without reading what comes before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOT_BITS = 20
LANES = 2048
SEGMENT = 128  # steps between checkpoints

_LEAST = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
_HALF = np.uint64(32)
_SLOTS = np.uint64(SLOT_BITS)


@dataclass(frozen=True)
class FrequencyTable:
    width: np.ndarray  # slots of each id
    begin: np.ndarray  # first slot of each id

    @classmethod
    def of(cls, counts: np.ndarray) -> FrequencyTable:
        """Slots in proportion to counts; every id gets one at least, so any id can be coded."""
        spare = (1 << SLOT_BITS) - len(counts)
        width = 1 + (counts * (spare / max(counts.sum(), 1))).astype(np.int64)
        width[counts.argmax()] += (1 << SLOT_BITS) - width.sum()
        return cls.from_width(width)

    @classmethod
    def from_width(cls, width: np.ndarray | list[int]) -> FrequencyTable:
        """The table in which the ids have so many slots each, one after another."""
        width = np.asarray(width, np.int64)
        return cls(width.astype(np.uint64), (np.cumsum(width) - width).astype(np.uint64))

    def slots(self) -> np.ndarray:
        """The id of each slot."""
        return np.repeat(np.arange(len(self.width), dtype=np.int32), self.width.astype(np.int64))


def lanes_for(n: int) -> int:
    return max(1, min(LANES, n // 64))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes, list[int]]:
    """Code of the ids, the lanes' states at each checkpoint, and the word of the code it is at."""
    lanes = lanes_for(len(ids))
    steps = -(-len(ids) // lanes)
    rows = np.full(steps * lanes, ids[-1] if len(ids) else 0)
    rows[:len(ids)] = ids
    width, begin = (x[rows].reshape(steps, lanes) for x in (table.width, table.begin))
    limit = width << np.uint64(63 - SLOT_BITS)
    state = np.full(lanes, _LEAST)
    words: list[np.ndarray] = []
    states: list[bytes] = []
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> _HALF, state)
        whole, rest = np.divmod(state, width[step])
        state = (whole << _SLOTS) + rest + begin[step]
        if step % SEGMENT == 0:
            states.append(state.astype("<u8").tobytes())
    words.reverse()
    starts = np.concatenate([[0], np.cumsum([len(w) for w in words])])[0:steps:SEGMENT].astype(int).tolist()
    return b"".join(w.tobytes() for w in words), b"".join(reversed(states)), starts


def decode(n: int, code: bytes, states: bytes, starts: list[int], table: FrequencyTable, slots: np.ndarray,
           segments: range | None = None) -> np.ndarray:
    """The n ids of a block, or only those of a range of its segments."""
    lanes = lanes_for(n)
    steps = -(-n // lanes)
    words = np.frombuffer(code, "<u4").astype(np.uint64)
    noted = np.frombuffer(states, "<u8").reshape(-1, lanes)
    low = np.uint64((1 << SLOT_BITS) - 1)
    out = []
    for segment in segments if segments is not None else range(len(starts)):
        state, at = noted[segment].astype(np.uint64), starts[segment]
        for _ in range(segment * SEGMENT, min(steps, (segment + 1) * SEGMENT)):
            slot = state & low
            ids = slots[slot]
            state = table.width[ids] * (state >> _SLOTS) + slot - table.begin[ids]
            short = np.flatnonzero(state < _LEAST)
            state[short] = (state[short] << _HALF) | words[at:at + len(short)]
            at += len(short)
            out.append(ids)
    found = np.concatenate(out) if out else np.zeros(0, np.int32)
    first = segments.start * SEGMENT * lanes if segments is not None else 0
    return found[:n - first]
