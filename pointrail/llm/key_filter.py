"""A Bloom filter over a table's 64-bit keys, used to drop non-matching keys before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from pointrail.llm.batches import columns

_KEYS_PER_SLOT = 4

# A key's low bits select a 64-bit slot. The six key bits at each shift select one bit in that slot.
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter: no false negatives, and more false positives as ``slots`` fill up."""

    slots: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely not in the table."""
        slot = self.slots[keys & (len(self.slots) - 1)]
        matches = 1
        for shift in _BIT_SHIFTS:
            matches = matches & (slot >> ((keys >> shift) & 63))
        return matches.astype(bool)


def build_key_filter(df: DataFrame, max_slots: int) -> KeyFilter:
    """Build a Bloom filter on the ``key`` column, collecting at most ``max_slots`` rows."""
    target_slots = min(max_slots, 1 + 2 * df.count() // _KEYS_PER_SLOT)
    slots = np.zeros(1 << (target_slots.bit_length() - 1), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    slots_df = df.groupBy(expr(f"int(key & {len(slots) - 1})").alias("slot")).agg(
        bit_or(expr(bits)).alias("bits")
    )
    slot_indices, bitmasks = columns(slots_df.toArrow(), "slot", "bits")
    slots[slot_indices] = bitmasks
    return KeyFilter(slots)
