"""Document fingerprints by order MinHash.

A text's k-mers are numbered by occurrence, so repeats count as different items.
Items are dealt to slots by hash; each slot selects its least items, puts them
back into text order and hashes them as a tuple. Two texts share a slot only if
they hold the same items in the same order, so likeness falls with edits that
move text about as well as with those that replace it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyday.llm.buffers import mix

#: Bytes of a k-mer; slots of a fingerprint; items of a slot's tuple.
K, SLOTS, ITEMS = 8, 64, 2
SLOT_BITS = SLOTS.bit_length() - 1
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Low half of an item: its place in the text, which fits for any string. The high half is its hash,
#: so that the same item has the same hash in texts of any length.
BITS, LOW = np.uint64(32), np.uint64(2**32 - 1)


def signature(data: bytes) -> np.ndarray:
    """The slots (32-bit) of one text's UTF-8 bytes; 0 marks an empty slot.

    Texts shorter than a k-mer are one k-mer, padded with zeros; an empty text
    has only empty slots.
    """
    if not data:
        return np.zeros(SLOTS, "<u4")
    data = data.ljust(K, b"\0")
    n = len(data) - K + 1
    kmers = mix(np.ndarray(n, "<u8", data, strides=(1,)) * STEP)
    place = np.arange(n, dtype=np.uint64)
    # equal k-mers side by side, in text order: their occurrence numbers follow
    order = np.sort(kmers & ~LOW | place)
    kind = order >> BITS
    at = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = kind[1:] != kind[:-1]
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    item = mix(mix(kind) + occurrence.astype(np.uint64) * STEP) & ~LOW | order & LOW
    edges = np.arange(SLOTS + 1, dtype=object) << 64 - SLOT_BITS
    if n > 64 * SLOTS:  # most items can't be among a slot's least
        few = item[item << np.uint64(SLOT_BITS) < np.uint64(2**64 * 16 * SLOTS // n)]
        few.sort()
        start = np.searchsorted(few, edges[:-1].astype(np.uint64))
        if np.diff(start, append=len(few)).min() >= ITEMS:
            item = few
    if item.size == n:
        item.sort()
        start = np.searchsorted(item, edges[:-1].astype(np.uint64))
    size = np.diff(start, append=len(item))
    pick = start[:, None] + np.arange(ITEMS)
    there = np.arange(ITEMS) < size[:, None]
    where = np.sort(np.where(there, (item & LOW)[np.minimum(pick, len(item) - 1)], np.uint64(n)), axis=1)
    values = np.append(kmers, np.uint64(0))[where.astype(np.int64)]
    slot = np.zeros(SLOTS, np.uint64)
    for column in values.T:
        slot = mix(slot * STEP + column)
    return np.where(size > 0, slot >> np.uint64(32) | np.uint64(1), np.uint64(0)).astype("<u4")


def fingerprint(text: Column) -> Column:
    """Binary fingerprints of a text column; a null text counts as empty."""

    @F.arrow_udf("binary")
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array((signature((t.as_py() or "").encode()).tobytes() for t in texts), pa.binary())

    return signatures(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal slots of two fingerprints, without slots that both leave empty; 1 for two empty texts."""

    @F.arrow_udf("double")
    def shares(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u4").reshape(-1, SLOTS) for x in (a, b))
        used = ((a | b) > 0).sum(1)
        return pa.array(np.where(used == 0, 1.0, ((a == b) & (a > 0)).sum(1) / np.maximum(used, 1)))

    return shares(left, right)
