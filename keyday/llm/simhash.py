"""Near duplicates by SimHash, compared in bit-sliced form.

A fingerprint holds the majority bits of the hashes of a text's word shingles.
Texts are linked if their fingerprints differ in few bits. Candidates share some
blocks of equal bits; each is then compared over all 64 bits, 64 candidates at a
time: bit plane b of a block is one machine word with bit b of 64 fingerprints,
and the distances to all 64 are counted at once by bitwise adders.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.llm.components import connected_components
from keyday.llm.tables import stored
from keyday.operators.sizing import broadcast_if_small

BITS = 64
SEED = 42
ALL = np.uint64(2**64 - 1)
#: Queries and blocks compared at once; bounds a task's memory.
COMPARED_AT_ONCE = 1 << 17
#: Fingerprints gathered before they are compared; a run with one key is never cut.
GATHERED = 200_000
#: Fingerprints with one key that are compared in one task; more are split by further bits.
ONE_KEY = 20_000


def simhash(text: str | None, words: int = 4) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[words - 1:] or ends[-1:])],
                      "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text, words: int = 4):
    """Column of SimHash fingerprints (long) of a text column."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), words) for t in texts), pa.int64())

    return of(text)


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j < ends[i] whose fingerprints differ in at most ``radius`` bits.

    ``prints`` is unsigned and ordered so that the candidates of position i
    follow it up to ends[i].
    """
    n = len(prints)
    padded = np.zeros(-(-n // BITS) * BITS, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    asks = np.flatnonzero(ends > np.arange(n) + 1)
    blocks = (ends[asks] - 1) // BITS - asks // BITS + 1
    upto = np.cumsum(blocks)
    found = []
    at = 0
    while at < len(asks):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + COMPARED_AT_ONCE, "right")))
        many = blocks[at:stop]
        query = np.repeat(asks[at:stop], many)
        block = query // BITS + np.arange(len(query)) - np.repeat(np.cumsum(many) - many, many)
        found.append(_compared(prints, planes, query, block, ends, radius))
        at = stop
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _compared(prints, planes, query, block, ends, radius):
    """Hits of each query in its block of 64 candidates."""
    one = np.uint64(1)
    first = np.where(block == query // BITS, (np.uint64(2) << (query % BITS).astype(np.uint64)) - one, np.uint64(0))
    left = ends[query] - block * BITS
    past = np.where(left < BITS, ~((one << np.clip(left, 0, 63).astype(np.uint64)) - one), np.uint64(0))
    over = first | past  # candidates that are out: no candidates of this query, or too far
    width = (radius + 1).bit_length()
    start = 2**width - radius - 1  # a counter runs over at radius + 1 differences
    count = [np.full(len(query), ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    own = prints[query]
    for bit in range(BITS):
        carry = planes[bit][block] ^ (np.uint64(0) - (own >> np.uint64(bit) & one))
        for k in range(width):
            count[k], carry = count[k] ^ carry, count[k] & carry
        over |= carry
        if bit % 8 == 7:  # leave blocks in which every candidate is out
            live = np.flatnonzero(over != ALL)
            if len(live) < 0.8 * len(over):
                query, block, over, own = query[live], block[live], over[live], own[live]
                count = [c[live] for c in count]
    hit = np.flatnonzero(over != ALL)
    which, slot = np.nonzero(np.unpackbits((~over[hit]).view(np.uint8), bitorder="little").reshape(-1, BITS))
    return query[hit][which], block[hit][which] * BITS + slot


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n positions the least position that links a-b lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _shared(bits: list[int], blocks: int, radius: int) -> list[int]:
    """Masks of ``bits`` in ``blocks`` blocks; fingerprints within ``radius`` agree on at least one.

    At most ``radius`` blocks can differ, so all of the others are equal.
    """
    edges = [round(len(bits) * k / blocks) for k in range(blocks + 1)]
    parts = [sum(1 << b for b in bits[lo:hi]) for lo, hi in zip(edges, edges[1:])]
    return [sum(keep) for keep in combinations(parts, blocks - radius)]


def _masks(prints: int, radius: int) -> list[int]:
    """The masks to begin with. More blocks give longer keys and more masks: the
    fewest are taken that leave about 16 chance candidates for a key."""
    for blocks in range(radius + 1, BITS):
        if prints <= 16 * 2 ** (BITS * (blocks - radius) / blocks) and (blocks > radius + 1 or prints < 20_000):
            break
    return _shared(list(range(BITS)), blocks, radius)


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _split(keyed: DataFrame, radius: int, most: int) -> DataFrame:
    """Give fingerprints whose key more than ``most`` share longer keys, until no key has more.

    Those within ``radius`` of each other also agree on some blocks of the bits that
    their key leaves open, so no link is lost. A key that leaves at most radius + 1
    bits open stays, as few distinct fingerprints can have it.
    """
    spark, done = keyed.sparkSession, []
    while True:
        large = stored(keyed.where(F.bit_count("mask") < BITS - radius - 1).groupBy("mask", "key")
                       .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).drop("n"), "large-keys")
        held = [r["mask"] for r in large.select("mask").distinct().collect()]  # some of the masks in use
        if not held:
            return reduce(DataFrame.unionByName, done, keyed)
        large = broadcast_if_small(large)
        done.append(keyed.join(large, ["mask", "key"], "left_anti").select("print", "mask", "key"))
        longer = [(m, _signed(m % 2**64 | more)) for m in held
                  for more in _shared([b for b in range(BITS) if not m >> b & 1], radius + 2, radius)]
        longer = F.broadcast(spark.createDataFrame(longer, "mask long, longer long"))
        again = keyed.join(large, ["mask", "key"], "left_semi").join(longer, "mask")
        keyed = stored(again.select("print", F.col("longer").alias("mask")).distinct()
                       .withColumn("key", F.col("print").bitwiseAND(F.col("mask"))), "longer-keys")


def links(prints: DataFrame, radius: int = 4, one_key: int = ONE_KEY) -> DataFrame:
    """Links a-b that connect all fingerprints within ``radius`` bits.

    ``prints``: one long column of distinct fingerprints. Of each key's
    candidates only a spanning star per linked group is returned, never all its
    pairs; the links of all keys together connect exactly what is within reach.
    Keys that more than ``one_key`` fingerprints share are made longer first.
    """
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in _masks(prints.count(), radius)))
    keyed = (prints.select(F.col(prints.columns[0]).alias("print"), F.explode(masks).alias("mask")).where("print is not null")
             .withColumn("key", F.col("print").bitwiseAND(F.col("mask"))))
    keyed = _split(keyed, radius, one_key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []

        def stars(rows):
            value = rows["print"].to_numpy().astype(np.int64).view(np.uint64)
            keys = np.stack([rows["mask"].to_numpy().astype(np.int64), rows["key"].to_numpy()])
            new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            size = np.diff(np.concatenate([[0], new, [len(value)]]))
            i, j = close_pairs(value, np.repeat(np.cumsum(size), size), radius)
            root = least_linked(len(value), i, j)
            linked = np.flatnonzero(root != np.arange(len(value)))
            pairs = np.unique(np.stack([value[linked], value[root[linked]]], 1).view(np.int64), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            kept.append(batch)
            if sum(map(len, kept)) >= GATHERED:
                rows = pa.Table.from_batches(kept).combine_chunks()
                mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
                earlier = np.flatnonzero((mask != mask[-1]) | (key != key[-1]))
                if len(earlier):  # the last key may go on in the next batch
                    yield stars(rows.slice(0, earlier[-1] + 1))
                    kept = rows.slice(earlier[-1] + 1).to_batches()
        if kept:
            yield stars(pa.Table.from_batches(kept).combine_chunks())

    return (keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, radius: int = 4, words: int = 4, *, text: str = "text",
                    id: str = "doc_id") -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or in steps.

    Returns one row per document: row (unique), id, fingerprint (long), group
    and component_id, the least id of the group. Equal fingerprints are compared
    once, however many documents share them. Null texts count as empty; texts
    without words share fingerprint 0. Repeated rows stay separate rows of one
    group. A group in which every id is null has a null component_id.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"),
                              fingerprint(F.col(text), words).alias("fingerprint")), "fingerprints")
    return grouped(rows, radius).withColumnRenamed("id", id)


def grouped(rows: DataFrame, radius: int) -> DataFrame:
    """Adds group and component_id, the least id in it, to rows with an id and a fingerprint."""
    least = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct")
    parts = connected_components(links(least.select("fingerprint"), radius))
    known = least.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    known = known.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    first = known.groupBy("group").agg(F.min("least").alias("component_id"))
    return rows.join(known.join(first, "group").drop("least"), "fingerprint", "left")
