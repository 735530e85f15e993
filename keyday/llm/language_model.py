"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

Counts are kept as powers of two: an n-gram seen 2**k times is entered k + 1
times, each time with another number. Asking for the numbers in turn until one
is missing gives the count back. The filter grows with the corpus, so that it
holds every n-gram. It goes to the workers in parts of bounded size; they look
texts up in one part after another and hold one at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyday.llm.buffers import mix, slices, text_bytes, word_hashes
from keyday.llm.tables import stored

#: Bytes of the filter that a worker holds at once, about.
PART = 1 << 25
#: Bits asked for an n-gram's first entry, and for each further one.
FIRST, FURTHER = 8, 3
#: Word counts that workers get as an exact table; the other words are looked up by a join.
HEAD = 1_000_000
#: How many words of evidence the next shorter context counts for: with one word before, with two.
SHORTER = (3000, 6)
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)
#: Bytes of text whose n-grams a task counts at once, and whose n-grams are summed in one group.
COUNTED, RANGE = 1 << 23, 1 << 24
#: N-grams looked up at once.
ASKED = 1 << 17
NO_WORDS = pa.table({"gram": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, each text closed by an end token; and where each text starts."""
    words, starts = word_hashes(*text_bytes(texts))
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def ngrams(words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each token alone, with the one before it, with the two before it, and so on."""
    yield (grams := words)
    for _ in SHORTER:
        before = np.empty_like(words)
        before[1:] = grams[:-1]
        before[starts[:-1]] = START
        yield (grams := mix(before * np.uint64(3) + mix(words)))


def _summed(grams: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and the sum of their counts (1 each by default)."""
    if n is None:
        grams = np.sort(grams)
    else:
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
    new = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    return grams[new], np.diff(new, append=len(grams)) if n is None else np.add.reduceat(n, new) if len(n) else n


def ngram_counts(texts: DataFrame, ranges: int) -> DataFrame:
    """How often each word occurs in the column ``text`` (gram, n), and the filter's segments (segment, bits).

    Tasks count what they read and send whole ranges of hashes, not single rows,
    to be summed. Each range of words, then each range of pairs and of longer
    n-grams, is a segment of the filter. Longer n-grams are told apart within
    their range by 32 bits; that mistakes far fewer of them than the filter does.
    """
    edges = np.array([k * 2**64 // ranges for k in range(ranges)], np.uint64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in slices(batch["text"], COUNTED)):
            words, starts = tokens(texts)
            for order, grams in enumerate(ngrams(words, starts)):
                grams, n = _summed(grams)
                cuts = np.append(np.searchsorted(grams, edges), len(grams))
                used = np.flatnonzero(np.diff(cuts))
                grams = grams.astype(np.uint32 if order else np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(order * ranges + used),
                     *(pa.array([x[cuts[k]:cuts[k + 1]].tobytes() for k in used], pa.binary())
                       for x in (grams, n.astype(np.uint32)))], ["segment", "grams", "n"])

    def summed(key: tuple, rows: pa.Table) -> pa.Table:
        segment = key[0].as_py()
        kinds = {"grams": np.uint64 if segment < ranges else np.uint32, "n": np.uint32}
        grams, n = _summed(*(np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in kinds.items()))
        bits = pa.table({"segment": [segment], "bits": [filled(grams, np.frexp(n)[1]).tobytes()]})
        if segment >= ranges:
            return pa.concat_tables([bits, NO_WORDS], promote_options="default")
        words = pa.table({"gram": grams.view(np.int64), "n": n.astype(np.int64)})
        return pa.concat_tables([bits, words], promote_options="default")

    return (texts.select("text").mapInArrow(counted, "segment long, grams binary, n binary")
            .groupBy("segment").applyInArrow(summed, "segment long, bits binary, gram long, n long"))


def _bits(grams: np.ndarray, entry: int, size: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """Bits of an entry in segments of ``size`` bits: an array for each probe."""
    first = mix(grams.astype(np.uint32) + np.uint64(entry * 0x9E3779B97F4A7C15 & 2**64 - 1))
    step = first >> np.uint64(40) | np.uint64(1)
    return ((first + np.uint64(k) * step) % size for k in range(FIRST if entry == 1 else FURTHER))


def filled(grams: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The bytes of a segment with all these n-grams: half full at most, and never so small that chance fills it."""
    size = 1024 + int((FIRST + FURTHER * (level.astype(np.int64) - 1)).sum() / np.log(2)) // 8 * 8
    used = np.zeros(size, np.uint8)
    for entry in range(1, int(level.max(initial=0)) + 1):
        for bits in _bits(grams[level >= entry], entry, np.uint64(size)):
            used[bits.astype(np.int64)] = 1
    return np.packbits(used, bitorder="little")


@dataclass
class Part:
    """Some of the filter's segments: where each one starts and its size, in bits (size 0: in another part)."""

    starts: np.ndarray
    sizes: np.ndarray
    filled: np.ndarray

    @classmethod
    def of(cls, segments: dict[int, bytes], ranges: int) -> "Part":
        sizes = np.zeros((1 + len(SHORTER)) * ranges, np.uint64)
        sizes[list(segments)] = [8 * len(segments[k]) for k in segments]
        starts = np.zeros_like(sizes)
        starts[list(segments)] = np.cumsum([0, *(8 * len(x) for x in segments.values())])[:-1]
        return cls(starts, sizes, np.frombuffer(b"".join(segments.values()), np.uint8))

    def levels(self, segment: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Each n-gram's level, 0 if it is not in this part, by asking for one entry after another."""
        level = np.zeros(len(grams), np.int64)
        live, entry = np.flatnonzero(self.sizes[segment]), 1
        while len(live):
            start, size = self.starts[segment[live]], self.sizes[segment[live]]
            hit = np.ones(len(live), bool)
            for bits in _bits(grams[live], entry, size):
                bits += start
                hit &= self.filled[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1
            live = live[hit]
            level[live] = entry
            entry += 1
        return level


def shared_parts(counts: DataFrame, ranges: int) -> list[Broadcast]:
    """The whole filter, sent to the workers part by part."""
    share = lambda segments: counts.sparkSession.sparkContext.broadcast(Part.of(segments, ranges))
    parts, held, size = [], {}, 0
    for row in counts.where("bits is not null").select("segment", "bits").toLocalIterator():
        if held and size + len(row["bits"]) > PART:
            parts.append(share(held))
            held, size = {}, 0
        held[row["segment"]] = bytes(row["bits"])
        size += len(row["bits"])
    return [*parts, share(held)] if held else parts


def _loaded(part: Broadcast) -> Part:
    """A part read from the worker's disk; unlike ``value`` this doesn't keep it in memory."""
    path = getattr(part, "_path", None)
    return part.load_from_path(path) if path else part.value


@dataclass
class Model:
    """What workers need: the filter, training tokens, distinct words, and exact counts of frequent words."""

    parts: list[Broadcast]
    ranges: int
    tokens: int
    words: int
    head: np.ndarray
    head_counts: np.ndarray

    def levels(self, grams: list[np.ndarray]) -> list[np.ndarray]:
        """Levels in the whole filter of words, of pairs, and of longer n-grams."""
        cuts = np.cumsum([len(own) for own in grams])
        asked = np.concatenate(grams)
        segment = (asked >> np.uint64(65 - self.ranges.bit_length())).astype(np.int32)
        for cut in cuts[:-1]:
            segment[cut:] += self.ranges
        level = np.zeros(len(asked), np.uint8)
        for part in map(_loaded, self.parts):
            for k in range(0, len(asked), ASKED):
                level[k:k + ASKED] += part.levels(segment[k:k + ASKED], asked[k:k + ASKED]).astype(np.uint8)
        return np.split(level, cuts[:-1])

    def log_probabilities(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the two before it.

        Each context's own counts are mixed with what the next shorter one says,
        which weighs the less the more often the context was seen.
        """
        distinct, places = [], []
        for grams in ngrams(words, starts):
            grams, place = np.unique(grams, return_inverse=True)
            distinct.append(grams)
            places.append(place.astype(np.int32))
        middle = np.array([0, 1, *(1.5 * 2.0 ** np.arange(1, 64))])  # of the counts that share a level
        counts = (middle[level][place] for level, place in zip(self.levels(distinct), places))
        before = next(counts)
        texts = before[-1:]  # as many start as end
        p = (before + 1) / (self.tokens + self.words + 1)
        for weight, own in zip(SHORTER, counts):
            context = np.append(0, before[:-1])[:len(own)]
            context[starts[:-1]] = texts
            p = (np.minimum(own, context) + weight * p) / (context + weight)
            before = own
        return np.log10(p)


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """A model of the column ``text``, and the exact counts of all words (gram, n)."""
    text_size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 << (max(64, text_size // RANGE) - 1).bit_length()  # the more text, the more and narrower
    counts = stored(ngram_counts(texts, ranges), "ngrams")
    words = counts.where("gram is not null").select("gram", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    room, least = HEAD, 1
    level = F.floor(F.log2("n"))
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            least = 2 ** (row["level"] + 1)
            break
    head = words.where(F.col("n") >= least).toArrow().sort_by("gram")
    return Model(shared_parts(counts, ranges), ranges, size["n"], size["words"], head["gram"].to_numpy(),
                 head["n"].to_numpy()), words


def _scored(model: Model, texts: pa.Array) -> pa.StructArray:
    """Sums over each text's tokens, and the hashes of those that the exact table lacks."""
    hashes, starts = tokens(texts)
    scores = model.log_probabilities(hashes, starts)
    signed = hashes.view(np.int64)
    place = np.searchsorted(model.head, signed)
    found = np.append(model.head, 0)[place] == signed
    found &= place < len(model.head)
    count = np.where(found, np.append(model.head_counts, 0)[place], 0)
    known, logs, scores = (np.add.reduceat(x, starts[:-1]) if len(x) else x for x in (
        found.astype(np.int64), np.log10(count + 1.0), scores))
    upto = np.concatenate([[0], np.cumsum(~found)])[starts].astype(np.int32)
    rare = pa.ListArray.from_arrays(pa.array(upto), pa.array(signed[~found]))
    return pa.StructArray.from_arrays([pa.array(np.diff(starts)), pa.array(known), pa.array(logs), pa.array(scores), rare],
                                      ["n_tokens", "n_known", "logs", "score", "rare"])


def score(docs: DataFrame, model: Model, words: DataFrame, text: str = "text") -> DataFrame:
    """Scores of every document beside its other columns.

    Adds n_tokens, n_known (tokens seen in training), base_score (log10
    probability by add-one smoothed word counts, exact) and score (log10
    probability by the model). A null text counts as empty: one end token.
    Frequent words are counted where the text is read; of the others only hashes
    travel, to be joined with ``words``.
    """
    parts = model.parts
    shared = docs.sparkSession.sparkContext.broadcast({k: v for k, v in vars(model).items() if k != "parts"})

    @F.arrow_udf("n_tokens long, n_known long, logs double, score double, rare array<long>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Model(parts, **shared.value)
        for batch in batches:
            yield pa.concat_arrays([_scored(own, texts) for texts in slices(batch, COUNTED)] or [_scored(own, batch)])

    others = [c for c in docs.columns if c != text]
    rows = stored(docs.select(F.struct(*others).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              scored(F.col(text)).alias("s")), "scores")
    rare = (rows.select("row", F.explode("s.rare").alias("gram")).join(words, "gram")
            .groupBy("row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    rare = rare.select("row", F.col("n").alias("more"), F.col("logs").alias("more_logs"))
    unit = float(np.log10(model.tokens + model.words + 1))
    return rows.join(rare, "row", "left").select(
        "doc.*", "s.n_tokens", (F.col("s.n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("s.logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("s.n_tokens") * unit).alias("base_score"), "s.score")
