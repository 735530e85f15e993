"""Mixing overlapping sources to target weights by min-cost flow.

Documents with the same sources form one node of a small network; words flow
from there to the sources' quotas. A document's second use costs more than its
first and its third more than that, so the flow repeats as little as it can.
Seeded hashes then pick documents until each node has given its words.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyday.llm.tables import stored
from keyday.operators.sizing import bounded_collect, broadcast_if_small

#: Times that a document may be used.
MOST = 3
#: Membership patterns that are routed on their own; each document of a rarer one counts for a random one of its sources.
PATTERNS = 50_000
#: Seeded hash ranges in which documents of like size are taken.
RANGES = 1024


def targets(sizes: Mapping[Hashable, int], weights: Mapping[Hashable, float], most: int = MOST) -> dict[Hashable, float]:
    """Each source's share of all words by weight, at most ``most`` times its size; the others share the excess."""
    left, open_ = float(sum(sizes.values())), dict(weights)
    result = {}
    while open_:
        scale = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * scale > most * sizes[s]]
        for s in full or list(open_):
            result[s] = float(most * sizes[s]) if full else open_[s] * scale
            left -= result[s]
            del open_[s]
    return result


def route(sizes: Mapping[tuple, int], quotas: Mapping[Hashable, int], most: int = MOST) -> dict[tuple, int]:
    """Words that each membership pattern gives, as a flow of least repetition.

    The n-th use of a pattern's words costs n - 1. As only these arcs cost
    anything, the cheapest paths come first if all first uses are routed to the
    end before any second use, and so on; a path may move words that other
    patterns have given to sources that those can serve as well.
    """
    network, given = _Network(quotas), defaultdict(int)
    for use in range(1, most + 1):
        for pattern, size in sizes.items():
            while (room := use * size - given[pattern]) > 0 and (path := network.path(pattern)):
                given[pattern] += network.send(path, room)
    return dict(given)


class _Network:
    """Words that patterns give to sources, and what each source still needs."""

    def __init__(self, quotas: Mapping[Hashable, int]):
        self.need = dict(quotas)
        self.flow = defaultdict(int)  # by pattern and source
        self.movable = {s: defaultdict(dict) for s in quotas}  # patterns that give to a source and could serve another
        self.closed = set()  # full sources from which no words can be moved to one in need, now or later

    def path(self, pattern: tuple) -> list[tuple] | None:
        """Shortest way to a source in need: pairs of a pattern and the source it gives to."""
        came = {s: ((pattern, s), None) for s in pattern if s not in self.closed}  # last step, and the steps before it
        todo = deque(came)
        while todo:
            source = todo.popleft()
            if self.need[source] > 0:
                path, steps = [], came[source]
                while steps:
                    step, steps = steps
                    path.append(step)
                return path[::-1]
            for other, givers in self.movable[source].items():
                if givers and other not in came and other not in self.closed:
                    came[other] = ((next(iter(givers)), other), came[source])
                    todo.append(other)
        self.closed.update(came)
        return None

    def send(self, path: list[tuple], room: int) -> int:
        """Send what the path can carry, ``room`` words at most."""
        moved = [(after[0], source) for (_, source), after in zip(path, path[1:])]
        amount = min(room, self.need[path[-1][1]], *(self.flow[arc] for arc in moved))
        for arc in path:
            self._change(arc, amount)
        for arc in moved:
            self._change(arc, -amount)
        self.need[path[-1][1]] -= amount
        return amount

    def _change(self, arc: tuple, amount: int) -> None:
        pattern, source = arc
        self.flow[arc] += amount
        for other in pattern:
            if other != source and self.flow[arc]:
                self.movable[source][other][pattern] = True
            elif other != source:
                self.movable[source][other].pop(pattern, None)


def mix(docs: DataFrame, quotas: Mapping[Hashable, int], seed: int = 0) -> DataFrame:
    """Adds ``uses``, how often the mix takes each document (0 to 3).

    ``docs`` has sources (array of string; null is a source too), size (words)
    and key, by which the seed picks (equal keys are picked together). Documents
    without sources are not used. ``quotas`` gives each source's words and must name
    every source. A pattern's documents are used in whole rounds; of the last,
    partial round every size class gives its share, picked by seeded hashes, and
    what a class can't match exactly passes on to the next smaller one. So the
    words taken miss the flow by about one small document. The same rows, quotas
    and seed give the same mix. Sizes that are null count as 0. Columns of any other
    name pass through; an empty table gives an empty mix.
    """
    sources = F.coalesce("sources", F.array().cast("array<string>"))
    docs = docs.select(F.struct("*").alias("doc"), F.array_sort(F.array_distinct(sources)).alias("sources"),
                       F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
                       F.xxhash64(F.lit(seed), "key").alias("hash")).withColumn("pattern", F.to_json("sources"))
    sizes = docs.groupBy("pattern").agg(F.sum("size").alias("words"), F.first("sources").alias("sources"))
    found = bounded_collect(sizes, PATTERNS)
    if found is None:
        largest = sizes.orderBy(F.desc("words"), "pattern").limit(PATTERNS)
        one = F.slice("sources", F.pmod(F.shiftright("hash", 10), F.size("sources")).cast("int") + 1, 1)
        docs = (docs.join(broadcast_if_small(largest.select("pattern", F.lit(True).alias("own"))), "pattern", "left")
                .withColumn("sources", F.when(F.col("own") | (F.size("sources") == 0), F.col("sources")).otherwise(one))
                .withColumn("pattern", F.to_json("sources")))
        found = docs.groupBy("pattern").agg(F.sum("size").alias("words"), F.first("sources").alias("sources")).collect()
    found = sorted(found, key=lambda r: r["pattern"])
    flow = route({tuple(r["sources"]): r["words"] for r in found}, quotas)
    given = {r["pattern"]: flow.get(tuple(r["sources"]), 0) for r in found}

    docs = (docs.withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
            .withColumn("range", F.pmod("hash", F.lit(RANGES)).cast("int")))

    def rounds(ranges: pd.DataFrame) -> pd.DataFrame:
        """Whole rounds, and how many hash ranges of each size class one more round takes."""
        pattern, words = ranges["pattern"].iloc[0], int(ranges["words"].sum())
        whole, rest = divmod(given[pattern], words) if words else (0, 0)
        rows, owed = [], 0.0
        for size, own in sorted(ranges.groupby("class"), key=lambda x: -x[0]):
            upto = np.concatenate([[0], np.cumsum(np.bincount(own["range"], own["words"], RANGES))])
            owed += upto[-1] * rest / max(words, 1)
            cut = int(np.abs(upto - owed).argmin())
            owed -= upto[cut]
            rows.append((pattern, size, whole, cut))
        return pd.DataFrame(rows, columns=["pattern", "class", "whole", "cut"])

    cuts = (docs.groupBy("pattern", "class", "range").agg(F.sum("size").alias("words"))
            .groupBy("pattern").applyInPandas(rounds, "pattern string, class int, whole long, cut int"))
    uses = F.col("whole") + (F.col("range") < F.col("cut")).cast("int")
    return docs.join(broadcast_if_small(stored(cuts, "cuts")), ["pattern", "class"], "left").select("doc.*", uses.alias("uses"))
