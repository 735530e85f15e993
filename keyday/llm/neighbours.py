"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt to shards. In each shard every vector gets edges to a few
others: a greedy search proposes them, and pruning drops those that a nearer one
leads to anyway, unless they are much nearer to the vector itself. A query
follows the edges in each shard with a beam of the best vectors so far.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyday.llm.tables import stored

#: Edges of a vector, and how much nearer a kept edge's end may be to another one (squared distances).
EDGES, RELAX = 24, 1.2**2
#: Width of the beam when edges are proposed, and at least when queries search. It grows with the shard.
BUILD_BEAM, BEAM = 48, 128
#: Vectors of a shard at most, and at least if there are cores for more shards; numbers in its vectors at most.
LARGEST, SMALLEST, NUMBERS = 100_000, 4_000, 25_000_000
#: Queries that search a shard in one task.
QUERIES = 20_000
TOGETHER = 256


def distinct(ids: np.ndarray) -> np.ndarray:
    """The ids with -1 in place of those that their row holds already."""
    order = np.argsort(ids, 1, kind="stable")
    ranked = np.take_along_axis(ids, order, 1)
    ranked[:, 1:][ranked[:, 1:] == ranked[:, :-1]] = -1
    result = np.empty_like(ids)
    np.put_along_axis(result, order, ranked, 1)
    return result


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int, width: int):
    """The ``width`` best points met for each query, nearest first, and their squared distances.

    Missing ones are -1 and infinitely far. ``edges`` has a row per point, without repeats, -1 for none.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    ids = np.full((n, width), -1)
    far = np.full((n, width), np.inf, np.float32)
    done = np.zeros((n, width), bool)
    ids[:, 0] = start
    far[:, 0] = norms[start] - 2 * queries @ points[start]
    live = np.arange(n)
    while len(live):
        waiting = np.where(done[live] | (ids[live] < 0), np.inf, far[live])
        pick = waiting.argmin(1)
        more = np.isfinite(waiting[np.arange(len(live)), pick])
        live, pick = live[more], pick[more]
        if not len(live):
            break
        done[live, pick] = True
        near = edges[ids[live, pick]]
        gap = norms[near] - 2 * np.einsum("ij,ikj->ik", queries[live], points[near])
        known = (near < 0) | (near[:, :, None] == ids[live][:, None, :]).any(2)
        gap[known] = np.inf
        all_far = np.concatenate([far[live], gap], 1)
        best = np.argsort(all_far, 1, kind="stable")[:, :width]
        at = np.arange(len(live))[:, None]
        far[live] = all_far[at, best]
        ids[live] = np.where(np.isinf(far[live]), -1, np.concatenate([ids[live], near], 1)[at, best])
        done[live] = np.concatenate([done[live], np.zeros_like(known)], 1)[at, best]
    return ids, far + np.einsum("ij,ij->i", queries, queries)[:, None]


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to EDGES diverse edges for each point of ``own`` from its candidates ``near`` (-1: none)."""
    rows, near = np.arange(len(own)), distinct(near)
    there = (near >= 0) & (near != own[:, None])
    vectors = points[near]
    gap = np.where(there, ((vectors - points[own][:, None]) ** 2).sum(2), np.inf)
    order = np.argsort(gap, 1, kind="stable")
    near, gap, vectors = near[rows[:, None], order], gap[rows[:, None], order], vectors[rows[:, None], order]
    norms = (vectors**2).sum(2)
    between = norms[:, :, None] + norms[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    kept = np.full((len(own), EDGES), -1)
    alive = np.isfinite(gap)
    for k in range(EDGES):
        pick = alive.argmax(1)
        ok = alive[rows, pick]
        if not ok.any():
            break
        kept[ok, k] = near[ok, pick[ok]]
        alive &= (RELAX * between[rows, pick] > gap) | ~ok[:, None]
        alive[rows, pick] = False
    return kept


def build(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """The edges of a shard's points and the point where searches start."""
    n = len(points)
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    random = np.random.default_rng(seed)
    edges = distinct(random.integers(0, n, (n, EDGES)))
    for at in np.split(random.permutation(n), range(TOGETHER, n, TOGETHER)):
        near, _ = beam_search(points, edges, points[at], start, BUILD_BEAM)
        edges[at] = prune(points, at, np.concatenate([near, edges[at]], 1))
        # the new neighbours get edges back, pruned together with those they have
        back, source = edges[at].ravel(), np.repeat(at, EDGES)
        source, back = source[back >= 0], back[back >= 0]
        order = np.argsort(back, kind="stable")
        ends, first, size = np.unique(back[order], return_index=True, return_counts=True)
        place = np.arange(len(back)) - np.repeat(first, size)
        added = np.full((len(ends), int(size.max(initial=0))), -1)
        added[np.repeat(np.arange(len(ends)), size), place] = source[order]
        for part in range(0, len(ends), TOGETHER):
            own = ends[part:part + TOGETHER]
            edges[own] = prune(points, own, np.concatenate([edges[own], added[part:part + TOGETHER]], 1))
    return edges, start


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _graph(key: tuple, rows: pa.Table) -> pa.Table:
    """A shard's vectors with their edges, by place in the shard."""
    vectors = np.stack([x.values.to_numpy() for x in rows["vector"]]).astype(np.float32)
    # With one more component all vectors are as long; the largest inner product is then the nearest.
    squares = (vectors.astype(float) ** 2).sum(1)
    longer = np.sqrt(np.maximum(squares.max() - squares, 0))[:, None].astype(np.float32)
    edges, start = build(np.hstack([vectors, longer]))
    first = np.zeros(len(vectors), bool)
    first[start] = True
    return pa.table({
        "dims": rows["dims"], "shard": rows["shard"], "place": np.arange(len(vectors)), "start": first,
        "point": pa.array([x.tobytes() for x in np.hstack([vectors, longer])], pa.binary()),
        "edges": pa.array([x.astype(np.int32).tobytes() for x in edges], pa.binary()), "ids": rows["ids"],
        "vector": rows["vector"]})


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """Rows that take part: id, vector (doubles) and dims; not null, not zero, all components finite."""
    values = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & values.isNotNull() & F.forall(values, finite) & F.exists(values, lambda x: x != 0))
            .withColumn("dims", F.size("vector")))


def index(vectors: DataFrame, most: int) -> DataFrame:
    """Graphs over all distinct vectors, written to shared storage.

    Equal vectors are one point, with the ``most`` smallest of their ids.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    same = Window.partitionBy("dims", "vector").orderBy("id")
    points = (vectors.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= most)
              .groupBy("dims", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    points = stored(points, "points")
    n, numbers = points.agg(F.count("*"), F.coalesce(F.sum("dims"), F.lit(0))).first()
    shards = max(-(-n // LARGEST), -(-numbers // NUMBERS), min(cores, n // SMALLEST), 1)
    sharded = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    graph = sharded.groupBy("dims", "shard").applyInArrow(
        _graph, "dims int, shard int, place long, start boolean, point binary, edges binary, ids array<long>, vector array<double>")
    return stored(graph, "graph")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "id", vector: str = "vector") -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query, other than itself.

    Returns query_id, rank (from 1), id and score, the inner product in double
    precision; ties go to the smaller id. Rows whose vector is null, zero or
    holds null or non-finite components are left out on both sides, and only
    vectors of equal length are compared. A query with fewer candidates gets all
    that are found.
    """
    graph = index(usable(vectors, id, vector), k + 1)
    asked = usable(queries, id, vector).distinct()
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    shards = [r["shard"] for r in graph.select("shard").distinct().collect()] or [0]

    def search(key: tuple, points: pa.Table, own: pa.Table) -> pa.Table:
        ids, score, query = [], [], []
        if len(points) and len(own):
            points = points.sort_by("place")
            matrix = _matrix(points["point"])
            edges = np.frombuffer(b"".join(points["edges"].to_pylist()), np.int32).reshape(len(points), -1)
            exact = points["vector"].combine_chunks().values.to_numpy().reshape(len(points), -1)
            sought = own["vector"].combine_chunks().values.to_numpy().reshape(len(own), -1)
            members = points["ids"].to_pylist()
            start = int(np.flatnonzero(points["start"].to_numpy())[0])
            width = max(BEAM, 2 * k, int(2 * len(points) ** 0.5))
            for at in range(0, len(own), TOGETHER):
                part = sought[at:at + TOGETHER]
                flat = np.hstack([part, np.zeros((len(part), 1))]).astype(np.float32)
                found, _ = beam_search(matrix, edges, flat, start, width)
                for me, vector, near in zip(own["id"][at:at + TOGETHER].to_pylist(), part, found):
                    near = near[near >= 0]
                    products = (exact[near] * vector).sum(1)
                    hits = []
                    for j in np.argsort(-products, kind="stable")[:2 * k]:
                        hits += [(-products[j], m) for m in members[near[j]] if m != me]
                    for product, other in sorted(hits)[:k]:
                        query.append(me), ids.append(other), score.append(-product)
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(ids, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    each_block = graph.withColumn("block", F.explode(F.array(*map(F.lit, range(blocks)))))
    each_shard = asked.withColumn("shard", F.explode(F.array(*map(F.lit, shards))))
    found = (each_block.groupBy("dims", "shard", "block").cogroup(each_shard.groupBy("dims", "shard", "block"))
             .applyInArrow(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
