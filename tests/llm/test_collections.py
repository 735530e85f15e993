"""Operators on whole collections: neighbours, mixes, labels, and the pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyday.llm import mixing, neighbours, toxicity
from keyday.llm.components import connected_components


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5), (None, 3), (3, 4), (4, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(200, 260)]} | {3: 3, 4: 3}
    assert found == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nearest_vectors_against_all_pairs(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, 16)).astype(np.float32) * random.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[1000:1040] = vectors[0]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    odd = [(9000, None, ""), (9001, [0.0] * 16, ""), (9002, [float("nan")] * 16, ""), (9003, [None] * 16, ""),
           (9004, [1.0, 2.0], ""), (None, [1.0] * 16, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, shard string")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 20, "vec_id", "embedding").toPandas()
    products = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        score = products[query].copy()
        score[query] = -np.inf
        assert np.allclose(own["score"], score[own["id"]]) and query not in set(own["id"])
        assert list(own["rank"]) == list(range(1, 21))
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20]) & set(own["id"]))
    assert len(found) == 150 * 20 and hits >= 0.9 * len(found)


def test_flow_repeats_as_little_as_it_can():
    assert mixing.route({("a",): 10, ("b",): 10, ("a", "b"): 10}, {"a": 15, "b": 15}) == {("a",): 10, ("b",): 10, ("a", "b"): 10}
    assert mixing.route({("a", "b"): 10, ("b", "c"): 10, ("c",): 5}, {"a": 10, "b": 10, "c": 5}) == {
        ("a", "b"): 10, ("b", "c"): 10, ("c",): 5}
    assert mixing.route({("a",): 10}, {"a": 50}) == {("a",): 30}


def test_flow_costs_no_more_than_a_linear_program():
    """Least repetition while as many words as possible are given, for random overlapping sources."""
    random = np.random.default_rng(8)
    for _ in range(60):
        names = "abcde"[:random.integers(2, 6)]
        sizes = {tuple(s for s in names if random.random() < 0.5) or (names[0],): int(random.integers(0, 30)) for _ in range(7)}
        quotas = {s: int(random.integers(0, 60)) for s in names}
        given = mixing.route(sizes, quotas)
        cost = sum(max(n - sizes[p], 0) + max(n - 2 * sizes[p], 0) for p, n in given.items())
        assert (sum(given.values()), cost) == cheapest_flow(sizes, quotas)


def cheapest_flow(sizes, quotas):
    """Most words and least cost by Bellman-Ford, one cheapest path after another."""
    arcs = []  # from, to, room, cost; each is followed by its reverse
    for p, size in sizes.items():
        arcs += [a for cost in range(3) for a in (["in", p, size, cost], [p, "in", 0, -cost])]
        arcs += [a for s in p for a in ([p, s, 10**6, 0], [s, p, 0, 0])]
    arcs += [a for s, n in quotas.items() for a in ([s, "out", n, 0], ["out", s, 0, 0])]
    words = cost = 0
    while True:
        far, by = {"in": 0}, {}
        changed = True
        while changed:
            changed = False
            for k, (a, b, room, price) in enumerate(arcs):
                if room and a in far and far[a] + price < far.get(b, 10**9):
                    far[b], by[b], changed = far[a] + price, k, True
        if "out" not in far:
            return words, cost
        path, at = [], "out"
        while at != "in":
            path.append(by[at])
            at = arcs[by[at]][0]
        amount = min(arcs[k][2] for k in path)
        for k in path:
            arcs[k][2] -= amount
            arcs[k ^ 1][2] += amount
        words, cost = words + amount, cost + amount * far["out"]


def test_rare_patterns_serve_all_their_sources(spark, monkeypatch):
    """Columns of the operator's own names pass through as well."""
    monkeypatch.setattr(mixing, "PATTERNS", 3)
    rows = [(k, ["a"] if k < 300 else ["a", "b", f"s{k % 40}"], 10, "p", k) for k in range(900)]
    docs = spark.createDataFrame(rows, "key long, sources array<string>, size long, pattern string, range long")
    quotas = {"a": 3000, "b": 1500, **{f"s{k}": 30 for k in range(40)}}
    mixed = mixing.mix(docs, quotas).toPandas()
    assert list(mixed.columns) == [*docs.columns, "uses"] and (mixed["range"] == mixed["key"]).all()
    assert abs((mixed["uses"] * mixed["size"]).sum() - sum(quotas.values())) < 200


def test_mix_reaches_quotas(spark):
    rows = [(k, ["a", "b", None][k % 3:k % 3 + 1 + (k % 5 == 0)], 1 + k % 40) for k in range(900)] + [(None, None, 5), (900, ["a"], 0)]
    docs = spark.createDataFrame(rows, "key long, sources array<string>, size long")
    sizes = {s: sum(r[2] for r in rows if r[1] and s in r[1]) for s in ("a", "b", None)}
    target = mixing.targets(sizes, {"a": 5, "b": 1, None: 1})
    quotas = {s: round(0.8 * x) for s, x in target.items()}
    mixed = mixing.mix(docs, quotas, seed=3).toPandas()
    assert len(mixed) == len(rows) and mixed["uses"].max() <= 3
    assert abs((mixed["uses"].fillna(0) * mixed["size"]).sum() - sum(quotas.values())) < 200
    assert mixed.equals(mixing.mix(docs, quotas, seed=3).toPandas())


def test_near_copies_are_listed_once():
    """Many vectors that differ by rounding errors only."""
    random = np.random.default_rng(4)
    points = np.repeat(random.normal(size=(60, 16)), 40, 0) + random.normal(size=(2400, 16)) * 1e-4
    points = points.astype(np.float32)
    edges, start = neighbours.build(points)
    found, _ = neighbours.beam_search(points, edges, points[::20], start, 64)
    for row in [*edges, *found]:
        row = row[row >= 0]
        assert len(set(row.tolist())) == len(row)


def test_toxicity_chain_on_held_out_documents(spark):
    random = np.random.default_rng(0)
    word = lambda: "".join(random.choice(list("aeionrst"), 7))
    rows = []
    for k in range(800):  # "vilefoo" and "spamfoo" stand for insults and advertising, made up for this test
        text = [word() for _ in range(40)]
        toxic, poor = k % 4 == 0, k % 3 == 0
        text[:2] = ["Vilefoo" + word(), "vilefoo"] if toxic else text[:2]
        text[5:7] = ["spamfoo", "spamfoo" + word()] if poor else text[5:7]
        rows.append((k, " ".join(text), int(poor), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, 1, 1), (901, "x", None, 1)], "doc_id long, text string, poor int, toxic int")
    chain = toxicity.train(docs, docs.where("doc_id % 5 != 0"), ["poor", "toxic"])
    told = docs.where("doc_id % 5 = 0").select("text", "toxic", toxicity.predict(F.col("text"), chain).alias("p")).toPandas()
    right = [(p["toxic"] >= 0.5) == toxic for p, toxic, text in zip(told["p"], told["toxic"], told["text"]) if text]
    assert np.mean(right) > 0.95
    assert toxicity.train(docs, docs.where("doc_id < 0"), ["poor", "toxic"]) is None


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_on_odd_rows(spark, tmp_path, empty):
    words = [" ".join(f"w{(k * 37 + j * j) % 997}" for j in range(60)) for k in range(30)]
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}", len(t), "clash") for k, t in enumerate(words)]
    rows += [(3, words[3], "en", "s0", 1, None), (None, None, None, None, None, None), (77, "", "en", None, 0, ""),
             (78, "secret = abcdefabcdefabcdef and more words", "en", "s1", 40, "")]  # an invented secret
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string"
    spark.createDataFrame([] if empty else rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "size"], name
    assert sorted(r.doc_id for r in docs.collect()) == ([] if empty else list(range(30)))
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert (done.count() > 0) != empty
