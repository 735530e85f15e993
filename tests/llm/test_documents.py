"""Operators on whole texts, against direct computations on small rows, odd ones included."""

import math
import os
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from keyday.llm import byte_bpe, language_id, language_model, order_minhash, secret_scan, simhash, token_counts
from keyday.session import new_work_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = "Über dem Fluß, 12 miles  away;\n\n\tit's   <|endoftext|> fine 你好 🙂 " * 2500
TEXTS = [None, "", " ", "a", "a a a", "Same text here", "Same text here", "x" * 70_000, " " * 3000 + "end", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a repeated id, a null id and a column named like the operators' own."""
    rows = [(None if k == 3 else k // 2, text, "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


def test_bpe_round_trip_and_parts(docs):
    rows = (docs.select("text", byte_bpe.encode(F.col("text"), RANKS).alias("ids"))
            .withColumn("bytes", byte_bpe.decode(F.col("ids"), RANKS)).collect())
    whole = byte_bpe._encoding(open(RANKS, "rb").read())
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert bytes(row.bytes) == (row.text or "").encode()
        assert row.ids == whole.encode_ordinary(row.text or "")


def test_token_counts_equal_encoding_at_once(docs):
    tokenizer = token_counts._tokenizer(open(TOKENIZER).read())
    for row in docs.select("text", token_counts.token_count(F.col("text"), TOKENIZER).alias("n")).collect():
        assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("chunk, overlap", [(1000, 100), (77, 8), (500, 1)])
def test_spliced_chunks_with_few_common_boundaries(chunk, overlap):
    tokenizer = token_counts._tokenizer(open(TOKENIZER).read())
    text = LONG[:9000] + "y" * 3000 + " " * 2000 + "'re " * 300
    want = len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(tokenizer, text, chunk, overlap) == want


def test_secret_ledger_scans_only_what_is_new(spark):
    # invented credentials, made up for this test
    texts = [None, "", "token = abcdefghijkl", "TOKEN: 'short' secret=password:0123456789abcdef0",
             "é AKIA" + "Z9" * 8 + " " + "ab12" * 5, "token = abcdefghijkl"]
    docs = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    ledger = new_work_dir(spark, "ledger")
    secret_scan.scan(docs, ledger, secret_scan.RULES[:1])
    assert secret_scan.read(spark, ledger).count() == 4
    secret_scan.scan(docs, ledger)
    secret_scan.scan(docs, ledger)
    assert secret_scan.read(spark, ledger).count() == 4 * 3
    found = {r.path: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in secret_scan.with_findings(docs, ledger).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 0, 20)], 3: [("hex", 31, 48)],
                     4: [("access", 2, 22), ("hex", 23, 43)], 5: [("assign", 0, 20)]}


def test_language_model_of_contexts(spark):
    rows = [(lang, f"{word} {k % 7} {word}") for k in range(60) for lang, word in (("en", "the house"), ("fr", "la maison"))]
    model = language_id.train(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    for tree in model.trees:  # every context, also an unseen one, spreads a probability of one over 256 bytes
        for context in (b"the", b"\0\0\0", b"\0\0l", b" mX", b"XYZ", b"ais"):
            code = np.uint32(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint32)
            assert np.exp(tree.log_probabilities(code)).sum() == pytest.approx(1, abs=1e-4)
    texts = ["house the", "maison", None, "", "12 34", "the house " * 200_000]
    told = [r.told.lang for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
            .select(language_id.predict(F.col("text"), model).alias("told")).collect()]
    assert told == ["en", "fr", "und", "und", "und", "en"]


def test_partial_matching_equals_a_plain_version():
    """Probabilities of single bytes, by counting in the text itself."""
    text = b"banana bandana cabana"
    (_, codes), = language_id.grams(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    tree = language_id.Tree.of(*np.unique(codes.astype(np.int64), return_counts=True))
    padded = b"\0\0\0" + text

    @cache
    def plain(byte, context):
        after = [padded[k] for k in range(3, len(padded)) if padded[k - len(context):k] == context]
        seen = Counter(after)
        shorter = lambda b: plain(b, context[1:]) if context else 1 / 256
        if not after:
            return shorter(byte)
        if byte in seen:
            return seen[byte] / (len(after) + len(seen))
        return len(seen) / (len(after) + len(seen)) * shorter(byte) / sum(shorter(b) for b in range(256) if b not in seen)

    for context in (b"ban", b"\0\0\0", b"nab", b"zzz", b"zan"):
        codes = np.uint32(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint32)
        assert np.exp(tree.log_probabilities(codes)) == pytest.approx([plain(b, context) for b in range(256)], rel=1e-4)


def test_equally_likely_languages(spark):
    model = language_id.train(spark.createDataFrame([(lang, "same text") for lang in ("fr", "en")] * 3, "lang string, text string"))
    told = spark.createDataFrame([("text",)], "text string").select(language_id.predict(F.col("text"), model).alias("t")).first()
    assert told.t.lang == "en" and told.t.score == pytest.approx(0.5)


def test_no_labelled_documents_leave_the_language_open(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert language_id.train(empty) is None
    rows = spark.createDataFrame([("word",)], "text string").select(language_id.predict(F.col("text"), None).alias("t")).collect()
    assert rows[0].t.lang == "und"


def test_language_model_scores(spark):
    texts = [None, "", "The cat  saw THE dog", "the cat", "Über\x0bthe", "new words only", "the cat saw the dog " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, words = language_model.train(docs.where("doc_id != 5"))
    model.head, model.head_counts = model.head[:2], model.head_counts[:2]  # the others go through the join
    tokens = [[w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) if w] + [None]
              for t in texts]
    counts = Counter(w for k, own in enumerate(tokens) if k != 5 for w in own)
    total = sum(counts.values())
    rows = language_model.score(docs, model, words).collect()
    assert len(rows) == len(texts) and model.tokens == total and model.words == len(counts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score < 0
    assert next(r.score for r in rows if r.doc_id == 3) > next(r.score for r in rows if r.doc_id == 5)


def test_pairs_seen_once_count(spark):
    model, words = language_model.train(spark.createDataFrame([("the amber finch",), ("a quiet harbour",)], "text string"))
    docs = spark.createDataFrame([(0, "the amber finch"), (1, "finch amber the")], "doc_id long, text string")
    seen, turned = sorted(language_model.score(docs, model, words).collect(), key=lambda r: r.doc_id)
    assert seen.base_score == pytest.approx(turned.base_score)
    assert seen.score > turned.score + 1


def test_filter_gives_back_counts():
    grams = np.random.default_rng(0).integers(0, 2**64, 2000, dtype=np.uint64)
    level = np.arange(len(grams)) % 5 + 1
    part = language_model.Part.of({3: language_model.filled(grams, level).tobytes()}, 64)
    segment = np.full(len(grams), 3)
    assert (part.levels(segment, grams) >= level).all()
    assert (part.levels(segment, grams + np.uint64(1)) == 0).mean() > 0.99
    assert not part.levels(segment + 1, grams).any()


def test_filter_of_several_parts_holds_every_ngram(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART", 1 << 12)
    texts = [" ".join(f"w{k * j % 9973}" for j in range(1, 400)) for k in range(1, 60)] * 2
    model, _ = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words, starts = language_model.tokens(pa.array(texts))
    grams, counts = zip(*(np.unique(x, return_counts=True) for x in language_model.ngrams(words, starts)))
    assert len(model.parts) > 3 and len(grams) == 3
    for level, count in zip(model.levels(grams), counts):
        assert (level >= np.floor(np.log2(count)) + 1).all()


def test_score_follows_the_smoothing_formula(spark):
    """Against counts kept in plain dictionaries; all counts here stand for themselves in the filter."""
    texts = ["a b c d", "a b c e", "b c d"]
    model, words = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    padded = [["<", "<", "<", *t.split(), "."] for t in texts]
    seen = [Counter(tuple(t[k - n:k + 1]) for t in padded for k in range(3, len(t))) for n in range(4)]
    near = lambda n: {0: 0, 1: 1, 2: 3, 3: 3}.get(n, 6)  # the middle of a level: 2 and 3 share one, 4 to 7 the next

    def log_probability(text):
        total, text = 0.0, ["<", "<", "<", *text.split(), "."]
        for k in range(3, len(text)):
            p = (near(seen[0][text[k],]) + 1) / (model.tokens + model.words + 1)
            for n, weight in enumerate(language_model.SHORTER, 1):
                context = near(len(texts)) if k == 3 else near(seen[n - 1][tuple(text[k - n:k])])
                p = (min(near(seen[n][tuple(text[k - n:k + 1])]), context) + weight * p) / (context + weight)
            total += math.log10(p)
        return total

    docs = spark.createDataFrame([(t,) for t in [*texts, "", "c b a", "new a b c d"]], "text string").withColumn("own", F.col("text"))
    for row in language_model.score(docs, model, words).collect():
        assert row.score == pytest.approx(log_probability(row.own), abs=1e-6)


def test_repeated_texts_score_higher(spark):
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in random.integers(0, 500, 60)) for _ in range(200)]
    texts += texts[:20]
    model, words = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = language_model.score(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), model, words).collect()
    twice = {texts[k] for k in range(20)}
    assert min(r.score for r in rows if texts[r.id] in twice) > max(r.score for r in rows if texts[r.id] not in twice)


@pytest.mark.parametrize("border", [2**10, 2**12, 2**16])
def test_order_minhash_of_texts_around_a_power_of_two(border):
    text = " ".join(f"word{k}" for k in range(border))[:border + 12].encode()
    shorter, longer = order_minhash.signature(text[:-12]), order_minhash.signature(text)
    assert (shorter == longer).mean() > 0.9


def test_order_minhash_of_odd_rows(docs):
    rows = docs.select("text", order_minhash.fingerprint(F.col("text")).alias("own")).withColumn(
        "alike", order_minhash.likeness(F.col("own"), F.col("own"))).collect()
    assert len(rows) == len(TEXTS) and all(r.alike == 1 for r in rows)


def plain_fingerprint(text):
    words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", words) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    prints = {plain_fingerprint(t) for t in TEXTS}
    assert {r.fingerprint % 2**64 for r in rows} == prints
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}


def test_simhash_finds_every_link(spark):
    random = np.random.default_rng(5)
    flipped = lambda base: base ^ sum(1 << int(b) for b in random.choice(64, random.integers(0, 7), replace=False))
    prints = sorted({flipped(int(base)) for base in random.integers(0, 2**64, 80, dtype=np.uint64) for _ in range(8)})
    value = np.array(prints, np.uint64)
    a, b = np.nonzero(np.bitwise_count(value[:, None] ^ value[None]) <= 4)
    want = simhash.least_linked(len(value), a, b)
    rows = spark.createDataFrame([(k, int(v)) for k, v in enumerate(value.view(np.int64))], "id long, fingerprint long")
    got = {r.id: r.component_id for r in simhash.grouped(rows, 4).collect()}
    assert got == dict(enumerate(want.tolist()))


@pytest.mark.parametrize("one_key", [5, 60, 10_000])
def test_splitting_large_keys_loses_no_link(spark, one_key):
    """Fingerprints that agree on their upper 40 bits, a third of them close to one of the others."""
    draw = np.random.default_rng(1)
    own = draw.integers(0, 1 << 24, 800, dtype=np.uint64)
    near = own[:400] ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 24, (4, 400), dtype=np.uint64))
    value = np.unique(np.concatenate([own, near]) | np.uint64(0xABCDEF1234 << 24))
    a, b = np.nonzero(np.triu(np.bitwise_count(value[:, None] ^ value) <= 4, 1))
    prints = spark.createDataFrame([(int(v),) for v in value.view(np.int64)], "fingerprint long")
    place = {int(v): k for k, v in enumerate(value.view(np.int64))}
    found = [(place[r.a], place[r.b]) for r in simhash.links(prints, 4, one_key).collect()]
    i, j = np.array(found).T
    assert np.array_equal(simhash.least_linked(len(value), i, j), simhash.least_linked(len(value), a, b))
