"""Toxicity of short, accented and unspaced words, and the terms against a plain version."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyday.llm import toxicity

# Made-up insults, in place of real ones.
BAD = ["zub", "Grüm", "坏蛋"]


@pytest.mark.parametrize("bad", BAD)
def test_one_short_word_decides(spark, bad):
    random = np.random.default_rng(2)
    words = "the day was fine and we all went home by train again".split()
    text = lambda k: " ".join(random.permutation(words)) + ("，这是" + bad + "吧" if bad == "坏蛋" else f" {bad}!") * (k % 3 == 0)
    rows = [(k, text(k), k % 3 == 0) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    chain = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), ["toxic"])
    found = spark.createDataFrame([(1, f"we went {bad.lower()} home"), (0, "we went home"), (0, None), (0, ""), (1, f"{bad} " * 50_000)],
                                  "bad int, text string")
    for row in found.select("bad", toxicity.predict(F.col("text"), chain).alias("p")).collect():
        assert (row.p.toxic >= 0.5) == row.bad


def test_terms_are_whole_words_and_stems():
    texts = ["A damn bad day", None, "", "bewildering, bewilder", "12 a1b", "你好吗 ok", "x" * 40]

    def plain(text):
        found = []
        for word in re.findall(r"[a-z\x80-\U0010ffff]+", (text or "").lower()):
            parts = re.findall(r"[　-퟿]|[^　-퟿]+", word)
            found += parts + [a + b for a, b in zip(parts, parts[1:]) if len(a + b) == 2]
            found += [part[:n] for part in parts for n in toxicity.STEMS if len(part) > n]
        return len(set(found)), len(found)

    (first, last, _, term, text), = toxicity.terms_of(pa.array(texts))
    assert (first, last) == (0, len(texts))
    assert [(len(set(term[text == k])), int((text == k).sum())) for k in range(len(texts))] == [plain(t) for t in texts]
    assert np.intersect1d(term[text == 3], term[text == 0]).size == 0
