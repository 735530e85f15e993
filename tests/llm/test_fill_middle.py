"""Fill-in-the-middle against a plain version, and sets of positions against lists."""

import hashlib
import re

import numpy as np
import pytest

from keyday.llm.fill_middle import SPAN, Positions, fill_middle, restore
from pyspark.sql import functions as F

TEXTS = [None, "", " ", "\n\t ", "a", "a b", " a b ", "a <S> b", "Same text here", "Same text here", "Über dem Fluß, 你好 🙂 12\x0bmiles  ",
         "x" * 70_000, " " * 70_000 + "end", "a<", "<P", "one two " * 40_000, "a " * 3 + "b" * 200_000 + " c" * 50_000]


def plain(key, text):
    """Tokens, form, lengths and the new text, one step after another."""
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), form, len(prefix), len(middle), output


def test_every_text_equals_the_plain_version(spark):
    rows = [(None if k == 3 else k % 60, TEXTS[k % len(TEXTS)], "clash") for k in range(6 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    found = fill_middle(docs).withColumn("restored", restore(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(found) == len(rows)
    assert {r.fim.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row.fim) == plain(row.doc_id, row.text)
        assert row.restored == (row.text or "")


def test_empty_table(spark):
    assert fill_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.05, 0.5, 0.999, 1])
def test_positions_by_rank(share):
    """Few, many and almost all positions: lists, bitmaps and runs, alone and together."""
    random = np.random.default_rng(1)
    positions = np.flatnonzero(random.random(3 * SPAN + 99) < share)
    positions = np.concatenate([positions, positions[-1] + 5 * SPAN + np.arange(10)])
    found = Positions(positions)
    assert len(found) == len(positions)
    assert found.select(len(positions) - 1) == positions[-1]
    for rank in random.integers(0, len(positions), 300):
        assert found.select(int(rank)) == positions[rank]
