"""Benchmark passages in texts, against a search of every window in every text."""

import re

import pytest
from pyspark.sql import functions as F

from keyday.llm import decontamination
from keyday.llm.decontamination import decontaminate, with_leaks

WORDS = [f"w{k}" for k in range(40)]
# made-up benchmark items and documents that quote them
ITEMS = [(1, " ".join(WORDS[:14])), (2, " ".join(WORDS[5:30]).upper()), (2, " ".join(WORDS[5:30])), (3, "Tiny, item!"), (4, None), (5, " .. "),
         (None, "nobody's words"), (7, "ΑΣ ΑΣΑ é"), (8, " ".join(WORDS[:14]))]
TEXTS = [None, "", "?!", "clean words only", "say: " + ", ".join(WORDS[2:12]) + ". End", " ".join(WORDS[:9]), " ".join(WORDS) + " " + " ".join(WORDS[:10]),
         "a tiny item, a TINY ITEM and tiny items", "nobody s words", "ασ ασα é", "ΑΣ'ΑΣΑ é", "Tiny item " * 9000, " ".join(WORDS[20:30]) + " x", "tiny"]


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items=ITEMS):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(len(passage), 10)
        windows = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)} if passage else set()
        for k in range(len(own) - size + 1):
            if size and tuple(own[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found |= {item} - {None}
    return len(own), sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(k // 2, text, "clash") for k, text in enumerate(TEXTS)], "doc_id long, text string, leaks string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string").withColumn("words", F.lit("clash"))


@pytest.mark.parametrize("table", [100_000, 7])
def test_hits_equal_a_search_of_every_window(tables, monkeypatch, table):
    """Also with so many windows that they are looked up in several scans."""
    monkeypatch.setattr(decontamination, "TABLE", table)
    rows = with_leaks(*tables).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert (row.leaks.n_words, row.leaks.hit_words, row.leaks["items"]) == plain(row.text)


def test_passages_and_documents_are_removed(tables):
    kept = {r.text for r in decontaminate(*tables).collect()}
    assert "say: end" not in kept and "clean words only" in kept and None in kept and "?!" in kept
    assert "Tiny item " * 9000 not in kept and not any(t and "w20" in t for t in kept)
    texts = {r.text for r in decontaminate(*tables, share=1.1).collect()}
    assert {"say: End", "a a and tiny items", "x", " ".join(WORDS[:9]), ""} <= texts


def test_empty_tables(spark, tables):
    docs, benchmark = tables
    assert with_leaks(docs.limit(0), benchmark).count() == 0
    rows = with_leaks(docs, benchmark.limit(0)).collect()
    assert len(rows) == len(TEXTS) and not any(r.leaks.hit_words or r.leaks["items"] for r in rows)


def test_main_path_stays_in_the_jvm(tables):
    plan = with_leaks(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan.split("Subquery")[0]
