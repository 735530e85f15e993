"""Sentiment scores against hand-worked cases and a brute-force scorer."""

import os
import re
import string

import pytest

from helpers import data_dir
from keyday.jobs import slices
from keyday.operators.sentiment import sentiment_scores
from keyday.sources import archive

LEXICON = [("good", "valence", 2.0), ("bad", "valence", -2.0), ("very", "booster", None),
           ("slightly", "dampener", None), ("not", "negator", None), ("but", "contrast", None)]

# Hand-worked values of the scoring rules.
CASES = [
    ("spark is good", 0.600, 0.0),
    ("spark is not good", 0.0, 0.453),
    ("very good!", 0.782, 0.0),
    ("spark BAD", 0.0, 0.789),
    ("good but bad", 0.286, 0.571),
    ("", 0.0, 0.0),
    ("!!! ?? a", 0.0, 0.0),
]


def brute_force(text, lexicon):
    """The scoring rules written as a plain Python loop, for comparison."""
    kinds = {t: (k, v) for t, k, v in lexicon}
    words = [w.strip(string.punctuation) for w in text.split()]
    words = [w for w in words if len(w) >= 2]
    caps = [w.upper() == w and w.lower() != w for w in words]
    cap_diff = any(caps) and not all(caps)
    scores = []
    for i, w in enumerate(words):
        kind, val = kinds.get(w.lower(), (None, None))
        if kind != "valence":
            scores.append(0.0)
            continue
        v = val or 0.0
        if cap_diff and caps[i] and v != 0:
            v += 0.733 if v > 0 else -0.733
        for j, decay in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - j < 0:
                continue
            pk = kinds.get(words[i - j].lower(), (None, None))[0]
            step = 0.293 * decay if pk == "booster" else -0.293 * decay if pk == "dampener" else 0.0
            v = v + (-step if v < 0 else step)
            if pk == "negator":
                v *= -0.74
        scores.append(v)
    contrast = [i for i, w in enumerate(words) if kinds.get(w.lower(), (None,))[0] == "contrast"]
    if contrast:
        c = contrast[0]
        scores = [s * 0.5 if i < c else s * 1.5 if i > c else s for i, s in enumerate(scores)]
    p = sum(s + 1 for s in scores if s > 0)
    n = sum(1 - s for s in scores if s < 0)
    z = sum(1 for s in scores if s == 0)
    qm = text.count("?")
    amp = min(text.count("!"), 4) * 0.292 + (0.96 if qm > 3 else qm * 0.18 if qm > 1 else 0.0)
    if p > n:
        p += amp
    elif n > p:
        n += amp
    total = p + n + z
    if total == 0:
        return 0.0, 0.0
    return round(p / total, 3), round(n / total, 3)


def _score(spark, texts, lexicon):
    posts = spark.createDataFrame(list(enumerate(texts)), "tweet_id long, text string")
    lex = spark.createDataFrame(lexicon, "token string, kind string, valence double")
    rows = sentiment_scores(posts, lex).collect()
    return {r.tweet_id: (r.pos_score, r.neg_score) for r in rows}


def test_hand_worked_cases(spark):
    got = _score(spark, [t for t, _, _ in CASES], LEXICON)
    for i, (text, pos, neg) in enumerate(CASES):
        assert got[i] == pytest.approx((pos, neg), abs=1e-9), text


def test_odd_texts_match_brute_force(spark):
    # Made-up texts for the test: odd spacing, punctuation and capitals.
    texts = ["  Good\tgood\nGOOD  ", "not very good but very bad!!!!!", "slightly BAD? really??",
             "#good @bad good.", "VERY GOOD", "no words here", "bad bad bad ????", "good　bad"]
    got = _score(spark, texts, LEXICON)
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(brute_force(t, LEXICON), abs=1e-9), t


def test_slice_scores_match_brute_force(spark):
    folder = data_dir("sf0.01")
    lexicon = [tuple(r) for r in archive.lexicon(spark, folder)
               .select("token", "kind", "valence").collect()]
    texts = {r.tweet_id: r.text for r in slices.keyword_day_tweets(spark, folder).collect()}
    got = {r.tweet_id: (r.pos_score, r.neg_score)
           for r in slices.sentiment_scores(spark, folder).collect()}
    assert set(got) == set(texts)
    for tid, text in texts.items():
        assert got[tid] == pytest.approx(brute_force(text, lexicon), abs=1e-9)
