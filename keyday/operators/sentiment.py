"""Lexicon-and-rules sentiment: positive and negative shares of a post's words.

The scoring follows the rule-based method of Hutto and Gilbert (ICWSM 2014):
word valences from a lexicon, a capitals boost, boosters, dampeners and
negators up to three words back, a contrast word that shifts weight to what
follows it, and punctuation emphasis. The word list is a table
(``lexicon(token, kind, valence)``), so the job runs wherever the table does.

Plan: everything happens inside the row. The word list goes to the tasks as a
constant hash table, and array functions look words up, look back on their
neighbours and add the scores up, so no word and no post is shuffled.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.operators.sizing import bounded_collect

# Rule constants of the method, as the analyses use them.
CAPS_BOOST = 0.733                 # all-capitals word, when not every word is capitals
BOOSTER_STEP = 0.293               # booster (+) or dampener (-) one word back
LOOKBACK_DECAY = [1.0, 0.95, 0.9]  # factor for one, two and three words back
NEGATION_FACTOR = -0.74            # negator within three words back
BEFORE_CONTRAST = 0.5              # scores before the first contrast word
AFTER_CONTRAST = 1.5               # scores after it
EXCLAMATION_STEP = 0.292           # per '!', counting at most four
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18               # per '?' when there are two or three
QUESTION_MANY = 0.96               # when there are more than three

# Words that the list may hold, as every task gets a copy of it.
LEXICON_LIMIT = 200_000

# White space as str.split() sees it, and ASCII punctuation at word edges.
WHITESPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"
EDGE_PUNCTUATION = r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$"


def _is_caps(w: Column) -> Column:
    return (F.upper(w) == w) & (F.lower(w) != w)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def words_of(text: Column) -> Column:
    """Words: white-space split, edge punctuation stripped, 2+ characters."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITESPACE)
    stripped = F.transform(parts, lambda w: F.regexp_replace(w, EDGE_PUNCTUATION, ""))
    return F.filter(stripped, lambda w: F.length(w) >= 2)


def _word_table(lexicon: DataFrame) -> tuple[Column, int]:
    """The word list as a constant array of buckets, each a small map from word to its
    kind and valence, and the number of buckets.

    Spark searches a map from end to end, so one map of all words would be slow.
    """
    words = lexicon.select("token", "kind", "valence").where(F.col("token").isNotNull())
    buckets = 2 * max(words.count(), 1)
    place = F.pmod(F.xxhash64("token"), F.lit(buckets)).alias("place")
    rows = bounded_collect(words.select("token", "kind", "valence", place), LEXICON_LIMIT)
    if rows is None:
        raise ValueError(f"The word list has more than {LEXICON_LIMIT} rows")
    table = defaultdict(dict)
    for r in rows:
        table[r.place][r.token] = {"kind": r.kind, "valence": r.valence}
    text = json.dumps([table.get(k, {}) for k in range(buckets)])
    return F.from_json(F.lit(text), "array<map<string,struct<kind:string,valence:double>>>"), buckets


def _word_score(known: Column, i: Column, shout: Column) -> Column:
    """The score of word ``i``, from its own entry and those of the three words before it."""
    value = F.coalesce(F.get(known, i)["valence"], F.lit(0.0))
    score = value + F.when(shout & (value > 0), CAPS_BOOST).when(shout & (value < 0), -CAPS_BOOST).otherwise(0.0)
    for back, decay in enumerate(LOOKBACK_DECAY, start=1):
        before = F.get(known, i - back)["kind"]
        step = (F.when(before == "booster", BOOSTER_STEP * decay)
                .when(before == "dampener", -BOOSTER_STEP * decay).otherwise(0.0))
        turn = F.when(before == "negator", NEGATION_FACTOR).otherwise(1.0)
        score = _let(score, lambda v: (v + F.when(v < 0, -step).otherwise(step)) * turn)
    return F.when(F.get(known, i)["kind"] == "valence", score).otherwise(0.0)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _shares(known: Column, words: Column, exclamations: Column, questions: Column) -> Column:
    """pos_score and neg_score of one text from its words and their entries."""
    mixed = F.exists(words, _is_caps) & F.exists(words, lambda w: ~_is_caps(w))
    raw = _let(mixed, lambda m: F.transform(words, lambda w, i: _word_score(known, i, m & _is_caps(w))))
    contrast = F.array_position(F.transform(known, lambda k: k["kind"]), "contrast") - 1  # -1: none

    def weighed(at: Column) -> Column:
        return F.transform(raw, lambda v, i: v * F.when((at < 0) | (i == at), 1.0)
                           .when(i < at, BEFORE_CONTRAST).otherwise(AFTER_CONTRAST))

    emphasis = (F.least(exclamations, F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP
                + F.when(questions > 3, QUESTION_MANY).when(questions > 1, questions * QUESTION_STEP).otherwise(0.0))

    def shares(v: Column) -> Column:
        sums = F.struct(_sum(F.transform(F.filter(v, lambda x: x > 0), lambda x: x + 1)).alias("p"),
                        _sum(F.transform(F.filter(v, lambda x: x < 0), lambda x: 1 - x)).alias("n"),
                        F.size(F.filter(v, lambda x: x == 0)).alias("z"), emphasis.alias("more"))
        louder = _let(sums, lambda s: F.struct(
            (s["p"] + F.when(s["p"] > s["n"], s["more"]).otherwise(0.0)).alias("p"),
            (s["n"] + F.when(s["n"] > s["p"], s["more"]).otherwise(0.0)).alias("n"), s["z"].alias("z")))
        share = lambda part, s: F.when(s["p"] + s["n"] + s["z"] > 0, F.bround(part / (s["p"] + s["n"] + s["z"]), 3)).otherwise(0.0)
        return _let(louder, lambda s: F.struct(share(s["p"], s).alias("pos_score"), share(s["n"], s).alias("neg_score")))

    return _let(_let(contrast, weighed), shares)


def sentiment_scores(posts: DataFrame, lexicon: DataFrame, key="tweet_id",
                     text: str = "text") -> DataFrame:
    """(key..., pos_score, neg_score) for every row of ``posts``; no words gives 0, 0.

    ``key`` is a column name or a list of them. Every row is scored on its own, so
    repeated keys give repeated rows. ``lexicon`` must hold each word once and at
    most LEXICON_LIMIT words; a longer one is refused.
    """
    keys = [key] if isinstance(key, str) else list(key)
    table, buckets = _word_table(lexicon)

    def entry(word: Column) -> Column:
        return F.get(table, F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int"))[word]

    t = F.coalesce(F.col(text), F.lit(""))
    scores = _let(words_of(t), lambda words: _let(
        F.transform(words, lambda w: _let(F.lower(w), entry)),
        lambda known: _shares(known, words, _count_char(t, "!"), _count_char(t, "?"))))
    return posts.select(*keys, scores.alias("_s")).select(*keys, "_s.pos_score", "_s.neg_score")
