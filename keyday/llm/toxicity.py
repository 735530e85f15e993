"""Toxicity by a chain of linear classifiers.

The categories have an order. Each classifier sees the text and the probabilities
of the categories before its own. While training, those come from models that
have not seen the document, so a later classifier learns how far to trust them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.llm.buffers import span_hashes, text_bytes
from keyday.llm.tables import stored

#: Labelled documents that the chain learns from, about; terms that it keeps for each category.
SAMPLE, TERMS = 10_000, 300
#: Terms are whole words in lower case and their first so many bytes, as suffixes would hide a stem.
STEMS = (5, 6, 7, 8)
FOLDS, PENALTY = 5, 1.0
#: First bytes of kana, Chinese characters and Hangul. Where no blanks part words, each character and each pair is a term.
IDEOGRAPH = np.isin(np.arange(256), range(0xE3, 0xEE))
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(65, 91)).astype(np.uint8)
#: Texts whose terms are held at once, in bytes.
TOGETHER = 1 << 21


def terms_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts: first and last text, words of each, and the hash of every term with its text."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TOGETHER, "right")) - 1)
        piece = LOWER[data[offsets[first]:offsets[last]]]
        cuts = offsets[first:last + 1] - offsets[first]
        inside, sign = LETTER[piece], IDEOGRAPH[piece]
        new = np.ones(len(piece) + 1, bool)  # where a word may start: behind a gap, in a new text, around an ideograph
        new[1:-1] = ~inside[:-1]
        new[cuts] = True
        new[:-1] |= sign
        new[np.minimum(np.flatnonzero(sign) + 3, len(piece))] = True
        start = np.flatnonzero(inside & new[:-1])
        breaks = np.append(np.flatnonzero(~inside | new[:-1]), len(piece))
        end = breaks[np.searchsorted(breaks, start, "right")]
        text = np.searchsorted(cuts, start, "right") - 1
        pair = np.flatnonzero(sign[start[:-1]] & sign[start[1:]] & (end[:-1] == start[1:]) & (text[:-1] == text[1:]))
        long = [np.flatnonzero(end - start > n) for n in STEMS]
        whole = np.arange(len(start))
        word = np.concatenate([whole, pair, *long])
        stop = np.concatenate([end, end[pair + 1], *(start[own] + n for own, n in zip(long, STEMS))])
        yield first, last, np.bincount(text, minlength=last - first), span_hashes(piece, start[word], stop), text[word]
        first = last


def shares(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """How much each text uses each term: the square root of its share of the words. ``terms`` is sorted."""
    used = np.zeros((len(texts), len(terms)), np.float32)
    for first, last, words, term, text in terms_of(texts):
        place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        hit = terms[place] == term
        count = np.bincount(text[hit] * len(terms) + place[hit], minlength=(last - first) * len(terms))
        used[first:last] = np.sqrt(count.reshape(-1, len(terms)) / np.maximum(words, 1)[:, None])
    return used


def telling_terms(docs: DataFrame, categories: list[str], keep: int = TERMS) -> np.ndarray:
    """The terms whose use differs most, against its spread, between documents in and out of a category."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in categories])
            for first, last, words, term, text in terms_of(batch["text"]):
                order = np.lexsort((text, term))
                term, text = term[order], text[order]
                new = np.flatnonzero(np.diff(term, prepend=~term[:1]).astype(bool) | np.diff(text, prepend=-1).astype(bool))
                share = np.diff(new, append=len(term)) / words[text[new]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term[new].view(np.int64)), pa.array(np.sqrt(share)),
                     *(pa.array(x[first:last][text[new]].astype(np.int64)) for x in labels)], ["term", "x", *categories])

    rows = docs.select("text", *categories).mapInArrow(
        used, "term long, x double, " + ", ".join(f"`{c}` long" for c in categories))
    sizes = docs.agg(F.count("*").alias("_n"), *(F.sum(c).alias(c) for c in categories)).first()
    sums = rows.groupBy("term").agg(F.count("*").alias("_n"), F.sum("x").alias("_x"), F.sum(F.col("x") ** 2).alias("_xx"),
                                    *(F.sum(F.col("x") * F.col(c)).alias(c) for c in categories))
    kept = set()
    for c in categories:
        positive = sizes[c] or 0
        inside, outside = max(positive, 1), max(sizes["_n"] - positive, 1)
        apart = F.abs(F.col(c) / inside - (F.col("_x") - F.col(c)) / outside) / F.sqrt(F.col("_xx"))
        kept |= {r["term"] for r in sums.where("_n >= 5").orderBy(F.desc(apart), "term").select("term").limit(keep).collect()}
    return np.sort(np.array(sorted(kept), np.int64).view(np.uint64))


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights of a penalised logistic regression, the constant first, by Newton's method."""
    ones = np.hstack([np.ones((len(x), 1)), x])
    weights = np.zeros(ones.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[0] = 1e-3
    for _ in range(30):
        p = _probability(x, weights)
        slope = ones.T @ (p - y) + ridge * weights
        step = np.linalg.solve((ones * (p * (1 - p))[:, None]).T @ ones + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Chain:
    """Fitted classifiers in the order of their categories."""

    categories: list[str]
    terms: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Of each text, for each category."""
        seen = shares(texts, self.terms) * self.scale
        for weights in self.weights:
            seen = np.hstack([seen, _probability(seen, weights)[:, None]])
        return seen[:, len(self.terms):]


def train(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> Chain | None:
    """Learn from the texts of ``docs`` and their ``labels`` (0 or 1 for each category), joined by doc_id.

    Rows with a null text, id or label are left out, and repeated ids give a row
    for each pair of text and label; texts are used whole. Of the labels about
    ``sample`` are used, so few that they can go to where the texts are read.
    None if there are none.
    """
    labels = labels.select("doc_id", *(F.col(c).cast("long").alias(c) for c in categories)).dropna()
    total = labels.count()
    few = stored(labels.where(F.rand(11) * total < sample), "labels")
    picked = stored(docs.select("doc_id", "text").dropna().join(F.broadcast(few), "doc_id"), "labelled")
    terms = telling_terms(picked, categories)
    if not len(terms):
        return None

    @F.arrow_udf("array<float>")
    def used(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(shares(texts, terms).ravel()), len(terms)).cast(pa.list_(pa.float32()))

    rows = picked.select(used("text").alias("_used"), *categories).toArrow().to_pandas()
    seen = np.stack(rows["_used"]).astype(float)
    scale = 1 / np.maximum(np.sqrt((seen**2).mean(0)), 1e-6)
    seen *= scale
    fold = np.random.default_rng(0).integers(0, FOLDS, len(rows))
    weights = []
    for category in categories:
        y = rows[category].to_numpy(float)
        weights.append(fit(seen, y))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            unseen[fold == k] = _probability(seen[fold == k], fit(seen[fold != k], y[fold != k]))
        seen = np.hstack([seen, unseen[:, None]])
    return Chain(categories, terms, scale, weights)


def predict(text: Column, chain: Chain) -> Column:
    """Struct with the probability of each category; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def probabilities(texts: pa.Array) -> pa.Array:
        found = np.concatenate([chain.probabilities(texts[at:at + 1000]) for at in range(0, len(texts), 1000)])
        return pa.StructArray.from_arrays([pa.array(x) for x in found.T.astype(float)], chain.categories)

    return probabilities(text)
