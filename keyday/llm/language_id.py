"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long. A byte's
probability comes from the longest context that is in the tree; what a context
has not seen escapes to the next shorter one, without the bytes already ruled
out. The language whose frozen counts encode a text in the fewest bits wins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.llm.buffers import slices, text_bytes

#: Bytes of context.
ORDER = 3
#: Labelled documents that a language is learned from, about; rarer languages use all of theirs.
SAMPLE = 4000
#: Bytes of text handled at once.
PIECE = 1 << 20


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of the data: their start, and each byte with the three before it as one number. Before a text stand zeros."""
    for lo in range(0, len(data), PIECE):
        hi = min(lo + PIECE, len(data))
        code = data[lo:hi].astype(np.uint32)
        for back in range(1, ORDER + 1):
            column = np.zeros(hi - lo, np.uint32)
            skip = max(0, back - lo)
            column[skip:] = data[lo + skip - back:hi - back]
            for k in range(back):
                first = offsets[:-1] + k
                column[first[(first >= lo) & (first < hi)] - lo] = 0
            code |= column << np.uint32(8 * back)
        yield lo, code


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each language has each byte after each context. ``docs``: lang, text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                data, offsets = text_bytes(batch["text"].filter(pa.compute.equal(langs.indices, k)))
                for _, codes in grams(data, offsets):
                    code, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(code), pa.string()), pa.array(code.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    return (docs.select("lang", "text").mapInArrow(counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@dataclass
class Tree:
    """One language's contexts of each length, as sorted numbers with natural logarithms.

    ``seen``: bytes with their context, and their probability. ``escapes``: contexts,
    and what the probability in the next shorter one is multiplied by for an unseen byte.
    """

    seen: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, gram: np.ndarray, n: np.ndarray) -> "Tree":
        """From all counts of bytes with three bytes before them."""
        tree, shorter = cls([], []), None
        for order in range(ORDER + 1):
            code, at = np.unique(gram & 256 ** (order + 1) - 1, return_inverse=True)
            count = np.bincount(at, n)
            context, own = np.unique(code >> 8, return_inverse=True)
            total, kinds = np.bincount(own, count), np.bincount(own)
            # What was seen here was also seen in the shorter context, and is ruled out there.
            below = np.full(len(code), 1 / 256) if shorter is None else shorter[np.searchsorted(tree.seen[-1][0], code & 256**order - 1)]
            rest = np.maximum(1 - np.bincount(own, below), 1e-12)
            shorter = count / (total + kinds)[own]
            tree.seen.append((code.astype(np.uint32), np.log(shorter).astype(np.float32)))
            tree.escapes.append((context.astype(np.uint32), np.log(kinds / (total + kinds) / rest).astype(np.float32)))
        return tree

    def log_probabilities(self, gram: np.ndarray) -> np.ndarray:
        """Of each byte after the three before it. ``gram`` is sorted."""
        result, left = np.zeros(len(gram)), np.arange(len(gram))
        for order in range(ORDER, -1, -1):
            code = gram[left] & np.uint32(256 ** (order + 1) - 1)
            value, found = _looked_up(*self.seen[order], code)
            result[left] += value
            left, code = left[~found], code[~found]
            result[left] += _looked_up(*self.escapes[order], code >> np.uint32(8))[0]
        result[left] -= np.log(256)
        return result


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the wanted keys, 0 for others, and which are there."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[place] == wanted
    return np.where(found, values[place], 0), found


@dataclass
class Model:
    """A tree for each language. Its size is that of the counts, however many languages there are."""

    langs: list[str]
    trees: list[Tree]

    def log_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Of each text under each language."""
        data, offsets = text_bytes(texts)
        total = np.zeros((len(texts), len(self.langs)))
        for lo, codes in grams(data, offsets):
            gram, at = np.unique(codes, return_inverse=True)
            hi = lo + len(codes)
            own = np.flatnonzero((offsets[1:] > lo) & (offsets[:-1] < hi) & (offsets[1:] > offsets[:-1]))
            for k, tree in enumerate(self.trees):
                total[own, k] += np.add.reduceat(tree.log_probabilities(gram)[at], np.maximum(offsets[own] - lo, 0))
        return total


def train(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from the texts and languages of ``docs``; rows without either are left out.

    Of each language about ``sample`` documents are used, picked at random with a
    fixed seed, and everything counted in them is kept; None if nothing is labelled.
    """
    docs = docs.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))

    def tree(counts: pd.DataFrame) -> pd.DataFrame:
        own = Tree.of(counts["gram"].to_numpy(), counts["n"].to_numpy())
        return pd.DataFrame({"lang": counts["lang"].iloc[:1], "tree": [[x.tobytes() for pair in own.seen + own.escapes for x in pair]]})

    rows = (gram_counts(docs.where(F.rand(7) < share[F.col("lang")])).groupBy("lang")
            .applyInPandas(tree, "lang string, tree array<binary>").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: r["lang"])
    pairs = [[(np.frombuffer(a, np.uint32), np.frombuffer(b, np.float32)) for a, b in zip(r["tree"][::2], r["tree"][1::2])] for r in rows]
    return Model([r["lang"] for r in rows], [Tree(p[:ORDER + 1], p[ORDER + 1:]) for p in pairs])


def predict(text: Column, model: Model | None) -> Column:
    """Struct of lang and score, the language's probability given the text.

    Texts that are null or have no letter are ``und``, with score 0. Of equally
    likely languages the first by name is told.
    """
    @F.arrow_udf("lang string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logs = np.concatenate([np.zeros((0, len(model.langs))), *map(model.log_probabilities, slices(texts))])
            best = logs.argmax(1)
            score = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            yield pa.StructArray.from_arrays([pa.array(np.array(model.langs, object)[best], pa.string()), pa.array(score)],
                                             ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)
