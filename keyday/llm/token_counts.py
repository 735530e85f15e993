"""Exact token counts, with huge documents encoded in overlapping chunks.

A tokenizer needs memory in proportion to what it encodes at once. Chunks are
spliced where both tokenizations start a word at the same place: a word starts
there in the whole text too, since how a text is split from a given place on
depends only on what follows.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a chunk, and of its overlap with the next one at first.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: The end of a chunk may be split otherwise than in the whole text, by no more than this.
UNSURE = 64
#: Texts encoded in one call.
TOGETHER = 64


class _Chunk:
    """Where words start in text[start:end], and how many tokens come before each."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in encoded.word_ids], np.int64)
        self.before = np.flatnonzero(np.diff(words, prepend=-2))
        self.starts = start + np.array([a for a, _ in encoded.offsets], np.int64)[self.before]
        self.tokens = len(words)

    def tokens_before(self, place: int) -> int:
        return int(self.before[np.searchsorted(self.starts, place)])


def count_tokens(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, as many as encoding it at once gives."""
    if len(text) <= chunk + overlap:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)
    left, counted = _Chunk(tokenizer, text, 0, chunk + overlap), 0
    total = 0
    for start in range(chunk, len(text), chunk):
        right, shared = _Chunk(tokenizer, text, start, start + chunk + overlap), overlap
        while True:
            sure = left.starts[left.starts <= left.end - UNSURE]
            common = np.intersect1d(sure, right.starts, assume_unique=False)
            if len(common) or left.end == len(text):
                break
            shared *= 2  # no common word start yet: let the left chunk reach further
            left = _Chunk(tokenizer, text, left.start, start + shared)
        if not len(common):
            break
        total += left.tokens_before(common[0]) - counted
        left, counted = right, right.tokens_before(common[0])
    return total + left.tokens - counted


class _Words:
    """Token counts of texts from those of their words, so that a word is encoded once for many texts.

    A space before anything but white space always starts a new word of the tokenizer.
    """

    #: Words remembered before the memory is emptied.
    MOST = 300_000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def count(self, texts: list[str]) -> list[int]:
        parts = [re.split(r"(?= \S)", text) for text in texts]
        if len(self.known) > self.MOST:
            self.known.clear()
        new = list({word for words in parts for word in words} - self.known.keys())
        if new:
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            self.known.update(zip(new, np.bincount(np.array(found.word_ids, int), minlength=len(new)).tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in parts]


def _tokenizer(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens (long) of a text column; a null text counts as empty.

    ``tokenizer`` is a tokenizer's JSON file that the driver can read. Texts get
    no begin or end tokens; special strings inside them are special tokens.
    """
    content = Path(tokenizer).read_text()

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        own = _tokenizer(content)
        words = _Words(own)
        for batch in batches:
            found = np.zeros(len(batch), np.int64)
            for at in range(0, len(batch), TOGETHER):
                texts = [t or "" for t in batch[at:at + TOGETHER].to_pylist()]
                short = [k for k, t in enumerate(texts) if len(t) <= CHUNK]
                found[at + np.array(short, int)] = words.count([texts[k] for k in short])
                for k, t in enumerate(texts):
                    if len(t) > CHUNK:
                        found[at + k] = count_tokens(own, t)
            yield pa.array(found)

    return counts(text)
