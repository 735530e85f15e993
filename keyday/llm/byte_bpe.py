"""Byte-level BPE encoding and decoding from a local rank file."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyday.llm.buffers import slices

#: Splits text before merging; the rank files were made with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of SPLIT joins a letter to the white space after it, so a text may be
#: cut there and each part encoded alone.
SAFE = regex.compile(r"\p{L}(?=[ \n])")
#: Longer texts are encoded in parts of about so many characters.
PART = 1 << 16


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts of ``size`` characters or more, each cut at a safe place."""
    at = 0
    while len(text) - at > size and (cut := SAFE.search(text, at + size)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


def _encoded(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.ListArray:
    found, upto = [], [0]
    for text in texts:
        own = [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(text.as_py() or "")]
        found += own
        upto.append(upto[-1] + sum(map(len, own)))
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.uint32), *found]).view(np.int32)))


def encode(text: Column, ranks: str) -> Column:
    """Token ids (array of int) of a text column, without special tokens.

    ``ranks`` is a rank file that the driver can read; its contents travel with
    the function. A null text counts as empty and has no ids.
    """
    content = Path(ranks).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(content)
        for batch in texts:
            yield pa.concat_arrays([_encoded(encoding, part) for part in slices(batch)] or [_encoded(encoding, batch)])

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; they need not be valid UTF-8. Null ids: none."""
    content = Path(ranks).read_bytes()

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(content)
        for batch in batches:
            yield pa.array((encoding.decode_bytes(x.values.to_numpy() if x.is_valid else []) for x in batch), pa.binary())

    return decoded(ids)
