"""Fill-in-the-middle: texts cut in three at token boundaries and put in another order.

A model that learns from such texts can fill a gap between what stands before
and after it. A token is a word with the white space before it; white space at
the end of a text is a token too. The boundaries of a text form a compressed set,
which tells where its k-th token ends without keeping every position.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyday.llm.buffers import SPACE, slices, text_bytes

#: Marks in front of the prefix, the suffix and the middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Positions with equal higher bits share a container of so many.
SPAN = 1 << 16


class Positions:
    """A set of rising positions, found by rank.

    Positions are kept in containers of 65,536. A container is the shortest of a
    list of positions, a bitmap, and a list of runs.
    """

    def __init__(self, positions: np.ndarray):
        self.high, first = np.unique(positions // SPAN, return_index=True)
        self.upto = np.append(first, len(positions))  # members before each container
        self.containers = [_container((positions[a:b] % SPAN).astype(np.uint16)) for a, b in zip(self.upto, self.upto[1:])]

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, rank: int) -> int:
        """The position with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.upto, rank, "right")) - 1
        kind, *parts = self.containers[at]
        return int(self.high[at]) * SPAN + SELECT[kind](rank - int(self.upto[at]), *parts)


def _container(low: np.ndarray) -> tuple:
    starts = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(low), SPAN // 8):
        return "runs", low[starts], starts
    if 2 * len(low) <= SPAN // 8:
        return "list", low
    bits = np.zeros(SPAN, np.uint8)
    bits[low] = 1
    return "bitmap", np.packbits(bits, bitorder="little").view("<u8")


def _in_runs(rank: int, first: np.ndarray, before: np.ndarray) -> int:
    run = int(np.searchsorted(before, rank, "right")) - 1
    return int(first[run]) + rank - int(before[run])


def _in_bitmap(rank: int, words: np.ndarray) -> int:
    upto = np.cumsum(np.bitwise_count(words), dtype=np.int64)
    word = int(np.searchsorted(upto, rank, "right"))
    bits = np.unpackbits(words[word:word + 1].view(np.uint8), bitorder="little")
    return 64 * word + int(np.flatnonzero(bits)[rank - int(upto[word] - bits.sum())])


SELECT = {"list": lambda rank, low: int(low[rank]), "runs": _in_runs, "bitmap": _in_bitmap}


def boundaries(texts: pa.Array) -> list[Positions]:
    """For each text the set of 0 and the ends of its tokens, in code points."""
    data, offsets = text_bytes(texts)
    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # code points before each byte
    word = ~SPACE[data]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = True  # of a word, or of white space that ends the text
    ends = np.flatnonzero(ends) + 1
    cuts = np.searchsorted(ends, offsets, "right")
    return [Positions(np.concatenate([[0], points[ends[a:b]] - points[start]]))
            for a, b, start in zip(cuts, cuts[1:], offsets)]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Of each text the number of tokens n, and where the tokens ``one`` and ``two`` modulo n + 1 end, in order."""
    rows, at = [], 0
    for part in slices(texts):
        for found in boundaries(part):
            ranks = sorted(draw[at].as_py() % len(found) for draw in (one, two))
            rows.append((len(found) - 1, *map(found.select, ranks)))
            at += 1
    n, first, second = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(n), pa.array(first), pa.array(second)], ["n", "first", "second"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each key, the same whenever they are drawn; a null key is an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50,
                suffix_first: int = 80) -> DataFrame:
    """Adds ``fim``: n (tokens), form, prefix_chars, middle_chars and output, the text in its new order.

    Of 100 texts about ``rate`` are reordered, and of these ``suffix_first`` put
    the suffix before the prefix (form spm; the others are psm). The rest, empty
    texts and texts with a mark are plain: unchanged and without lengths. A null
    text counts as empty. Rows with equal keys get equal draws. All columns stay,
    but for one named ``fim``, which is replaced.
    """
    one, two, reorder, order = draws(F.col(f"doc.{key}"), seed)
    own = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    found = docs.select(F.struct("*").alias("doc")).select("doc", own.alias("text"), cuts(own, one, two).alias("cut"),
                                                           reorder.alias("reorder"), order.alias("order"))
    first, second, whole = F.col("cut.first").cast("int"), F.col("cut.second").cast("int"), F.col("text")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    plain = (whole == "") | marked | (F.col("reorder") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("order") % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, second + 1, F.length(whole)))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, first + 1, second - first))
    output = (F.when(F.col("form") == "plain", whole).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    cut = F.col("form") != "plain"
    told = F.struct(F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
                    F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != "fim"]
    return found.withColumn("form", form).select(*kept, told.alias("fim"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_middle`` made ``output`` of."""
    parts = F.split(output, "|".join(MARKS))
    part = lambda k: F.get(parts, F.lit(k))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2)))
            .otherwise(F.concat(part(2), part(3), part(1))))
