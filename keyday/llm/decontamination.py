"""Benchmark decontamination: passages of test items in training texts, found and removed.

Every window of ten consecutive words of a benchmark item goes into a hash table,
which all tasks get a copy of. Documents are scanned where they are read: each of
their windows is looked up by three of its words, and is a hit if all are equal. No
document is shuffled, so neither a passage that very many documents share nor a
group of copies makes a task large.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.llm.tables import stored

#: Words of a window; a shorter item is one window.
WINDOW = 10
#: What parts words, which are runs of digits, letters and anything beyond ASCII; and where a word follows it.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD_START = f"(?<={GAP})(?!{GAP}|$)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Windows in one hash table, which goes to every task with the plan; more are looked up in several scans.
TABLE = 50_000
#: Buckets for each window, so that most lookups of other text end at an empty one.
SPARE = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.array_remove(F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), f"{GAP}+"), "")


def windows(benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """Each different window of the benchmark: words, and items, the ids of the items that hold it."""
    words = benchmark.select(F.col(item).alias("item"), words_of(F.col(text)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1)))
    return (words.select("item", F.explode(F.transform(starts, lambda k: F.slice("all", k, WINDOW))).alias("words"))
            .groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _bucket(words: Column, start: Column, size: Column, buckets: int) -> Column:
    """The place of a window in the table, by a hash of its first, middle and last word."""
    word = lambda k: F.get(words, start + k)
    return F.pmod(F.xxhash64(word(F.lit(0)), word(F.floor(size / 2).cast("int")), word(size - 1)), F.lit(buckets)).cast("int")


def _table(found: DataFrame, buckets: int) -> Column:
    """The windows as a constant: an array of buckets."""
    own = (found.groupBy(_bucket(F.col("words"), F.lit(0), F.size("words"), buckets).alias("bucket"))
           .agg(F.collect_list(F.struct("words", "items")).alias("own")))
    every = found.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(own, "bucket", "left")
    kind = own.schema["own"].dataType
    ordered = F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("own", F.array().cast(kind)).alias("own"))))
    text = every.agg(F.to_json(F.transform(ordered, lambda b: b["own"]))).first()[0]
    return F.from_json(F.lit(text), f"array<{kind.simpleString()}>")


def _hits(words: Column, table: Column, buckets: int, size: int) -> Column:
    """Where windows of ``size`` words start that the table holds, with their items."""
    window = lambda k: F.slice(words, k + 1, size)
    bucket = lambda k: F.get(table, _bucket(words, k, F.lit(size), buckets))
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    likely = F.filter(starts, lambda k: F.size(bucket(k)) > 0)
    equal = lambda k: F.filter(bucket(k), lambda entry: entry["words"] == window(k))
    return F.flatten(F.transform(likely, lambda k: F.transform(
        equal(k), lambda entry: F.struct(k.alias("start"), (k + size).alias("end"), entry["items"].alias("items")))))


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """Adds ``leaks``: n_words, hit_words (positions of words inside a benchmark window) and items (ids, by value).

    Every text is searched whole. Null and empty texts have no words and no
    leaks, and so have items without words. Repeated items count once; one without
    an id marks words but isn't listed. All columns of ``docs`` stay, but for one
    named ``leaks``, which is replaced.
    """
    found = stored(windows(benchmark, text="text", item=item), "benchmark-windows")
    sizes = sorted(r[0] for r in found.select(F.size("words")).distinct().collect())
    scans = -(-found.count() // TABLE)
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c != "leaks"]
    ids = found.schema["items"].dataType.simpleString()
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(f"struct<n_words:int,hit_words:array<int>,items:{ids}>")
                       .alias("leaks"))
    for scan in range(max(scans, 1)):
        part = found.where(F.pmod(F.hash("words"), F.lit(max(scans, 1))) == scan)
        buckets = SPARE * max(part.count(), 1)
        none = F.array().cast(f"array<struct<start:int,end:int,items:{ids}>>")

        def searched(words: Column, table: Column) -> Column:
            hits = F.concat(none, *(_hits(words, table, buckets, size) for size in sizes))
            return _let(hits, lambda hits: F.struct(
                F.size(words).alias("n_words"),
                F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["end"] - 1)))).alias("hit_words"),
                F.array_distinct(F.flatten(hits["items"])).alias("items")))

        new = _let(_table(part, buckets), lambda table: _let(words_of(F.col(f"doc.`{text}`")), lambda words: searched(words, table)))
        union = lambda name: F.sort_array(F.array_union(f"leaks.{name}", f"new.{name}") if scan else F.col(f"new.{name}")).alias(name)
        rows = rows.withColumn("new", new).select("doc", F.struct("new.n_words", union("hit_words"), union("items")).alias("leaks"))
        if scan + 1 < scans:
            rows = stored(rows, "scanned-documents")
    return rows.select(*own, "leaks")


def spans(hit_words: Column) -> Column:
    """Runs of consecutive positions as start and end, the end exclusive."""
    def runs(at: Column) -> Column:
        first = F.filter(at, lambda p, k: (k == 0) | (F.get(at, k - 1) != p - 1))
        last = F.filter(at, lambda p, k: F.coalesce(F.get(at, k + 1) != p + 1, F.lit(True)))
        return F.zip_with(first, last, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")))

    return _let(hit_words, runs)


def without_words(text: Column, hit_words: Column) -> Column:
    """The text without the hit words and the gaps after them."""
    def joined(words: Column, cut: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), cut["end"])
        ends = F.concat(cut["start"], F.array(F.size(words)))
        return F.array_join(F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice(words, a + 1, b - a), "")), "")

    parts = F.split(text, WORD_START)  # each word with the gap after it, behind the gap that the text starts with
    starts_with_gap = text.rlike(f"^{GAP}")
    head = F.when(starts_with_gap, F.get(parts, F.lit(0))).otherwise("")
    words = F.when(starts_with_gap, F.slice(parts, F.lit(2), F.size(parts))).otherwise(parts)
    rest = _let(words, lambda own: _let(spans(hit_words), lambda cut: joined(own, cut)))
    return F.when(F.size(hit_words) > 0, F.concat(head, rest)).otherwise(text)


def decontaminate(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, text: str = "text", item: str = "item_id") -> DataFrame:
    """Remove benchmark passages from the texts, and documents of which they make up ``share`` or more of the words."""
    hit = F.size("leaks.hit_words")
    kept = with_leaks(docs, benchmark, text, item).where((hit == 0) | (hit < share * F.col("leaks.n_words")))
    return kept.withColumn(text, without_words(F.col(text), F.col("leaks.hit_words"))).drop("leaks")
