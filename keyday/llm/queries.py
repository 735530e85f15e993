"""The operators applied to the stored tables, each over all rows and whole texts."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.llm import (byte_bpe, decontamination, fill_middle, language_id, language_model, mixing, neighbours,
                        secret_scan, simhash, token_counts, toxicity)
from keyday.llm.tables import documents, in_small_batches, stored
from keyday.session import new_work_dir

#: A document with more tokens does not fit one training sequence.
SEQUENCE = 1024
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: A document is toxic from this probability on.
TOXIC = 0.5


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(text: str = "text") -> Column:
    """A text column in which null is the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def remainder(of: int) -> Column:
    """Of the CRC-32 of the id's digits: a split that no text can influence. 0 if the id is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(0))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector the 20 others of largest inner product found."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each kind, their spans, and a digest of the spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    ledger = new_work_dir(spark, "secret-ledger")
    secret_scan.scan(docs, ledger)
    found = F.col("secrets")
    told = F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(found, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.with_findings(docs, ledger).select(
        "doc_id", *(count(r.kind) for r in secret_scan.RULES), F.sha2(told.cast("binary"), 256).alias("base_sha256"),
        told.alias("spans"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a training sequence."""
    counted = documents(spark, folder).select(
        "doc_id", F.octet_length(whole()).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, as a count and a digest, and the digest of what they decode to."""
    return encoding_digests(documents(spark, folder))


def encoding_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Digests of every text's tokens and of what they decode to; ``more`` may name "ids", the tokens themselves."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("bytes", byte_bpe.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"), *more)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being poor and of being toxic, learned from the labelled ones."""
    docs = documents(spark, folder)
    labels = (spark.read.parquet(f"{folder}/labels.parquet")
              .select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic"))
    chain = toxicity.train(docs, labels, ["poor", "toxic"])
    if chain is None:
        return docs.select("doc_id", F.lit(None).cast("boolean").alias("toxic"),
                           F.lit(None).cast("double").alias("toxic_score"), F.lit(None).cast("double").alias("poor_score"))
    scored = docs.select("doc_id", toxicity.predict(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", (F.col("p.toxic") >= TOXIC).alias("toxic"), F.col("p.toxic").alias("toxic_score"),
                         F.col("p.poor").alias("poor_score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted from its text; a quarter of the ids is held out of training."""
    docs = documents(spark, folder)
    held_out = remainder(4) == 2
    model = language_id.train(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")


def sized(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Documents as the mix sees them: their sources, their size in words, and the id to pick by."""
    words = F.regexp_count(whole(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select(*columns, F.col("doc_id").alias("key"), F.array("source").alias("sources"), words.alias("size"))


def mixed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often the mix uses each sized document, and each source's size and target."""
    source = F.col("sources")[0]
    sizes = {r["source"]: r["n"] for r in docs.groupBy(source.alias("source")).agg(F.sum("size").alias("n")).collect()}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = mixing.targets(sizes, {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(ordered)})
    uses = mixing.mix(docs, {s: round(x) for s, x in target.items()})
    rows = [(s, sizes[s], target[s]) for s in ordered]
    return uses, docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from every document."""
    uses, sources = mixed(stored(sized(documents(spark, folder), "doc_id"), "sizes"))
    return (uses.join(F.broadcast(sources), F.col("sources")[0].eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the n-gram model; a seventh of the ids is held out."""
    in_small_batches(spark, 2500)
    docs = documents(spark, folder).select("doc_id", (remainder(7) == 2).alias("held_out"), "text")
    model, words = language_model.train(docs.where(~F.col("held_out")))
    return language_model.score(docs, model, words).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
        "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the least id of its group of near duplicates."""
    return simhash.near_duplicates(documents(spark, folder), radius=4, words=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside passages of benchmark items, and which items these are."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = F.col("leaks")
    items = F.array_join(F.sort_array(leaks["items"].cast("array<string>")), ",")
    hit = F.size(leaks["hit_words"])
    return decontamination.with_leaks(documents(spark, folder).select("doc_id", "text"), benchmark).select(
        "doc_id", leaks["n_words"].cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
        F.size(leaks["items"]).cast("long").alias("n_items"), F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def documents_with_a_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document reordered for fill-in-the-middle training, as digests of the new text and of the text restored from it."""
    in_small_batches(spark)
    fim = F.col("fim")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_middle.fill_middle(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", fim["n"].alias("n"), fim["form"].alias("form"), fim["prefix_chars"].alias("prefix_chars"),
        fim["middle_chars"].alias("middle_chars"), digest(fim["output"]).alias("output_sha256"),
        digest(fill_middle.restore(fim["output"], fim["form"])).alias("restored_sha256"))
