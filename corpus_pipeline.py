"""From raw documents to encoded training data, in five stages.

Each stage works on everything that the one before kept, written as Parquet in
between, and all but the last return the columns of ``documents``. Null texts
count as empty; ids may be null or repeat, and every row is treated on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.llm import language_id, secret_scan, simhash
from keyday.llm.queries import encoding_digests, mixed, sized
from keyday.llm.tables import in_small_batches, stored
from keyday.session import new_work_dir

#: A document with all its columns, whatever their names.
WHOLE = "struct(*) AS doc"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a language can be told; a missing ``lang`` is filled in."""
    in_small_batches(spark)
    told = language_id.predict(F.col("text"), language_id.train(docs))
    doc = F.col("doc").withField("lang", F.coalesce("doc.lang", "told.lang")).alias("doc")
    return (docs.select(F.expr(WHOLE), told.alias("told")).where("told.lang != 'und'").select(doc).select("doc.*"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the least id, of each group of near duplicates."""
    in_small_batches(spark)
    printed = stored(docs.select(F.expr(WHOLE), F.monotonically_increasing_id().alias("row"),
                                 simhash.fingerprint(F.col("text"), words=4).alias("fingerprint")), "fingerprinted")
    groups = simhash.grouped(printed.select("row", F.col("doc.doc_id").alias("id"), "fingerprint"), radius=4)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row"))
    extra = groups.select("row").join(first, "row", "left_anti")
    return printed.join(extra, "row", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no secret."""
    ledger = new_work_dir(spark, "secret-ledger")
    secret_scan.scan(docs, ledger)
    return (docs.select(F.expr(WHOLE), secret_scan.blob_of(F.col("text")).alias("blob"))
            .join(secret_scan.findings(spark, ledger), "blob", "left_anti").select("doc.*"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share; a document that the mix uses several times comes as so many rows."""
    uses, _ = mixed(stored(sized(docs, F.expr(WHOLE)), "sizes"))
    return (uses.where("uses > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int"))))
            .select("doc.*"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: its token ids, and the proof by decoding that nothing was lost."""
    in_small_batches(spark)
    return encoding_digests(docs, "ids")


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("secret scans", without_secrets),
    ("mixing sources", weighted_mix),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
