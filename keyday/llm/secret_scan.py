"""Secret scans over every version of every file, with a ledger of scanned blobs.

A version's text is addressed by its hash. The ledger keeps, for each blob and
each rule it was scanned with, the spans found; a later scan reads only pairs of
blob and rule that the ledger lacks. Findings reach all paths by the blob's hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyday.llm.tables import stored

SCHEMA = "blob string, rule string, kind string, spans array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern's matches whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with the rule, so that a changed rule scans every blob again."""
        return f"{self.kind}/{self.group}/{self.least}/{self.pattern}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # A run is matched whole, so a least length inside the pattern finds the same spans.
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def blob_of(text: Column) -> Column:
    """A text's address: the SHA-256 of its UTF-8 bytes; a null text is empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _pieces(text: Column, rule: Rule) -> Column:
    """The text as gaps and the matches after them: gap, match and group lengths; the last gap has no match."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern), F.length)
    found = F.arrays_zip(gaps.alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))
    kind = "array<struct<gap:int,match:int,value:int>>"
    none = F.array(F.struct(F.lit(0), F.lit(None).cast("int"), F.lit(None).cast("int"))).cast(kind)
    return F.when(text.rlike(rule.pattern), found.cast(kind)).otherwise(none)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> None:
    """Scan what the ledger lacks of the versions' texts and append it.

    ``ledger`` is a folder on shared storage, created by the first scan. Every
    blob gets a row per rule, with no spans if it is clean. Spans count code
    points and leave out the end.
    """
    spark = versions.sparkSession
    blobs = (versions.select(blob_of(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .dropDuplicates(["blob"]))
    if _exists(spark, ledger):
        done = read(spark, ledger).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        blobs = blobs.join(done, "blob", "left").where(
            F.col("done").isNull() | (F.size(F.array_except(F.array(*(F.lit(r.version) for r in rules)), "done")) > 0))
    else:
        blobs = blobs.withColumn("done", F.lit(None).cast("array<string>"))
    due = [F.when(~F.coalesce(F.array_contains("done", r.version), F.lit(False)),
                  F.struct(F.lit(r.version).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                           _pieces(F.col("text"), r).alias("pieces"))) for r in rules]
    ruled = blobs.select("blob", F.explode(F.array_compact(F.array(*due))).alias("at")).select("blob", "at.*")
    pieces = ruled.select("blob", "rule", "kind", "least", F.posexplode("pieces").alias("n", "piece"))
    match = F.col("piece.match")
    upto = F.sum(F.col("piece.gap").cast("long") + F.coalesce(match, F.lit(0))).over(
        Window.partitionBy("blob", "rule", "kind").orderBy("n"))
    spans = (pieces.withColumn("end", upto)
             .withColumn("span", F.when(F.col("piece.value") >= F.col("least"),
                                        F.struct((F.col("end") - match).alias("start"), F.col("end").alias("end")))))
    (spans.groupBy("blob", "rule", "kind").agg(F.sort_array(F.collect_list("span")).alias("spans"))
     .write.mode("append").parquet(ledger))


def _exists(spark, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read(spark, ledger: str) -> DataFrame:
    """The ledger's rows: blob, rule, kind, spans."""
    return spark.read.schema(SCHEMA).parquet(ledger)


def findings(spark, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Blobs with secrets under ``rules``: blob and found, its spans by start, then by the rules' order."""
    order = F.array_position(F.array(*(F.lit(r.version) for r in rules)), F.col("rule"))
    rows = read(spark, ledger).where(F.col("rule").isin([r.version for r in rules]) & (F.size("spans") > 0))
    found = F.transform("spans", lambda s: F.struct(s.start.alias("start"), F.col("order"), F.col("kind"), s.end.alias("end")))
    return (rows.withColumn("order", order).groupBy("blob")
            .agg(F.sort_array(F.flatten(F.collect_list(found))).alias("found")))


def with_findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Every version with ``secrets``, the array of its findings (empty if clean)."""
    found = stored(findings(versions.sparkSession, ledger, rules), "findings").withColumnRenamed("found", "secrets")
    own = [F.col(f"version.{c}") for c in versions.columns]
    empty = F.array().cast(found.schema["secrets"].dataType)
    return (versions.select(F.struct("*").alias("version"), blob_of(F.col(text)).alias("blob"))
            .join(found, "blob", "left").select(*own, F.coalesce("secrets", empty).alias("secrets")))
