"""Reading the text tables and keeping intermediate results on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from keyday.session import new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, instead of
    computing ``df`` again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session send at most ``rows`` rows at once to Python, as texts can be long.

    Spark's default of 10,000 rows takes memory in proportion in the executor and
    in each of its Python workers, which keep it between stages.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)
