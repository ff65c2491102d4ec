"""Corpus table loading and the input cleaning rules shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources.tables import table_path

FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` per key.

    The keys are checked for duplicates first, so the other columns are never shuffled when the
    keys are already unique.
    """
    df = df.filter(F.isnotnull(key))
    if df.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").isEmpty():
        return df
    row = F.struct("*")
    packed = df.select(
        key, F.struct(order_by, F.to_json(row)).alias("order"), row.alias("row")
    )
    return (
        packed.groupBy(key).agg(F.max_by("row", "order").alias("row")).select("row.*")
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return one cleaned (doc_id, text) row per document, the input to every document operator.

    Rows with a null doc_id are dropped, and rows are deduplicated by doc_id, keeping the text that
    sorts last. Null text becomes an empty string and invalid UTF-8 is replaced with U+FFFD. All
    other columns are ignored, regardless of their names.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return deduplicate_by_key(texts, "doc_id", "text").withColumn(
        "text", clean_text("text")
    )


def join_texts(texts: DataFrame, metadata: DataFrame, how: str = "inner") -> DataFrame:
    """Join texts on doc_id with a narrow table that has at most one row per document.

    That table grows with the corpus, so it is not broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    return texts.join(metadata.hint("shuffle_hash"), "doc_id", how)


def clean_text(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0
