"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where docs is the previous stage's output and sf_dir is the
data directory containing the labels and the benchmark. All stages but the last return documents
with the same columns as their input. Every stage drops rows with a null doc_id, deduplicates by
doc_id (keeping the row with the greatest text), and treats null text as empty but leaves it null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.corpus import join_texts, deduplicate_by_key, read_corpus_table
from logtally.llm.decontamination import find_contamination
from logtally.llm.near_duplicates import cluster_near_duplicates
from logtally.llm.privacy import sanitise
from logtally.llm.queries import TOXICITY_THRESHOLD, packing_plan, toxicity_model
from logtally.llm.toxicity import score_toxicity
from logtally.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``."""
    scores = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return _exclude_rejected(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of exact and near duplicates."""
    return _exclude_rejected(docs, cluster_near_duplicates(docs).filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_rejected(docs, contamination.filter(F.size("hit_words") > 0))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, updating ``n_chars`` where the text changes."""
    masked = sanitise(docs).filter(F.size("spans") > 0).select("doc_id", "text")
    rows = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    updated = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return join_texts(rows, masked, "left").select(updated.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filters:
            previous_docs, docs = docs, workspace.keep(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return workspace.result(last_stage(spark, docs, sf_dir))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rows = deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    return join_texts(rows, rejected.select("doc_id"), "anti").select("row.*")
