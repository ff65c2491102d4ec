"""Summary reports that run each operator with default settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.corpus import is_held_out, join_texts, read_corpus_table
from logtally.llm.cross_entropy import cross_entropy_difference
from logtally.llm.decontamination import find_contamination
from logtally.llm.embeddings import link_embeddings
from logtally.llm.licenses import scan_licenses
from logtally.llm.near_duplicates import cluster_near_duplicates
from logtally.llm.packing import tokenize_into_pieces, pack_pieces
from logtally.llm.privacy import ENTITY_TYPES, TERM, sanitise
from logtally.llm.repeats import remove_repeats
from logtally.llm.shared_passages import find_shared_passages
from logtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate bytes removed from each document and a hash of the remaining text.

    Only repeats of at least 400 bytes are removed, which can miss a long passage of short words.
    ``n_shared_words`` covers those too: it counts the words in passages of over 50 words that also
    occur in another document, whether or not they were removed.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    report = remove_repeats(documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    passages = find_shared_passages(documents).select("doc_id", F.inline("passages"))
    n_words = F.sum(F.col("end") - F.col("start")).alias("n_shared_words")
    shared_word_counts = passages.groupBy("doc_id").agg(n_words)
    return join_texts(report, shared_word_counts, "left").fillna(0, "n_shared_words")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarize the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one retained per cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by type, and the spans of entities and disclosure terms."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_entities(entity_type: str) -> Column:
        return F.size(F.filter("spans.kind", lambda kind: kind == entity_type)).cast(
            "long"
        )

    entities = F.filter("spans", lambda span: span["kind"] != TERM)
    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_entities(kind.name).alias(f"n_{kind.name}") for kind in ENTITY_TYPES),
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path. The directory defaults to the TOKENIZER_DIR env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(directory, TOKENIZER_FILE)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(documents, tokenizer_file(tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2048-token sequences."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links at cosine similarity >= 0.9 and its connected component."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and their most restrictive category."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_licenses"),
        F.array_join("matches.license", ",").alias("licenses"),
        "category",
        F.array_min("matches.containment").alias("least_containment"),
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labeled high quality; lower scores mean more similar."""
    documents = read_corpus_table(spark, data_dir, "documents")
    high_quality_labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    target = join_texts(documents, high_quality_labels.filter(~is_held_out()), "semi")
    return cross_entropy_difference(documents, target).withColumn(
        "held_out", is_held_out()
    )
