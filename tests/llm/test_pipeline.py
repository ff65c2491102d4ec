"""End-to-end tests of the pipeline stages on sample documents with injected synthetic cases."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm.corpus import read_corpus_table
from logtally.workspace import materialize
from tests.llm.corpora import collect_by_id, make_corpus, empty_corpus, random_text


def test_each_stage_drops_expected_documents(spark, medium_dir):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 200) for _ in range(8)]
    benchmark_text = pq.read_table(Path(medium_dir, "benchmark.parquet"))["text"][
        0
    ].as_py()
    texts = [
        *clean_texts[:5],
        f"{clean_texts[5]} you stupid idiot, worthless moron, pathetic loser",
        clean_texts[0],
        f"{clean_texts[1]} with an added line",
        f"{clean_texts[6]} {benchmark_text}",
        f"{clean_texts[7]} somebody@mail.example",
    ]
    docs, texts_by_id = make_corpus(spark, texts)
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    dropped_ids_by_stage = {
        "toxicity": {5},
        "near_duplicates": {6, 7, -1},
        "decontamination": {8},
    }

    schema = docs.dtypes
    remaining_ids = set(texts_by_id)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, medium_dir))
        remaining_ids -= dropped_ids_by_stage.get(name, set())
        assert (docs.dtypes, collect_by_id(docs).keys()) == (
            schema,
            remaining_ids,
        ), name
    expected = texts_by_id | {9: f"{clean_texts[7]} [EMAIL]"}
    for doc_id, row in collect_by_id(docs).items():
        assert (row["text"], row["n_chars"]) == (
            expected[doc_id],
            len(expected[doc_id]),
        )
    assert collect_by_id(packing_stage(spark, docs, medium_dir)).keys() == remaining_ids


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    empty_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        empty_df = read_corpus_table(spark, small_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
