"""Run one operator over the corpus tables of a folder, and save its full output as Parquet."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import queries
from logtally.llm.chat import format_conversations
from logtally.llm.corpus import read_corpus_table
from logtally.llm.decontamination import find_contamination
from logtally.llm.licenses import scan_licenses
from logtally.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from logtally.llm.privacy import sanitise
from logtally.llm.repeats import remove_repeats
from logtally.session import build_session
from logtally.sinks.folders import save_parquet


def _run_on_tables(
    operator: Callable, table_names: Sequence[str], spark: SparkSession, data_dir: str
):
    return operator(*(read_corpus_table(spark, data_dir, name) for name in table_names))


def _build_sequences(documents: DataFrame) -> DataFrame:
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents, queries.tokenizer_file()))
    )


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "format-chats": partial(_run_on_tables, format_conversations, ["conversations"]),
    "score-toxicity": queries.toxicity_scores,
    "remove-repeats": partial(_run_on_tables, remove_repeats, ["documents"]),
    "near-duplicates": queries.near_duplicates,
    "sanitise": partial(_run_on_tables, sanitise, ["documents"]),
    "find-contamination": partial(
        _run_on_tables, find_contamination, ["documents", "benchmark"]
    ),
    "pack": partial(_run_on_tables, _build_sequences, ["documents"]),
    "link-embeddings": queries.embedding_duplicates,
    "scan-licenses": partial(_run_on_tables, scan_licenses, ["documents"]),
    "score-quality": queries.quality_likeness,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logtally.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data-dir", required=True, help="holds documents.parquet and the others"
    )
    parser.add_argument("--output", required=True, help="the folder to write")
    args = parser.parse_args(argv)
    spark = build_session(f"logtally {args.job}")
    save_parquet(JOBS[args.job](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
