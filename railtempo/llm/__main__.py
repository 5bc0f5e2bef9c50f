"""Command-line entry point: `python -m railtempo.llm <job> --input <table> --output <new directory>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.llm import queries
from railtempo.llm.embedding_duplicates import cluster_embeddings
from railtempo.llm.main_text import extract_main_text
from railtempo.llm.mixing import mix_documents
from railtempo.llm.near_duplicates import drop_near_duplicates
from railtempo.llm.odd_sketches import SimilarityConfig
from railtempo.llm.quality import filter_by_quality
from railtempo.llm.sentence_pieces import encode_pieces
from railtempo.llm.sharding import assign_shards, build_group_edges, write_shards
from railtempo.llm.substrings import remove_repeated_passages
from railtempo.llm.token_counts import apply_edits, count_tokens
from railtempo.llm.token_files import write_token_files
from railtempo.session import Settings, build_session

# Maps each job to its description and option defaults. An option without a default is a required path.
JOBS = {
    "extract": ("the main text of pages", {}),
    "filter": (
        "the documents that the quality rules keep",
        {"labels": None, "stratum": "lang"},
    ),
    "dedup": (
        "one document of each group of near copies",
        {"shingle-words": 5, "threshold": 0.8},
    ),
    "dedup-vectors": (
        "the groups of near-duplicate embeddings",
        {"threshold": queries.MIN_COSINE},
    ),
    "cut-repeats": (
        "the documents without their repeated passages",
        {"window-words": queries.WINDOW_WORDS},
    ),
    "mix": (
        "a mix of the sources",
        {"weights": None, "budget-share": 1.0, "max-epochs": 2, "seed": 0},
    ),
    "shard": ("even shards with equal texts together", {"shards": queries.NUM_SHARDS}),
    "count": ("token counts with their trees", {"ranks": None}),
    "edit": (
        "counted documents after a table of edits",
        {"ranks": None, "edits": None},
    ),
    "encode": ("SentencePiece ids", {"model": None}),
    "pack": (
        "Arrow files of token sequences",
        {"tokenizer": None, "end-id": queries.END_ID, "sequence-length": 2048},
    ),
}


def _run_job(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    read_parquet = df.sparkSession.read.parquet
    jobs = {
        "extract": lambda: extract_main_text(df).drop("html"),
        "filter": lambda: filter_by_quality(
            df, read_parquet(options.labels), options.stratum
        ),
        "dedup": lambda: drop_near_duplicates(
            df, SimilarityConfig(options.shingle_words, options.threshold)
        ),
        "dedup-vectors": lambda: cluster_embeddings(df, options.threshold),
        "cut-repeats": lambda: remove_repeated_passages(df, options.window_words),
        "mix": lambda: mix_documents(
            df,
            read_parquet(options.weights),
            options.budget_share,
            options.max_epochs,
            options.seed,
        ),
        "count": lambda: count_tokens(df, options.ranks),
        "edit": lambda: apply_edits(df, read_parquet(options.edits), options.ranks),
        "encode": lambda: encode_pieces(df, options.model).drop("text"),
    }
    return jobs[options.job]()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job on a Parquet table. The output directory must not already exist."""
    parser = argparse.ArgumentParser(
        prog="railtempo.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (description, job_defaults) in JOBS.items():
        job_parser = subparsers.add_parser(name, help=f"write {description}")
        for option, default in {"input": None, "output": None, **job_defaults}.items():
            option_type = str if default is None else type(default)
            job_parser.add_argument(
                f"--{option}",
                type=option_type,
                default=default,
                required=default is None,
            )
    options = parser.parse_args(argv)

    df = (spark or build_session(Settings.from_environment())).read.parquet(
        options.input
    )
    if options.job == "pack":
        write_token_files(
            df,
            options.output,
            options.tokenizer,
            options.end_id,
            options.sequence_length,
        )
    elif options.job == "shard":
        write_shards(
            assign_shards(df, build_group_edges(df, F.md5("text")), options.shards),
            options.output,
        )
    else:
        _run_job(df, options).write.parquet(options.output)


if __name__ == "__main__":
    main()
