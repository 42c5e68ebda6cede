"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix sources.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of corpus tables, and
returns the retained documents. Every stage processes texts without truncation, passes extra columns
through unchanged regardless of their names, and returns an empty DataFrame for empty input.

`run` writes each stage's output to shared storage before the next stage reads it, so losing an
executor recomputes at most part of one stage. A stage's input and temporary tables are deleted once
its output is written.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trendmill.llm.decontamination import decontaminate
from trendmill.llm.line_chunks import drop_repeated_chunks
from trendmill.llm.mixing import with_mixing_profile, with_selection
from trendmill.llm.near_duplicates import drop_near_duplicates
from trendmill.llm.quality_rules import drop_rejected, learn_rules
from trendmill.llm.tables import read_corpus_table
from trendmill.session import build_session, temporary_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from `labels`.

    Null and empty texts fail the minimum word count. Duplicate rows are kept or dropped together.
    """
    return drop_rejected(
        docs, learn_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages across the corpus and drop documents that become empty.

    Each passage is kept in the document with the lowest id (nulls last). Null and empty texts are
    unchanged, and identical rows do not cause passages to be removed from each other.
    """
    return drop_repeated_chunks(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of duplicate rows and exact or near-duplicate texts.

    Texts with lines removed are also compared using their original version in `documents`, so the
    remainder of a near duplicate is dropped too. Null and empty texts form a single cluster. Rows
    with a null id are always kept.
    """
    return drop_near_duplicates(
        docs, uncut=read_corpus_table(spark, sf_dir, "documents")
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by `benchmark` and remove matching passages from the rest.

    Null and empty texts never match and are kept. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix.

    Sets `probability` and `target_gap`, and adds `n_tokens` and `topic` if missing. A null source,
    language or topic is treated as a regular value. Texts with no tokens are never sampled, and
    duplicate rows are sampled together or not at all.
    """
    return with_selection(with_mixing_profile(docs)).filter("selected").drop("selected")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`. Empty input produces an empty mix."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    if not num_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with temporary_tables(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Make a training mix from raw documents."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
