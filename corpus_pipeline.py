"""Build a training mix from raw documents: language filter, deduplication, decontamination, mixing.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained documents with their columns.
Each result is materialized before the next stage, so executor loss does not recompute earlier ones.
Null, empty and duplicate rows are handled as documented by each operator, columns of any name pass
through, and an empty input produces an empty mix.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from medalake.llm.decontamination import drop_contaminated
from medalake.llm.exact_dedup import drop_exact_duplicates
from medalake.llm.jaccard import drop_near_duplicates
from medalake.llm.language import filter_by_language_confidence, train_language_model
from medalake.llm.mixing import explode_epochs
from medalake.llm.queries import build_standard_mix
from medalake.session import application_session
from medalake.sources.dataset import Dataset
from medalake.workspace import materialize, release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    A document does not need its own label. Null texts and texts with no letters are dropped.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the dataset's benchmark."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its ``epoch`` and allocation."""
    return explode_epochs(build_standard_mix(docs))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_overlaps),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents to build the training mix."""
    docs = source_df = Dataset(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new Parquet folder for the mix")
    args = parser.parse_args()
    run(application_session(), args.data).write.parquet(args.out)
