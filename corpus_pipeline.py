"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing the labels
and the benchmark. Every stage except the last returns the retained documents with the same columns as its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from pacetally.llm.corpus import BENCHMARK, DOCUMENTS, temp_column_name, read_table
from pacetally.llm.decontamination import drop_contaminated
from pacetally.llm.line_templates import remove_recurring_lines
from pacetally.llm.near_duplicates import drop_near_duplicates
from pacetally.llm.packing import pack_documents
from pacetally.llm.queries import training_labels
from pacetally.llm.toxicity import drop_toxic, fit_toxicity
from pacetally.session import build_session
from pacetally.sources.scratch import Workspace


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, update ``n_chars``, and drop documents that become blank.

    Every line in a near-duplicate cluster recurs, so the first document keeps its lines to avoid losing the whole
    cluster. Texts that were already null or blank are left unchanged, and duplicate rows are kept.
    """
    removed_count_col = temp_column_name()
    has_removed_lines = col(removed_count_col) > 0
    stripped_df = remove_recurring_lines(
        docs, keep_first=True, count_column=removed_count_col
    )
    stripped_df = stripped_df.where(~has_removed_lines | col("text").rlike(r"\S"))
    return stripped_df.withColumn(
        "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    ).drop(removed_count_col)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster that shares 80% of its five-word shingles.

    Duplicate rows are reduced to one. Texts with no words and rows with no id are never clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts, empty texts and duplicate rows are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, returning one row per piece with its token ids and their checksum.

    A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet for the next stage.

    A stage's files are deleted once the next stage has been written. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.save(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a dataset's documents and write the packed pieces as Parquet."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
