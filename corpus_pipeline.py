"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Handling of nulls, empty and long texts, ties and
duplicate rows follows the underlying operator, and empty input produces empty output.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from payledger.llm.decontamination import drop_contaminated
from payledger.llm.jaccard_join import drop_near_duplicates
from payledger.llm.line_dedup import drop_common_lines
from payledger.llm.packing import pack_sequences
from payledger.llm.quality_rules import drop_low_quality
from payledger.llm.tables import read_benchmark, read_documents
from payledger.llm.token_counts import count_tokens
from payledger.session import build_session
from payledger.sources.files import HadoopFiles
from payledger.sources.scratch import new_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all documents without text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Documents left empty are retained."""
    return drop_common_lines(docs, with_counts=False).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are benchmark text."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per document segment."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Write each stage's result to `folder/NAME.parquet`, and return the last one.

    Output is written to a staging path and renamed once complete. Stages whose output already
    exists are skipped, so an interrupted run resumes after its last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    fs = HadoopFiles(spark)
    for name, stage in STAGES:
        output_path = f"{folder}/{name}.parquet"
        if not fs.exists(output_path):
            staging_path = f"{folder}/unfinished-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing their output to the session's scratch directory."""
    return run_pipeline(spark, sf_dir, new_scratch_folder(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--to", required=True, help="folder for the tables of the stages"
    )
    options = parser.parse_args()
    run_pipeline(build_session(), options.data, options.to)
