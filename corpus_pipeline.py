"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, including extra columns of any name. Every stage
handles texts of any length without truncation and returns an empty output for an empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.llm.execution import stage
from ballotstar.llm.line_dedup import drop_repeated_lines
from ballotstar.llm.mixing import mix_documents
from ballotstar.llm.near_dedup import drop_near_duplicates
from ballotstar.llm.packing import assemble_sequences
from ballotstar.llm.quality_rules import filter_by_quality
from ballotstar.llm.queries import read_table, plan_default_mixture, pack_with_defaults
from ballotstar.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, thresholds
    are inclusive, and duplicate rows and rows with a null id are evaluated like any other.
    """
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows, and drop documents left without words as a result.

    The occurrence with the lowest id is kept, with null ids ordered last. Null and empty texts pass
    through, duplicate rows get the same result, and ``n_chars`` is recomputed from the new text.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    The similarity threshold is inclusive. Null and empty texts and rows with a null id pass
    through, and rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their original id.

    A null source is ordered last when weights are assigned, and null and empty texts have size 0.
    Rows with the same id (null or not) and text are each counted and get the same number of copies.
    """
    return mix_documents(docs, plan_default_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per segment with its token ids.

    A null or empty text yields only the end token. Every row is packed, including duplicates and
    rows with a null id.
    """
    return pack_with_defaults(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the finished sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
