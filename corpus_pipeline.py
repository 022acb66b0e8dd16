"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, mix sources and write token files.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents``, ``labels`` and ``benchmark`` (see :mod:`titlebridge.llm.queries`). Token files are
written to the new directory ``OUTPUT``. Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the
previous stage. All but the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm import toxicity
from titlebridge.llm.decontamination import drop_contaminated
from titlebridge.llm.mixing import mix
from titlebridge.llm.queries import source_weights, build_token_report
from titlebridge.llm.simhash import drop_near_duplicates
from titlebridge.llm.tables import read_table, settle


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the rows whose text it flags as toxic.

    Null text is treated as empty.
    """
    return toxicity.train(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest ID in each cluster.

    Texts with no words form a single cluster. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram or have a null ID. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights.

    A document appears once per epoch that samples it, trimmed to the sampled blocks. Null is treated as a separate
    source, duplicate rows count as separate documents, and texts with no words are dropped. If present, ``n_chars`` is
    assumed to be the text length and is recomputed.
    """
    mixed_df = mix(docs, source_weights).documents()
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates and nulls, to token files and return the location of each row.

    Files are written to ``folder``, or to a scratch directory by default.
    """
    return build_token_report(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = STAGES
    for _, stage in transform_stages:
        docs = settle(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, folder)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), *sys.argv[1:])
