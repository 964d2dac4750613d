"""Prepare a training corpus: filter toxic documents, deduplicate, decontaminate, redact secrets, and mix sources.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. All stages but the last
preserve the document schema. Null and empty texts pass every filter, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cardwarden.llm.decontamination import drop_contaminated
from cardwarden.llm.jaccard import drop_near_duplicates
from cardwarden.llm.queries import plan_source_mix, table, train_toxicity_model
from cardwarden.llm.secret_scan import REDACTED, redact_secrets, train_tagger
from cardwarden.llm.toxicity import drop_toxic
from cardwarden.plans.scratch import RollingScratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the dataset's labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates, and a single row per ID."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``, if present, for redacted texts. Drops no documents."""
    redacted = redact_secrets(docs, train_tagger(docs))
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return (
        redacted.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, returning one row per sampled copy with its ``epoch``."""
    mix, _ = plan_source_mix(docs)
    return mix.sample(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet for the next stage to read."""
    docs = table(spark, sf_dir, "documents")
    scratch = RollingScratch("corpus")
    for _, stage in STAGES:
        docs = scratch.advance(stage(spark, docs, sf_dir))
    return docs
