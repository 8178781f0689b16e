"""Training corpus pipeline: toxicity filtering, quality filtering, near-deduplication and packing.

Each stage consumes the output of the previous one. The first three return the retained documents
with all input columns, regardless of their names. Empty input produces empty output. Both filters
are trained on the labelled documents in the source directory.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.cluster import scratch
from starmart.llm.jobs import packing_manifest, read_table
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import drop_low_quality, fit_quality
from starmart.llm.toxicity import drop_toxic, fit_toxicity
from starmart.runtime.workspace import drop_materialized, materialize


def _read_docs_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability above 0.5. Null and empty texts count as non-toxic."""
    return drop_toxic(docs, fit_toxicity(*_read_docs_and_labels(spark, sf_dir)))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality rules or tree model, including null and empty texts."""
    return drop_low_quality(docs, fit_quality(*_read_docs_and_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text yields a single separator."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and dropped once the next
    stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        with scratch():
            docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
