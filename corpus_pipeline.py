"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm import decontamination, jobs, mixing, sharding, simhash
from loanbook.llm.language import LanguageModel
from loanbook.workspace import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one known language.

    Documents without a ``lang`` label can still pass. If no document is labeled, the model has no
    training data and all documents are dropped.
    """
    return LanguageModel.train(docs.filter(~jobs.held_out())).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.HAMMING_RADIUS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    benchmark_items = decontamination.split_items(
        jobs.table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_leaks(docs, benchmark_items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a random ``shard`` and ``slot``, treating repeated rows independently."""
    return sharding.shuffle_into_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared Parquet."""
    docs = jobs.table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
