"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet``
(item_id, text) and ``embeddings.parquet`` (vec_id, embedding). Each job reads only what it needs.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import (
    decontamination,
    mixing,
    passages,
    pseudonyms,
    sharding,
    simhash,
    tokens,
)
from loanbook.llm.language import LanguageModel
from loanbook.llm.license_notices import UNKNOWN
from loanbook.llm.licenses import LicenseModel
from loanbook.llm.neighbours import IndexSettings, VectorIndex
from loanbook.workspace import new_scratch_path

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
SECRET_KEY_CONF = "spark.loanbook.pseudonyms.secret"
TRIAL_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout excluded from language model training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        table(spark, data_dir), SHINGLE_WORDS, HAMMING_RADIUS
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``every``."""
    vectors = table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors, IndexSettings(k=k))
    neighbours = index.search(vectors.filter(F.col("vec_id") % every == 0))
    return neighbours.withColumn("index_recall", F.lit(index.recall))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its coverage."""
    items = decontamination.split_items(table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(table(spark, data_dir), items)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the earliest, and return the texts and removed spans."""
    deduplicated = passages.remove_repeated_passages(
        table(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.withColumn("removed_chars", removed_chars.cast("long"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each text's bytes and tokens, and the characters that fit within ``limit`` tokens.

    The vocabulary defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.with_prefix_counts(table(spark, data_dir), tokenizer_file).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        tokens.token_count().alias("n_tokens"),
        (tokens.token_count() > limit).alias("over_limit"),
        tokens.max_prefix_length(limit).alias("chars_within_limit"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms and report the types of value replaced.

    The key is read from the ``spark.loanbook.pseudonyms.secret`` config. If it is unset, a
    publicly known key is used, which is suitable for trial runs only.
    """
    if not (key := spark.conf.get(SECRET_KEY_CONF, None)):
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_KEY_CONF
        )
    docs = table(spark, data_dir).select("doc_id", "text")
    pseudonymised = pseudonyms.pseudonymise(docs, key or TRIAL_KEY)
    return pseudonymised.withColumn("n_replaced", F.size("replaced"))


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shards: int = NUM_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write the documents in random order to equal-sized shards and return a row-level manifest.

    ``law`` records that shards are balanced by row count. ``grown_shard`` is null because adding
    a shard would move rows between all shards. ``out_dir`` defaults to a scratch directory.
    """
    output_path = out_dir or new_scratch_path(spark)
    return sharding.write_shards(
        table(spark, data_dir), output_path, shards, seed
    ).select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's licence notices and confirmed families (comma-joined in ``license``)."""
    docs = table(spark, data_dir).select("doc_id", "text")
    license_names = F.when(
        F.size("licenses") > 0, F.array_join("licenses", ", ")
    ).otherwise(UNKNOWN)
    scanned = LicenseModel.train(docs).scan(docs)
    return scanned.select(
        "doc_id", license_names.alias("license"), "licenses", "notices"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the labels."""
    docs = table(spark, data_dir)
    predictions = LanguageModel.train(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: dict | None = None
) -> DataFrame:
    """Return the word count sampled per document in a corpus-sized mix, capped at three copies.

    ``weights`` maps source names to weights. By default, the sorted sources cycle through 5, 2, 1.
    """
    plan = mixing.plan_mix(table(spark, data_dir), weights or SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
