"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document is included at least twice. For the
remaining 0.4, each document gets an inclusion probability and is ranked by the odds of a random
draw divided by its inclusion odds. The sample is a prefix of that ranking. Sample sizes and targets
are both measured in words, so a source misses its target by at most half a document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.expressions import array_literal, sanitise_text
from loanbook.llm.rows import (
    explode_repeats,
    pack_distinct_rows,
    row_digest,
    hash_uniform,
)
from loanbook.operators.joins import lookup_join
from loanbook.operators.scans import count_before, scan, sum_before
from loanbook.workspace import materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample. ``docs`` must have a ``source`` column.

    The result has ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies``, the sampled word count ``taken``, and the row's ``digest``.

    The total target is ``budget`` times the corpus word count. ``weights`` is either a mapping from
    source to weight (0 if missing) or a sequence assigned round-robin to the sources in code point
    order, nulls last. Each target is capped at ``max_copies`` times its source's size, and the
    excess is redistributed to the other sources.

    Within a source, inclusion probabilities are proportional to ``priority``, such as a quality
    score. The default, ``ln(1 + size)``, favours full documents over fragments. Rows with a null
    or non-positive priority are sampled last.

    A null source is treated as a separate source. Texts that are null or have no words are never
    sampled. Duplicate rows are sampled independently. The result is deterministic for the same
    rows and ``seed``.
    """
    doc_stats = docs.select(
        row_digest(docs).alias("digest"),
        "doc_id",
        F.struct(F.isnull("source").alias("unnamed"), "source").alias("origin"),
        F.regexp_count(sanitise_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.lit(priority).cast("double").alias("priority"),
    )
    distinct_docs = materialize_as_parquet(
        doc_stats.groupBy(*doc_stats.columns).agg(F.count("*").alias("repeats"))
    )
    size = F.col("size")
    input_priority = F.nanvl("priority", F.lit(0.0))
    effective_priority = (
        F.log1p(size) if priority is None else F.greatest(input_priority, F.lit(0.0))
    )
    distinct_docs = distinct_docs.withColumn("priority", effective_priority)

    word_count = size * F.col("repeats")
    # Decimal sums are order-independent, so reruns produce bit-identical results.
    priority_mass = F.sum(
        (word_count * F.col("priority")).try_cast("decimal(38,12)")
    ).cast("double")
    sources = distinct_docs.groupBy("origin").agg(
        F.sum(word_count).alias("source_size"), priority_mass.alias("mass")
    )
    targets = _allocate_targets(
        materialize_as_parquet(sources), weights, budget, max_copies
    )
    with_targets = lookup_join(
        explode_repeats(distinct_docs),
        targets,
        "origin",
        spread_by="digest",
        probe=distinct_docs,
    )

    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - base_copies * F.col("source_size")
    inclusion_prob = F.try_divide(remainder * F.col("priority"), F.col("mass"))
    draw = hash_uniform(seed, F.col("digest"), F.col("occurrence"))
    ranked = with_targets.withColumns(
        {"rank": pareto_rank(draw, inclusion_prob), "draw": draw}
    )
    ranked = scan(
        ranked, ["origin"], ["rank", "draw", "digest"], ahead=sum_before("size")
    )
    is_sampled = F.col("ahead") + size / 2 < remainder
    copies = F.when(size > 0, base_copies + is_sampled.cast("long")).otherwise(0)
    return ranked.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * size).alias("taken"),
        "digest",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies."""
    copies = (
        plan.filter(F.col("copies") > 0)
        .groupBy("digest")
        .agg(F.sum("copies").alias("repeats"))
    )
    sampled_docs = (
        pack_distinct_rows(docs)
        .drop("repeats")
        .join(materialize_as_parquet(copies), "digest")
    )
    return explode_repeats(sampled_docs).select("row.*")


def pareto_rank(draw: Column, inclusion_prob: Column) -> Column:
    """Return a sort key in [0, 1] that orders by the odds ratio of ``draw`` to ``inclusion_prob``.

    An inclusion probability of 1 gives rank 0, and a probability of 0 or null gives rank 1.
    """
    prob = F.least(F.coalesce(inclusion_prob, F.lit(0.0)), F.lit(1.0))
    odds_numerator = draw * (1 - prob)
    odds_denominator = (1 - draw) * prob
    return odds_numerator / (odds_numerator + odds_denominator)


def _allocate_targets(
    sources: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling, in one ordered pass over all sources.

    Sources reach their cap in order of size divided by weight. For each source, assuming all
    earlier ones are capped gives a candidate number of words per unit of weight for the rest.
    The actual fill level is the maximum of these candidates.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    weighted = _with_weights(sources, weights).withColumn(
        "full_at", F.try_divide(size, weight)
    )
    weighted = materialize_as_parquet(weighted)
    total_words, total_weight = weighted.agg(F.sum(size), F.sum(weight)).first()
    prefix_sums = {"size_before": sum_before(size), "weight_before": sum_before(weight)}
    cumulative = scan(
        weighted.filter(weight > 0), [], ["full_at", "origin"], **prefix_sums
    )
    remaining_budget = F.lit(float(budget)) * (total_words or 0) - max_copies * F.col(
        "size_before"
    )
    (fill_level,) = cumulative.agg(
        F.max(remaining_budget / (F.lit(total_weight) - F.col("weight_before")))
    ).first()
    target = F.least((max_copies * size).cast("double"), weight * (fill_level or 0.0))
    return weighted.select("origin", "source_size", "mass", target.alias("target"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    weight_array = array_literal(values, "array<decimal(28,12)>")
    if isinstance(weights, Mapping):
        source_keys = array_literal(
            [{"source": name} for name in weights], "array<struct<source: string>>"
        )
        source_key = F.struct(F.col("origin.source").cast("string").alias("source"))
        weight = F.get(weight_array, F.array_position(source_keys, source_key) - 1)
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0)))
    indexed = scan(sources, [], ["origin"], place=count_before())
    return indexed.withColumn(
        "weight", F.get(weight_array, F.col("place") % len(values))
    )
