"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams is trained on known notices,
augmented with word dropout and prepended prose. A bounded sample of corpus paragraphs supplies the
unknown class. Probabilities are calibrated on held-out examples. A prediction is confirmed if the
paragraph contains nearly all bigrams of one of that family's notices, or a grant phrase that names
the licence.

The fitted model is a native Spark expression, so scanning needs no Python UDF and no shuffle.
"""

from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.expressions import array_literal, let, sanitise_text
from loanbook.llm.license_notices import UNKNOWN, grant_pattern, labelled_notices
from loanbook.llm.rows import bounded_sample, hash_uniform
from loanbook.workspace import materialize_as_parquet

# A line starting with a lowercase letter, after any comment markers, continues the previous line.
PARAGRAPH_BREAK = r"\n(?![ \t#*/]*\p{Ll})"
WORD_PATTERN = r"[\p{L}\p{N}]+"
PARAGRAPHS_PER_TEXT = 4
VARIANTS_PER_NOTICE = 10
WORD_DROPOUT_RATE = 0.1
HOLDOUT_FRACTION = 0.2
TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Per-family hashed n-gram weights, biases and template bigrams; class 0 is unknown."""

    families: list[str]
    weights: dict[int, list[float]]
    biases: list[float]
    templates: list[list[list[int]]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        notices: list[dict[str, str]] | None = None,
        sample_texts: int = 1_000,
        seed: int = 0,
    ) -> "LicenseModel":
        """Fit and calibrate a model on ``notices``, each with a ``family`` and a ``text``.

        ``notices`` defaults to those in :mod:`loanbook.llm.license_notices`. Negative examples are
        sampled from at most ``sample_texts`` rows of ``docs``, ``PARAGRAPHS_PER_TEXT`` paragraphs
        from each, excluding any that resemble a notice. ``docs`` may be empty.
        """
        notices = notices or labelled_notices()
        families = [
            UNKNOWN,
            *sorted({notice["family"] for notice in notices} - {UNKNOWN}),
        ]
        rows = [
            {"label": families.index(n["family"]), "text": n["text"]} for n in notices
        ]
        inline_rows = F.inline(
            array_literal(rows, "array<struct<label: int, text: string>>")
        )
        known_notices = docs.sparkSession.range(1, numPartitions=1).select(inline_rows)
        known_notices = known_notices.select(
            "label", _word_hashes(F.lower("text")).alias("words")
        )

        vocabulary = set()
        templates = [[] for _ in families]
        for label, words, bigrams in known_notices.withColumn(
            "pairs", _bigram_hashes(F.col("words"))
        ).collect():
            vocabulary.update(words, bigrams)
            if label and bigrams:
                templates[label].append(sorted(set(bigrams)))
        examples = _build_training_examples(
            known_notices,
            _sample_negative_paragraphs(docs, templates, sample_texts, seed),
            seed,
        )
        is_held_out = F.col("draw") < HOLDOUT_FRACTION
        weights, biases = _fit_logistic_regression(
            examples.filter(~is_held_out), sorted(vocabulary), len(families)
        )
        return cls(families, weights, biases, templates)._calibrated(
            examples.filter(is_held_out)
        )

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_similarity: float = 0.9
    ) -> DataFrame:
        """Add the ``notices`` detected in ``text`` and their confirmed families, ``licenses``.

        Every paragraph is classified, and counts as a notice if the known families have a combined
        probability of at least ``min_probability``. Each notice has a zero-based ``paragraph``
        index, the most likely ``family`` (ties broken by name), that family's ``probability`` and
        the ``similarity`` to its closest template. It is ``confirmed`` if the similarity is at
        least ``min_similarity`` or a sentence grants that licence by name, as in "available under
        the MIT License". In a paragraph that mentions licensing, such a grant counts as a notice
        regardless of probability. Null and empty texts have no notices. Rows are processed
        independently, so ids and duplicates do not affect the result.
        """
        family_names = array_literal(self.families, "array<string>")
        templates = array_literal(self.templates, "array<array<array<long>>>")
        grant_patterns = array_literal(
            [grant_pattern(family) for family in self.families], "array<string>"
        )

        def scan_paragraph(text: Column, index: Column) -> Column:
            return let(
                _word_hashes(text), lambda words: classify_paragraph(text, words, index)
            )

        def classify_paragraph(text: Column, words: Column, index: Column) -> Column:
            def build_notice(probs: Column) -> Column:
                family_probs = F.slice(probs, 2, len(self.families))
                label = F.array_position(family_probs, F.array_max(family_probs)).cast(
                    "int"
                )
                has_grant = _matches_grant(text, grant_patterns[label])
                notice = F.struct(
                    index.alias("paragraph"),
                    family_names[label].alias("family"),
                    F.array_max(family_probs).alias("probability"),
                    _template_similarity(words, templates[label]).alias("similarity"),
                    has_grant.alias("confirmed"),
                )
                has_explicit_grant = F.when(text.contains("licen"), has_grant)
                return F.when(
                    (1 - probs[0] >= min_probability) | has_explicit_grant, notice
                )

            return F.when(
                F.size(words) > 0,
                let(_softmax(self._logits(_ngram_hashes(words))), build_notice),
            )

        def build_output_row(candidates: Column) -> Column:
            notices = F.transform(
                candidates,
                lambda n: n.withField(
                    "confirmed", n.confirmed | (n.similarity >= min_similarity)
                ),
            )
            confirmed_families = F.filter(notices, lambda notice: notice.confirmed)[
                "family"
            ]
            row = F.col("row").withField("notices", notices)
            return row.withField(
                "licenses", F.sort_array(F.array_distinct(confirmed_families))
            )

        predictions = F.transform(_split_paragraphs("row.text"), scan_paragraph)
        rows = docs.select(F.struct("*").alias("row"))
        return rows.select(
            F.inline(
                F.transform(F.array(F.array_compact(predictions)), build_output_row)
            )
        )

    def _logits(self, ngrams: Column) -> Column:
        """Compute logits as the biases plus the weights of the distinct in-vocabulary n-grams."""
        # Spark map lookups are linear scans, so store the weights in an array-backed hash table.
        buckets = [[] for _ in range(4 * len(self.weights))]
        for ngram, weights in self.weights.items():
            buckets[ngram % len(buckets)].append({"gram": ngram, "weights": weights})
        hash_table = array_literal(
            buckets, "array<array<struct<gram: long, weights: array<double>>>>"
        )
        keys = array_literal(
            [[entry["gram"] for entry in bucket] for bucket in buckets],
            "array<array<long>>",
        )

        def add_weights(acc: Column, ngram: Column) -> Column:
            bucket = hash_table[F.pmod(ngram, F.lit(len(buckets))).cast("int")]
            weights = F.filter(bucket, lambda entry: entry.gram == ngram)[0].weights
            return F.zip_with(acc, weights, lambda a, b: a + b)

        def is_in_vocabulary(ngram: Column) -> Column:
            return F.array_contains(
                keys[F.pmod(ngram, F.lit(len(buckets))).cast("int")], ngram
            )

        features = F.array_distinct(F.filter(ngrams, is_in_vocabulary))
        return F.aggregate(
            features, array_literal(self.biases, "array<double>"), add_weights
        )

    def _calibrated(self, holdout: DataFrame) -> "LicenseModel":
        """Return a copy with the temperature and unknown-class shift that minimise log loss."""
        grid = [
            {"heat": t, "shift": s}
            for t, s in product(TEMPERATURES, UNKNOWN_LOGIT_SHIFTS)
        ]
        grid_rows = F.inline(
            array_literal(grid, "array<struct<heat: double, shift: double>>")
        )
        adjusted_logits = F.transform(
            "logits",
            lambda z, i: z / F.col("heat")
            + F.when(i == 0, F.col("shift")).otherwise(0),
        )
        loss = -F.log(_softmax(adjusted_logits)[F.col("label")] + 1e-12)
        best = (
            holdout.select("label", self._logits(F.col("grams")).alias("logits"))
            .select("*", grid_rows)
            .groupBy("heat", "shift")
            .agg(F.avg(loss).alias("loss"))
            .orderBy("loss", "heat", "shift")
            .first()
        )
        temperature, shift = (best.heat, best.shift) if best else (1.0, 0.0)
        weights = {
            ngram: [round(w / temperature, 6) for w in row]
            for ngram, row in self.weights.items()
        }
        biases = [
            bias / temperature + shift * (label == 0)
            for label, bias in enumerate(self.biases)
        ]
        return replace(
            self, weights=weights, biases=[round(bias, 6) for bias in biases]
        )


def _sample_negative_paragraphs(
    docs: DataFrame, templates: list, sample_texts: int, seed: int
) -> DataFrame:
    """Sample paragraphs dissimilar to all notices, as ``words`` with a zero-based ``number``."""
    hashed = F.transform(
        _split_paragraphs("text"), lambda p: F.struct(F.xxhash64(p), p.alias("text"))
    )
    selected = F.slice(F.sort_array(hashed)["text"], 1, PARAGRAPHS_PER_TEXT)
    sample = bounded_sample(docs.select("text"), sample_texts, seed)
    paragraphs = sample.select(
        F.explode(F.transform(selected, _word_hashes)).alias("words")
    )
    all_templates = array_literal(
        [bigrams for family in templates for bigrams in family], "array<array<long>>"
    )
    negatives = paragraphs.filter(
        _template_similarity(F.col("words"), all_templates) < 0.5
    )
    row_index = F.row_number().over(Window.orderBy(F.xxhash64("words"))) - 1
    return materialize_as_parquet(negatives.withColumn("number", row_index))


def _build_training_examples(
    known_notices: DataFrame, negatives: DataFrame, seed: int
) -> DataFrame:
    """Build ``(label, grams, draw)`` rows from the negatives and original and augmented notices.

    Augmentation drops words from a notice, prepends a negative paragraph, or both.
    """
    variant = F.col("variant")
    augmented = known_notices.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS_PER_NOTICE - 1)))
    )
    augmented = augmented.withColumn(
        "example", F.xxhash64(F.lit(seed), "words", variant)
    )
    words_after_dropout = F.filter(
        "words",
        lambda _, i: (variant < 6)
        | (hash_uniform(seed, F.col("example"), i) > WORD_DROPOUT_RATE),
    )
    prefix_index = F.when(
        variant % 2 == 1, F.pmod("example", F.lit(max(negatives.count(), 1)))
    )
    augmented = augmented.select(
        "label",
        "example",
        words_after_dropout.alias("notice"),
        prefix_index.alias("number"),
    )
    # Safe to broadcast: the number of negatives is bounded by the sample size.
    with_prefix = augmented.join(F.broadcast(negatives), "number", "left")
    words = F.coalesce(F.concat("words", "notice"), "notice")
    examples = with_prefix.select("label", "example", words.alias("words")).unionByName(
        negatives.select(
            F.lit(0).alias("label"), F.col("number").alias("example"), "words"
        )
    )
    draw = hash_uniform(seed, F.col("example")).alias("draw")
    examples = examples.select(
        "label", _ngram_hashes(F.col("words")).alias("grams"), draw
    )
    return materialize_as_parquet(examples.coalesce(1).sortWithinPartitions("draw"))


def _fit_logistic_regression(
    examples: DataFrame, vocabulary: list[int], num_classes: int
) -> tuple[dict, list[float]]:
    """Fit on binary n-gram features and return the weights by n-gram and the biases."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(ngram) for ngram in vocabulary], "grams", "features", binary=True
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    label = F.col("label").cast("double").alias("label", metadata=label_metadata)
    encoded = vectorizer.transform(
        examples.select(label, F.col("grams").cast("array<string>"))
    )
    model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(encoded)
    weights = model.coefficientMatrix.toArray().T.tolist()
    return dict(zip(vocabulary, weights)), model.interceptVector.toArray().tolist()


def _split_paragraphs(col_name: str) -> Column:
    return F.transform(
        F.split(sanitise_text(col_name), PARAGRAPH_BREAK), lambda text: F.lower(text)
    )


def _word_hashes(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _bigram_hashes(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda next_word, i: F.xxhash64(words[i], next_word))


def _ngram_hashes(words: Column) -> Column:
    return F.concat(words, _bigram_hashes(words))


def _template_similarity(words: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams contained in ``words``."""

    def compute_containment(bigrams: Column) -> Column:
        return F.transform(
            templates, lambda t: F.size(F.array_intersect(t, bigrams)) / F.size(t)
        )

    shared_bigrams = F.array_intersect(F.flatten(templates), _bigram_hashes(words))
    return F.coalesce(F.array_max(let(shared_bigrams, compute_containment)), F.lit(0.0))


def _matches_grant(text: Column, pattern: Column) -> Column:
    """Match the words and sentence terminators of ``text`` against ``pattern`` (false if null)."""
    tokens = F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}|[.!?](?=\s)"), 0)
    normalised_text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" . "))
    return F.coalesce(F.regexp_like(normalised_text, pattern), F.lit(False))


def _softmax(logits: Column) -> Column:
    def normalise(exps: Column) -> Column:
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(exps, lambda x: x / denominator)
        )

    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda z: F.exp(z - max_logit)),
        )

    return let(let(logits, exponentiate), normalise)
