"""Language identification with a byte-level convolutional network.

The network is trained on a bounded, class-balanced sample of labelled excerpts drawn by Spark. At
inference, tasks split each text into windows, classify them in batches and average the
probabilities. Only the sample is shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.batches import map_texts
from loanbook.llm.byte_cnn import PAD_BYTE, WINDOW_BYTES, ByteCnn
from loanbook.llm.expressions import array_literal, sanitise_text
from loanbook.llm.rows import hash_uniform

UNDETERMINED = "und"
EXCERPTS_PER_TEXT = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a trained network and the language label for each of its outputs."""

    languages: tuple[str, ...]
    network: ByteCnn

    @classmethod
    def train(
        cls,
        labelled_docs: DataFrame,
        sample_texts: int = 8_000,
        num_filters: int = 16,
        steps: int = 600,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang`` only, skipping rows with no language or no letters.

        Samples at most ``sample_texts`` distinct texts, with an equal quota per language, and takes
        ``EXCERPTS_PER_TEXT`` windows from each. Increase ``num_filters`` and ``steps`` for dozens
        of languages. With no training data, the model predicts ``und`` for every text.
        """
        sample = _excerpts(labelled_docs, sample_texts, seed).toArrow()
        sample = sample.sort_by(
            [("lang", "ascending"), ("excerpt", "ascending")]
        ).to_pydict()
        lang_to_id = {lang: i for i, lang in enumerate(dict.fromkeys(sample["lang"]))}
        network = ByteCnn(len(lang_to_id), num_filters, seed)
        if lang_to_id:
            windows = np.stack(
                [_to_byte_windows(excerpt)[0] for excerpt in sample["excerpt"]]
            )
            network.fit(
                windows,
                np.array([lang_to_id[lang] for lang in sample["lang"]]),
                steps,
                seed,
            )
        return cls(tuple(lang_to_id), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability, ``score``, predicted from ``text`` only.

        Probabilities are averaged over all windows, weighted by length. A text that is null or has
        no letters gets ``und`` with score 0. Ties go to the language that sorts first.
        """
        prediction = self._prediction()
        return docs.withColumns(
            {"lang_pred": prediction.lang, "score": prediction.score}
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows identified as one of ``languages`` (default: any trained language)."""
        allowed = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }

        def passes_filter(texts: list[str]) -> list[bool]:
            return [
                lang in allowed and score >= min_score
                for lang, score in self._predict(texts)
            ]

        return docs.filter(map_texts(passes_filter, "boolean"))

    def _prediction(self) -> Column:
        return map_texts(self._predict, "struct<lang: string, score: double>")

    def _predict(self, texts: list[str]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if not (valid_indices and self.languages):
            return predictions
        windows_by_text = [_to_byte_windows(texts[i]) for i in valid_indices]
        windows = np.concatenate(windows_by_text)
        lengths = (windows != PAD_BYTE).sum(axis=1, keepdims=True)
        offsets = np.cumsum([0, *map(len, windows_by_text[:-1])])
        weighted_sums = np.add.reduceat(
            self.network.probabilities(windows) * lengths, offsets
        )
        scores = weighted_sums.max(axis=1) / weighted_sums.sum(axis=1)
        for i, lang_id, score in zip(
            valid_indices, weighted_sums.argmax(axis=1), scores.tolist()
        ):
            predictions[i] = self.languages[lang_id], score
        return predictions


def _excerpts(labelled_docs: DataFrame, sample_texts: int, seed: int) -> DataFrame:
    """Sample texts per language by hash and return evenly spaced ``(lang, excerpt)`` rows."""
    docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    )
    docs = docs.filter(F.col("lang").isNotNull())
    lang_counts = docs.groupBy("lang").count().limit(sample_texts + 1).collect()
    if len(lang_counts) > sample_texts:
        raise ValueError(
            f"there are more languages than the {sample_texts} texts to be sampled"
        )
    quota = sample_texts // max(len(lang_counts), 1)
    fractions = [
        {"lang": lang, "share": 2 * quota / count} for lang, count in lang_counts
    ]
    fraction_by_lang = F.map_from_entries(
        array_literal(fractions, "array<struct<lang: string, share: double>>")
    )

    stride = (
        F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(0)) / EXCERPTS_PER_TEXT
    )
    starts = [(stride * i).cast("int") + 1 for i in range(EXCERPTS_PER_TEXT)]
    excerpts = F.array(*(F.substring("text", start, WINDOW_BYTES) for start in starts))
    return (
        docs.withColumn("draw", hash_uniform(seed, F.col("text")))
        .filter(
            (F.col("draw") < fraction_by_lang[F.col("lang")])
            & F.col("text").rlike(r"\p{L}")
        )
        .select("lang", "draw", excerpts.alias("excerpts"))
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
        .select("lang", F.explode("excerpts").alias("excerpt"))
    )


def _to_byte_windows(text: str) -> np.ndarray:
    """Lowercase the text, wrap it in spaces and split it into byte windows, padding the last."""
    data = f" {text.lower()} ".encode()
    data += bytes([PAD_BYTE]) * (-len(data) % WINDOW_BYTES)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES)
