"""Exact token counts for every prefix of a text, for byte-level BPE vocabularies.

:func:`with_prefix_counts` stores these counts as an array column. Totals, budgets and truncation
are then Spark expressions over that column, so the text is never re-encoded.

The counts are computed by dynamic programming (van Antwerpen and Neubeck, 2024). A token sequence
is the encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes. So
of all tokens ending at a position, exactly one can follow the last token of the preceding prefix,
and the count at that position is that prefix's count plus one.
"""

import codecs
import itertools
import json
import re
import sys
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

from loanbook.llm.batches import map_texts, find_run_starts

PREFIX_COUNTS_COLUMN = "prefix_tokens"
WORD_CACHE_SIZE = 1 << 19

# Suffixes that byte-level pre-tokenizers split into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
MAX_BMP_CODE_POINT = 0xFFFF
NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010ffff]")


def with_prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` is the token count of the first ``n`` characters.

    Each count matches what the ``tokenizers`` library returns for that prefix alone, without added
    tokens, truncation or padding; a special token in the text counts as one. Counts can decrease,
    for example when a letter completes a word. Null text is treated as empty and yields ``[0]``.
    Rows are processed independently, so ids and duplicates have no effect.

    ``tokenizer_file`` is read once and sent to the tasks. It must define a byte-level BPE model
    with the standard pre-tokenizer and no normaliser.
    """
    return docs.withColumn(
        PREFIX_COUNTS_COLUMN,
        map_texts(_load_prefix_counter(tokenizer_file), "array<int>"),
    )


def token_count(prefix_length: Column | None = None) -> Column:
    """Return the token count of the full text, or of its first ``prefix_length`` characters."""
    text_length = F.size(PREFIX_COUNTS_COLUMN) - 1
    return F.get(
        PREFIX_COUNTS_COLUMN,
        text_length if prefix_length is None else F.least(prefix_length, text_length),
    ).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = F.transform(
        PREFIX_COUNTS_COLUMN, lambda count, length: F.when(count <= budget, length)
    )
    return F.when(token_count() <= budget, F.size(PREFIX_COUNTS_COLUMN) - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens, preserving nulls."""
    return F.left("text", max_prefix_length(budget))


@dataclass
class _PrefixCounter:
    """Prefix token counter for text batches. Unpicklable state is built lazily in the task."""

    definition: str
    special: re.Pattern
    space_runs: re.Pattern
    basic_words: re.Pattern
    all_words: re.Pattern

    def __call__(self, texts: list[str]) -> pa.Array:
        counts = [self._counts(text) for text in texts]
        offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(counts))

    def _counts(self, text: str) -> np.ndarray:
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self.special.finditer(text):
            # A special token counts as ordinary text until the prefix includes all of it.
            end = match.end()
            counts[start:end] = counts[start] + self._ordinary_counts(
                text[start : end - 1]
            )
            counts[end] = counts[match.start()] + 1
            start = end
        counts[start:] = counts[start] + self._ordinary_counts(text[start:])
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        # BMP-only character classes match several times faster and cover most texts.
        pattern = self.all_words if NON_BMP_PATTERN.search(text) else self.basic_words
        words = pattern.findall(text)
        runs = list(self.space_runs.finditer(text))
        deltas = self._table.covering({*words, *(run[0] for run in runs)})
        counts = np.zeros(len(text) + 1, np.int32)
        counts[1:] = np.frombuffer(
            b"".join(map(deltas.__getitem__, words)), np.int16
        ).cumsum()
        # A whitespace run's last character goes to the next word, unless the prefix ends there.
        for run in runs:
            counts[run.end()] = (
                counts[run.start()] + np.frombuffer(deltas[run[0]], np.int16).sum()
            )
        return counts

    @cached_property
    def _table(self) -> "_StepTable":
        return _StepTable(Tokenizer.from_str(self.definition))


class _StepTable:
    """Per-character token count deltas for each word, stored as 16-bit integers.

    Words and token pairs are cached on first use. The caches are cleared when they grow too large.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode = tokenizer.model.tokenize
        extra_code_points = itertools.count(256)
        code_points = [
            byte if byte in PRINTABLE_BYTES else next(extra_code_points)
            for byte in range(255)
        ]
        # Byte 255 never occurs in UTF-8, so use it as a word separator that maps to an empty token.
        self._spelling = "".join(map(chr, [*code_points, 0]))
        self._vocabulary = ahocorasick.Automaton()
        self._vocabulary.add_word("\0", ("", -1, {}))
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._vocabulary.add_word(token, (token, -len(token), {}))
        self._vocabulary.make_automaton()
        self._steps, self._shared = {}, {}

    def covering(self, words: set[str]) -> dict[str, bytes]:
        """Return the full word-to-deltas cache after adding any missing ``words``."""
        if len(self._steps) > WORD_CACHE_SIZE:
            pair_caches = (pair_cache for *_, pair_cache in self._vocabulary.values())
            for memo in (self._steps, self._shared, *pair_caches):
                memo.clear()
        if uncached := words.difference(self._steps):
            self._learn(uncached)
        return self._steps

    def _learn(self, words: set[str]) -> None:
        data = b"\xff".join(map(str.encode, words)) + b"\xff"
        counts = self._counts_by_byte(
            codecs.charmap_decode(data, "strict", self._spelling)[0]
        )
        is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        deltas = np.diff(np.fromiter(counts, np.int32, len(data))[is_char_start])
        packed = deltas.astype(np.int16).tobytes()
        start = 0
        for word in words:
            word_deltas = packed[start : start + 2 * len(word)]
            # Many words have identical deltas. Interning them keeps them in the CPU cache.
            self._steps[word] = self._shared.setdefault(word_deltas, word_deltas)
            start += len(word_deltas) + 2
        for word in words.intersection(CONTRACTIONS):
            if len(word) == 3:
                # A truncated contraction splits into two words: the apostrophe and a letter.
                total = np.frombuffer(self._steps[word], np.int16).sum()
                self._steps[word] = np.int16([1, 1, total - 2]).tobytes()

    def _counts_by_byte(self, byte_level_text: str) -> list[int]:
        last_tokens, counts, resolved_end = [""], [0], -1
        for end, entry in self._vocabulary.iter(byte_level_text):
            if end > resolved_end:
                token, offset, pair_cache = entry
                prev_token = last_tokens[offset]
                if (is_valid_pair := pair_cache.get(prev_token)) is None:
                    encoded = [
                        subword.value for subword in self._encode(prev_token + token)
                    ]
                    is_valid_pair = pair_cache[prev_token] = encoded == list(
                        filter(None, (prev_token, token))
                    )
                if is_valid_pair:
                    counts.append(counts[offset] + 1)
                    last_tokens.append(token)
                    resolved_end = end
        return counts


def _load_prefix_counter(tokenizer_file: str) -> _PrefixCounter:
    serialised = Tokenizer.from_file(tokenizer_file).to_str()
    definition = json.loads(serialised)
    if not _is_plain_byte_bpe(definition):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    special_tokens = sorted(
        (token["content"] for token in definition["added_tokens"]), key=len
    )
    space = _character_class(r"\s", MAX_BMP_CODE_POINT)
    return _PrefixCounter(
        serialised,
        special=re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        ),
        space_runs=re.compile(f"[{space}][{space}]+"),
        basic_words=_word_pattern(MAX_BMP_CODE_POINT),
        all_words=_word_pattern(sys.maxunicode),
    )


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and definition["normalizer"] is None
        and (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _word_pattern(max_code_point: int) -> re.Pattern:
    """Build the ``tokenizers`` pre-tokenization regex for code points up to ``max_code_point``."""
    letter, number, space = (
        _character_class(c, max_code_point) for c in (r"\p{L}", r"\p{N}", r"\s")
    )
    run_patterns = [
        f" ?[{letter}]+",
        f" ?[{number}]+",
        f" ?[^{space}{letter}{number}]+",
    ]
    return re.compile(
        "|".join(
            [*CONTRACTIONS, *run_patterns, f"[{space}]+(?![^{space}])", f"[{space}]+"]
        )
    )


def _character_class(name: str, max_code_point: int) -> str:
    ranges = [
        (low, min(high, max_code_point))
        for low, high in _code_point_ranges(name)
        if low <= max_code_point
    ]
    return "".join(f"\\U{low:08x}-\\U{high:08x}" for low, high in ranges)


@cache
def _code_point_ranges(name: str) -> list[tuple[int, int]]:
    """Return a character class's ranges using the ``tokenizers`` Unicode version, not Python's."""
    class_filter = normalizers.Replace(Regex(f"[^{name}]+"), "")
    all_code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    chunks = (
        chunk.tobytes().decode("utf-32-le")
        for chunk in np.array_split(all_code_points, 64)
    )
    matching_chars = "".join(map(class_filter.normalize_str, chunks))
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")
    runs = np.split(
        code_points, find_run_starts(code_points - np.arange(len(code_points)))[1:]
    )
    return [(int(run[0]), int(run[-1])) for run in runs]
