"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lost too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from adtally.llm.tasks import with_arrow_columns
from adtally.llm.text import (
    TextBlock,
    byte_class,
    count_between,
    hash_spans,
    hash_ngrams,
    to_list_array,
    counts_to_offsets,
)

# Phrases common in legal notices, consent banners and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our",
    "sign up for our",
    "follow us on",
    "share this",
    "click here",
    "powered by",
    "lorem ipsum",
)
# Menu and button labels, matched only against a whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log in",
    "log out",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "learn more",
    "back to top",
    "skip to content",
    "add to cart",
)

_SYMBOLS = byte_class("#*$%&|<>")
_NOISE_MARKS = byte_class("#*$%&|<>!")
_SENTENCE_END_PATTERN = r"""[.!?…।؟]["'”’»)\]]*(\s|$)|[。！？]|:\s*$"""
_MENU_SEPARATOR_PATTERN = r"\s[|>»›·•]\s"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "lost_chars",
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    max_marks_per_word: float = 0.5
    max_menu_item_words: int = 3
    max_boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying metrics to each row, in one pass without a shuffle.

    A non-blank line is removed and counted under the first rule it violates:

    - navigation: it is a menu label, or three or more short items between separators such as ``|`` or ``»``;
    - boilerplate: it is short and contains a boilerplate phrase, or it duplicates an earlier line of the same text;
    - punctuation: it has no sentence-ending punctuation, or a high ratio of symbols and exclamation marks to words.

    ``base_failed`` flags texts that are too short or too repetitive, as measured by ``n_repeat_words``, the number
    of words covered by repeated n-grams. Any other text is kept unless the removed lines account for more than
    ``max_lost_percent`` of ``word_chars``, the number of code points in its words. All metrics are computed on the
    full original text.

    Null or empty text has counts of 0, is not kept and is returned unchanged as ``clean_text``. Rows are evaluated
    independently, so duplicate rows and null ids need no special handling. Other columns pass through unless they
    share a name with an output column. Empty input produces empty output.
    """
    schema = (
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + ", clean_text string"
    )
    metrics_df = with_arrow_columns(
        docs, partial(_compute_metrics, rules), schema, col("text")
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_max_lost = 100 * col("lost_chars") > rules.max_lost_percent * col(
        "word_chars"
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_max_lost,
    }
    return metrics_df.withColumns(
        {"clean_text": coalesce("clean_text", "text"), **flag_columns}
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> dict:
    """Compute per-text metrics. ``clean_text`` is null for unchanged texts to avoid sending them back to the JVM."""
    block = TextBlock(texts)
    starts, ends = block.words()
    line_offsets = np.concatenate([[0], np.flatnonzero(block.bytes == ord("\n")) + 1])
    lines = pc.split_pattern(texts.fill_null(""), "\n").flatten()
    line_rows = block.owners(line_offsets[:-1])

    def count_per_line(byte_table: bytes) -> np.ndarray:
        return count_between(np.flatnonzero(block.mask(byte_table)), line_offsets)

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(line_rows, line_values, len(block)).astype(np.int64)

    word_offsets = np.searchsorted(starts, line_offsets)
    n_words = np.diff(word_offsets)
    n_chars = np.diff(counts_to_offsets(ends - starts)[word_offsets]) - count_between(
        block.continuation_bytes(), line_offsets
    )
    is_duplicate = _is_duplicate_line(lines, line_rows) & (n_words > 0)

    is_navigation = _is_navigation(rules, lines, n_words)
    is_boilerplate = (
        is_duplicate | _has_boilerplate_phrase(rules, lines, n_words)
    ) & ~is_navigation
    has_bad_punctuation = (
        _is_badly_punctuated(rules, lines, n_words, count_per_line(_NOISE_MARKS))
        & ~is_navigation
        & ~is_boilerplate
    )
    is_removed = is_navigation | is_boilerplate | has_bad_punctuation
    is_unchanged = sum_per_text(is_removed) == 0
    output_mask = ~is_removed & ~is_unchanged[line_rows]
    output_lines = to_list_array(
        lines.filter(output_mask).cast(pa.string()),
        counts_to_offsets(sum_per_text(output_mask)),
        is_unchanged,
    )
    return {
        "n_words": sum_per_text(n_words),
        "word_chars": sum_per_text(n_chars),
        "n_symbols": sum_per_text(count_per_line(_SYMBOLS)),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": _count_repeated_ngram_words(
            block, starts, ends, rules.repeat_window
        ),
        "n_navigation_lines": sum_per_text(is_navigation),
        "n_boilerplate_lines": sum_per_text(is_boilerplate),
        "n_punctuation_lines": sum_per_text(has_bad_punctuation),
        "lost_chars": sum_per_text(n_chars * is_removed),
        "clean_text": pc.binary_join(output_lines, "\n"),
    }


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex that matches any of the phrases, or nothing if there are none."""
    return "(?i:" + "|".join(map(re.escape, phrases)) + ")" if phrases else r"[^\s\S]"


def _is_navigation(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR_PATTERN).to_numpy()
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_item_words * (n_separators + 1)
    )
    return is_menu | _matches_pattern(
        lines,
        rf"^[^\pL\pN]*{_build_phrase_pattern(rules.navigation_labels)}[^\pL\pN]*$",
    )


def _has_boilerplate_phrase(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray
) -> np.ndarray:
    is_short = n_words <= rules.max_boilerplate_words
    has_phrase = np.zeros(len(lines), bool)
    has_phrase[is_short] = _matches_pattern(
        lines.filter(is_short), _build_phrase_pattern(rules.boilerplate_phrases)
    )
    return has_phrase


def _is_badly_punctuated(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray, n_marks: np.ndarray
) -> np.ndarray:
    is_noisy = (n_marks > 1) & (n_marks > rules.max_marks_per_word * n_words)
    return (n_words > 0) & (is_noisy | ~_matches_pattern(lines, _SENTENCE_END_PATTERN))


def _is_duplicate_line(lines: pa.Array, line_rows: np.ndarray) -> np.ndarray:
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_rows << 32 | line_ids, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_ngram_words(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray, ngram_size: int
) -> np.ndarray:
    word_rows = block.owners(starts)
    ngram_hashes, ngram_starts = hash_ngrams(
        hash_spans(block.raw, starts, ends), word_rows, ngram_size
    )
    ngram_hashes += word_rows[ngram_starts].view(np.uint64)
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    repeated_starts = ngram_starts[
        np.concatenate(
            [sort_order[duplicate_indices], sort_order[duplicate_indices + 1]]
        )
    ]
    is_covered = np.zeros(len(starts), bool)
    for offset in range(ngram_size):
        is_covered[repeated_starts + offset] = True
    return np.bincount(word_rows[is_covered], minlength=len(block))
