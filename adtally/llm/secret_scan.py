"""Detect credentials with regex patterns and a likelihood-ratio model of random strings versus ordinary identifiers."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from adtally.llm.spans import Span, redact, with_findings
from adtally.llm.tasks import bounded_sample, with_arrow_columns
from adtally.llm.text import (
    TextBlock,
    byte_class,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from adtally.session import create_small_df

# Maps each kind to (regex, minimum secret length). Capture group 1 is the secret itself.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*PATTERNS, "random")

# Alphabets used by generated keys: hex, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Words common in source code identifiers.
CODE_WORDS = """
    abstract access account action adapter add address application array async attribute authentication base batch
    buffer build button cache callback change check class click client close column command component config
    connection container content context controller convert count create current custom data database default delete
    description directory document download element enable encoding engine entry environment error event exception
    execute export factory field file filter find format function get global group handler header helper http id
    image implementation import index initialize input instance interface item java json key label layout length
    library limit line list listener load local lock log manager map max message method min model module name
    network node number object offset open option order output package page parameter parse path pointer policy
    position process project property provider proxy public query queue read record register remove request resource
    response result retry row runtime save schema search security select server service session set size source
    start state status storage stream string system table task template test text thread timeout to transaction
    type update url user util validate value variable version view window with worker wrapper write xml zone
"""

_RANDOM_WORD_LETTERS = string.ascii_lowercase + "aeiou"
_TOKEN_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_TOKEN_CHAR_TABLE = byte_class(_TOKEN_ALPHABET)
# Character states are numbered from 1. State 0 is the start-of-token padding.
_BYTE_TO_STATE = np.array([_TOKEN_ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_N_STATES = len(_TOKEN_ALPHABET) + 1


@dataclass(frozen=True)
class SecretModel:
    """Character trigram model. ``log_ratio[a, b, c]`` is log P(c | a, b, random) - log P(c | a, b, identifier)."""

    log_ratio: np.ndarray

    def scores(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio of each token in a byte buffer. Tokens must be non-empty."""
        lengths = ends - starts
        states = _BYTE_TO_STATE[data[concat_ranges(starts, lengths)]]
        positions = concat_ranges(np.zeros_like(starts), lengths)
        lag1_states, lag2_states = (
            np.where(positions >= lag, np.roll(states, lag), 0) for lag in (1, 2)
        )
        return np.add.reduceat(
            self.log_ratio[lag2_states, lag1_states, states],
            counts_to_offsets(lengths)[:-1],
            dtype=np.float64,
        )


def generate_labelled_strings(
    docs: DataFrame, max_documents: int = 2_000, per_document: int = 16
) -> DataFrame:
    """Generate synthetic training rows (``token``, ``is_random``) for an unlabelled corpus.

    Negative examples are identifiers built from the words of at most ``max_documents`` documents (so the corpus's
    own languages are not flagged), from ``CODE_WORDS``, and from random letters that simulate words in other
    languages. An equal number of positive examples are random strings sampled from ``KEY_ALPHABETS``.
    """
    sampled_df = bounded_sample(docs.select("doc_id", "text"), max_documents, "doc_id")
    code_word_rows = [{"seed": seed, "text": CODE_WORDS} for seed in range(500)]
    source_df = sampled_df.select(xxhash64("doc_id").alias("seed"), "text").unionByName(
        create_small_df(
            docs.sparkSession, code_word_rows, "seed long, text string"
        ).coalesce(1)
    )

    def generate_batch(texts: pa.Array, seeds: pa.Array) -> dict:
        pairs = zip(texts.to_pylist(), seeds.to_pylist())
        return {
            "drawn": [
                list(_sample_strings(text or "", random.Random(seed), per_document))
                for text, seed in pairs
            ]
        }

    schema = "drawn array<struct<token: string, is_random: boolean>>"
    return with_arrow_columns(
        source_df, generate_batch, schema, col("text"), col("seed")
    ).select(inline("drawn"))


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit one second-order character Markov model per class to all rows (``token``, ``is_random``).

    Trigrams are counted in Spark, so the data collected to the driver is bounded by the alphabet size. Rows
    containing a null are ignored.
    """
    padded_token = concat(
        lit("  "), regexp_replace("token", f"[^{_TOKEN_ALPHABET}]", "  ")
    )
    trigrams = explode(regexp_extract_all(padded_token, lit("(?=(..[^ ]))"))).alias(
        "trigram"
    )
    grouped = (
        samples.filter("is_random IS NOT NULL")
        .select("is_random", trigrams)
        .groupBy("is_random", "trigram")
    )
    count_table = grouped.count().toArrow()
    states = _BYTE_TO_STATE[
        np.frombuffer("".join(count_table["trigram"].to_pylist()).encode(), np.uint8)
    ].reshape(-1, 3)
    counts = np.zeros((2, _N_STATES, _N_STATES, _N_STATES))
    counts[(count_table["is_random"].to_numpy().astype(int), *states.T)] = count_table[
        "count"
    ].to_numpy()
    return SecretModel(
        np.log(_witten_bell_smooth(counts[1]) / _witten_bell_smooth(counts[0])).astype(
            np.float32
        )
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_log_ratio: float = 15.0,
) -> DataFrame:
    """Add ``spans``, sorted by start and then by ``KINDS`` order, and ``redacted_text``, without a shuffle.

    Each regex in ``PATTERNS`` contributes its leftmost non-overlapping matches, excluding those whose secret is too
    short. Any other run of at least ``min_length`` token characters that contains a letter is a ``random`` span if
    its log-likelihood ratio is at least ``min_log_ratio``. Redaction replaces each secret with ``<SECRET>`` and
    preserves the variable name in assignments.

    Texts are scanned in full. Null or empty text has no spans and is returned unchanged. Rows are scanned
    independently, so duplicate rows and null ids need no special handling. Other columns pass through unless they
    share a name with an output column. Empty input produces empty output.
    """
    return with_findings(docs, partial(_scan_texts, model, min_length, min_log_ratio))


def _sample_strings(
    text: str, rng: random.Random, n_pairs: int
) -> Iterator[tuple[str, bool]]:
    words = re.findall(r"(?<![A-Za-z0-9])[A-Z]?[a-z]{2,30}(?![A-Za-z0-9])", text)
    for _ in range(n_pairs if words else 0):
        parts = rng.choices(words, k=rng.randint(2, 5))
        if rng.random() < 0.5:
            parts[rng.randrange(len(parts))] = "".join(
                rng.choices(_RANDOM_WORD_LETTERS, k=rng.randint(3, 10))
            )
        if rng.random() < 0.3:
            parts.insert(
                rng.randint(1, len(parts)),
                str(rng.randrange(10 ** rng.choice([1, 2, 2, 3, 4, 8]))),
            )
        case_fn = rng.choice([str.lower, str.lower, str.title, str.title, str.upper])
        identifier = rng.choice(["", "", "", "_", "_", "-", "/", "="]).join(
            map(case_fn, parts)
        )
        yield (
            identifier[0].lower() + identifier[1:]
            if case_fn is str.title and rng.random() < 0.5
            else identifier
        ), False
        yield "".join(
            rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48))
        ), True


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return next-character probabilities, interpolated with lower-order estimates using Witten-Bell smoothing."""
    lower_order_probs = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _N_STATES
    )
    n_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def _scan_texts(
    model: SecretModel, min_length: int, min_log_ratio: float, texts: pa.Array
) -> dict:
    candidates_by_row = _find_random_strings(
        model, min_length, min_log_ratio, TextBlock(texts)
    )
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    matched_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist()
    findings = {}
    for row in {*matched_rows, *candidates_by_row}:
        text = texts[row].as_py()
        pattern_spans, secret_spans, is_covered = [], [], np.zeros(len(text), bool)
        for kind, (pattern, min_secret_length) in PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_secret_length:
                    pattern_spans.append(Span(kind, *match.span()))
                    secret_spans.append(Span("secret", *match.span(1)))
                    is_covered[match.start() : match.end()] = True
        model_spans = [
            span
            for span in candidates_by_row.get(row, [])
            if not is_covered[span.start : span.end].all()
        ]
        sorted_spans = sorted(
            pattern_spans + model_spans,
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )
        findings[row] = sorted_spans, redact(
            text, secret_spans + [span._replace(kind="secret") for span in model_spans]
        )
    return findings


def _find_random_strings(
    model: SecretModel, min_length: int, min_log_ratio: float, block: TextBlock
) -> dict:
    """Return the spans flagged by the model, keyed by row index."""
    starts, ends = find_runs(block.mask(_TOKEN_CHAR_TABLE))
    meets_min_length = ends - starts >= min_length
    scores = model.scores(block.bytes, starts[meets_min_length], ends[meets_min_length])
    is_flagged = scores >= min_log_ratio
    starts, ends, scores = (
        starts[meets_min_length][is_flagged],
        ends[meets_min_length][is_flagged],
        scores[is_flagged],
    )
    rows = block.owners(starts)
    continuation_offsets = block.continuation_bytes()
    row_offsets = block.offsets[rows]
    char_starts = (
        starts
        - row_offsets
        - (
            np.searchsorted(continuation_offsets, starts)
            - np.searchsorted(continuation_offsets, row_offsets)
        )
    )
    spans_by_row = defaultdict(list)
    for row, start, end, char_start, score in zip(
        *(array.tolist() for array in (rows, starts, ends, char_starts, scores))
    ):
        if re.search(rb"[A-Za-z]", block.raw[start:end]):
            spans_by_row[row].append(
                Span("random", char_start, char_start + end - start, score)
            )
    return spans_by_row
