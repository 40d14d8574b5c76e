"""Jobs that run each operator with its production settings on a full table in a corpus directory.

A corpus directory must contain ``<table>.parquet`` for each table that the job reads:

- ``documents``: ``doc_id``, ``text`` and any other columns;
- ``labels``: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents;
- ``embeddings``: ``vec_id`` and ``embedding``;
- ``pages``: ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from adtally.llm import secret_scan
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.minhash import MinHashConfig
from adtally.llm.near_duplicates import find_near_duplicate_groups
from adtally.llm.neighbours import build_index, search
from adtally.llm.packing import build_packing_manifest
from adtally.llm.piece_vocabulary import PieceVocabulary
from adtally.llm.pii import find_personal_data, train_pii_model
from adtally.llm.pii_candidates import STRICT_KINDS
from adtally.llm.pii_examples import generate_synthetic_examples
from adtally.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from adtally.llm.quality_rules import clean_lines
from adtally.llm.sentence_pieces import encode_pieces
from adtally.llm.tasks import resolve_tokenizer_path
from adtally.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from adtally.sources.filesystem import escape_glob

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 2
SEQUENCE_LENGTH = 4096
MAX_PADDING = 0.01
MIN_QUALITY = 0.5
QUERY_ID_MODULUS = 20

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out one third of the documents."""
    train_labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return train_quality_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appear earlier in the corpus from each document."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = expr(
        "aggregate(removed_runs, 0L, (total, run) -> total + run.end - run.start) AS n_removed_lines"
    )
    return deduped_df.select("doc_id", col("clean_text").alias("text"), n_removed)


# Gaps and islands: consecutive lines that match earlier lines at the same offset form a run.
DEDUPE_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
repeats AS (
    SELECT late.*, early.doc_id AS origin, late.place - early.place AS distance,
           late.place - row_number() OVER (PARTITION BY late.doc_id, origin, distance ORDER BY late.place) AS run
    FROM lines late JOIN lines early USING (line) WHERE (early.doc_id, early.place) < (late.doc_id, late.place)),
removed AS (
    SELECT doc_id, place FROM repeats
    QUALIFY sum(length(regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g')))
            OVER (PARTITION BY doc_id, origin, distance, run) >= 50),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n_lines
    FROM lines ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, if(parts IS NULL, NULL, coalesce(text, '')) AS text,
       coalesce(len(parts), 0) - coalesce(n_lines, 0) AS n_removed_lines
FROM split LEFT JOIN kept USING (doc_id)"""


def encode_with_dropout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids with BPE dropout and check that they round-trip to the text."""
    vocabulary = PieceVocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), vocabulary, verify=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(coalesce(array_size(ids), 0)) AS n_tokens",
        "round_trip",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings_df),
        embeddings_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag those held out from training."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), fit_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and removed-line counts, and whether it passes the quality rules."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, without exposing their values."""
    docs_df = read_table(spark, data_dir, "documents")
    model = secret_scan.train_secret_model(
        secret_scan.generate_labelled_strings(docs_df)
    )
    return _summarize_findings(
        secret_scan.find_secrets(docs_df, model), secret_scan.PATTERNS
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and flag the one to keep in each cluster."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


GROUP_NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\s\v]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        EOS_ID,
        SEQUENCE_LENGTH,
        MAX_PADDING,
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of PII in each document, without exposing the values."""
    docs_df = read_table(spark, data_dir, "documents")
    return _summarize_findings(
        find_personal_data(
            docs_df, train_pii_model(generate_synthetic_examples(docs_df))
        ),
        STRICT_KINDS,
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation."""
    classified_df = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _summarize_findings(
    findings_df: DataFrame, pattern_kinds: Iterable[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the pattern-matched spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span.score.isNull())

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
