"""A five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder, and processes the full output of
the previous stage. All stages but the last preserve the input columns, whatever their names, and modify only
``text`` and ``n_chars``. Nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from adtally.llm import jobs
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.near_duplicates import drop_near_duplicates
from adtally.llm.packing import pack_pieces, tokenize_into_pieces
from adtally.llm.quality_classifier import score_quality
from adtally.llm.secret_scan import (
    find_secrets,
    generate_labelled_strings,
    train_secret_model,
)
from adtally.llm.tasks import resolve_tokenizer_path
from adtally.scratch import scratch_space
from adtally.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels. Null text is scored as empty."""
    scored_df = score_quality(_wrap_rows(docs), jobs.fit_quality_model(spark, sf_dir))
    return scored_df.filter(col("score") >= jobs.MIN_QUALITY).select("row.*")


def deduplicate_line_runs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of line runs and drop documents left blank as a result. Null and empty texts are kept."""
    cleaned_df = remove_repeated_lines(_wrap_rows(docs, without_text=True))
    return _unwrap_with_text(
        cleaned_df.filter(r"size(removed_runs) = 0 OR clean_text RLIKE '\\S'"),
        "clean_text",
        docs,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster at 80% five-word shingle similarity. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``<SECRET>``. No rows are dropped, and null text stays null."""
    model = train_secret_model(generate_labelled_strings(docs))
    return _unwrap_with_text(
        find_secrets(_wrap_rows(docs, without_text=True), model), "redacted_text", docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with token ids and sequence positions. Null or empty text yields only EOS."""
    pieces_df = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        jobs.EOS_ID,
        jobs.SEQUENCE_LENGTH,
    )
    return pack_pieces(pieces_df, jobs.SEQUENCE_LENGTH, max_padding=jobs.MAX_PADDING)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_line_runs),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        # Packing materializes its own pieces, so its result stays readable after the scratch tables are deleted.
        return packing_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct so output columns cannot overwrite it."""
    row_struct = struct("*")
    return docs.select(
        "doc_id",
        "text",
        (row_struct.dropFields("text") if without_text else row_struct).alias("row"),
    )


def _unwrap_with_text(
    wrapped_df: DataFrame, text_col: str, docs: DataFrame
) -> DataFrame:
    updated_cols = {"text": col(text_col), "n_chars": length(text_col).cast("long")}
    return wrapped_df.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
