"""Helpers for building small test corpora. All generated texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adtally.session import create_small_df
from tests.support import sample_dir

SAMPLE_DIR = sample_dir("sf0.01")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Ünïcödé 日本語のテキスト 🎬 no break İß ſ K",
    "nul\0inside and a ▁ mark\r\nCRLF\r\n",
    "a" * 200_000,
    "7" * 20_000,
    "1 " * 2_000,
    " " * 5_000 + "late",
]

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random words, so that any two texts have almost no overlap."""
    words = [
        "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vé"], k=4))
        for _ in range(n_words)
    ]
    return (
        " ".join(
            f"{word}." if i % 9 == 8 else word for i, word in enumerate(words)
        ).rstrip(".")
        + "."
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with the given rows spread over several partitions."""
    columns = create_small_df(spark, [], schema).columns
    return create_small_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def read_sample_rows(table_name: str, data_dir: str = SAMPLE_DIR) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(
    spark: SparkSession, corpus_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the tables as Parquet under `corpus_dir` and return its path. Rows may omit trailing columns."""
    for table_name, rows in tables.items():
        table(spark, rows, _SCHEMAS[table_name]).write.parquet(
            str(corpus_dir / f"{table_name}.parquet")
        )
    return str(corpus_dir)
