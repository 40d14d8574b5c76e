"""Synthetic training data for an unlabelled corpus: fake PII and hard negatives surrounded by words from the corpus."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, xxhash64

from adtally.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    iban_remainder,
    passes_luhn,
)
from adtally.llm.tasks import bounded_sample, with_arrow_columns

# Template placeholders: # is any digit, N a digit from 2 to 9, ~ a hex digit, * a word and % an integer up to 255.
# "other" holds hard negatives that resemble PII: dates, times, amounts, versions and order numbers.
VALUE_TEMPLATES = {
    "email": (
        "*@*.com",
        "*.*@*.org",
        "*##@*.co.uk",
        "* @ *.net",
        "* [at] * [dot] com",
        "*.*[at]*.de",
        "*(at)*(dot)fr",
        "* at * dot com",
        "*.* AT * DOT org",
        "*{at}*.*.es",
        "* at * dot * dot edu",
    ),
    "ip": (
        "%.%.%.%",
        "2~~~:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~",
        "2~~~:~~~::~~~~:~",
        "fe80::~~~~:~~~:~~~~:~~~~",
    ),
    "card": (
        "4### #### #### ####",
        "5###-####-####-####",
        "4###############",
        "37## ###### #####",
        "34#############",
        "36##-######-####",
        "4############",
        "6###.####.####.####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N## #######",
        "00## ### #######",
        "N## N## ####",
    ),
    "ssn": ("###-##-####", "### ## ####"),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "GB## BANK #### #### #### ##",
        "ES######################",
        "NL##BANK##########",
    ),
    "other": (
        "20##-0N-1#",
        "1#.0N.19##",
        "20##-1#-0N 1#:3#:2#",
        "0#:4#:1#",
        "19##-20##",
        "N ### ###",
        "N# ### ### ###",
        "$N######.##",
        "N.###.###",
        "#.########",
        "-N#.######",
        "N#.#.N###.###",
        "N##.N##.N##.9##",
        "978-#-####-####-#",
        "978##########",
        "1#########",
        "1############",
        "########",
        "#########",
        "###############",
        "##-#######",
        "################",
        "###-#######-#######",
        "#####-####",
        "## ## ## ##",
        "# # ## # ## ### #",
        "19## 19## 20##",
        "#.# #.## ##.# #.##",
        "~~:~~:~~:~~:~~:~~",
        "AB## #### #### ####",
        "XY##################",
        "* at *.The",
        "* at *.com",
        "* at N.##",
        "*@N.#.#",
        "* @ N#.##",
    ),
}

_FILLER_WORDS = "we have been told that you can find more about this on the next page of our report".split()


def generate_synthetic_examples(
    docs: DataFrame, n_passages: int = 6_000, max_documents: int = 1_000
) -> DataFrame:
    """Generate about ``n_passages`` rows of ``text`` and ground-truth ``spans``.

    The vocabulary is sampled from at most ``max_documents`` documents.
    """
    spark = docs.sparkSession
    sampled_df = bounded_sample(docs.select("doc_id", "text"), max_documents, "doc_id")
    padding_df = spark.range(
        min(docs.count(), max_documents), max_documents, numPartitions=1
    )
    source_df = sampled_df.select(xxhash64("doc_id").alias("id"), "text").unionByName(
        padding_df, allowMissingColumns=True
    )

    def generate_passages(text: str | None, rng: random.Random) -> list[tuple]:
        words = [
            word for word in (text or "").split() if word.isalpha() and len(word) < 20
        ] or _FILLER_WORDS
        return [
            _generate_passage(words, rng)
            for _ in range(max(n_passages // max_documents, 1))
        ]

    def generate_batch(texts: pa.Array, seeds: pa.Array) -> dict:
        return {
            "passages": list(
                map(
                    generate_passages,
                    texts.to_pylist(),
                    map(random.Random, seeds.to_pylist()),
                )
            )
        }

    schema = "passages array<struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>>"
    return with_arrow_columns(
        source_df, generate_batch, schema, col("text"), col("id")
    ).select(inline("passages"))


def _generate_passage(
    words: list[str], rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice(KINDS) if rng.random() < 0.5 else "other"
    keyword = (
        rng.choice(CONTEXT_KEYWORDS[kind])
        + rng.choice([" ", ": ", " is ", " no. ", " number "])
        if rng.random() < 0.5
        else ""
    )
    before = (
        "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(6))) + keyword
    )
    after = rng.choice([" ", " ", ". ", ", ", "\n", "; "]) + " ".join(
        rng.choices(words, k=rng.randrange(6))
    )
    value = _generate_value(kind, words, rng)
    return before + value + after, (
        [] if kind == "other" else [(kind, len(before), len(before) + len(value))]
    )


def _generate_value(kind: str, words: list[str], rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "N": "23456789",
        "~": "0123456789abcdef",
        "*": words,
        "%": range(256),
    }
    placeholder_pattern = r"[#~*%]|(?<![A-Z])N(?![A-Z])"
    value = re.sub(
        placeholder_pattern,
        lambda match: str(rng.choice(choices[match[0]])).lower(),
        rng.choice(VALUE_TEMPLATES[kind]),
    )
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(re.sub(r"\D", "", value[:-1]) + digit)
        )
    if kind == "iban":
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{check_digits:02d}{value[4:]}"
    return value
