"""Sample texts and edge-case rows for the corpus tests. All text is synthetic."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]

# Names that the operators use for intermediate or output columns.
_CONFLICTING_COLUMNS = (
    "_given_0 _outer_1 a.b all bucket component content copy count doc draw end group kept line"
    " measures n_removed n_words node origin rate removed row sequence_id trains vector verdict"
).split()


def words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate one line of random words, with little overlap between seeds."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(tokens)), n_replacements):
        tokens[index] = generate_text((seed, index), 1)
    return " ".join(tokens)


def edge_case_documents(first_id: int = 1_000) -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \t\n\r ",
        "one",
        "Ünï code 🙂 <#> ÜNÏ\x0bx\x0cy\x1fz",
        "w" * 30_000,
    ]
    texts += [
        generate_text("long", 30_000),
        "\n".join(generate_text(("lines", i), 3) for i in range(2_000)),
    ]
    rows = [(first_id + i, text, "odd") for i, text in enumerate(texts)]
    rows += [(None, generate_text("no id", 60), "odd"), (None, None, None)]
    rows += [(first_id + 50, generate_text("no source", 60), None)]
    rows += [(first_id + 51, generate_text("twice", 60), "odd")] * 2
    return rows + [
        (first_id + 52, generate_text(("same id", i), 60), "odd") for i in range(2)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, all set to the literal ``extra``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, source) rows, with conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"
