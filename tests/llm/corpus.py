"""Helpers for building small, fully synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.literals import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ke di lo mu na re si to vu zé ña wa pi".split()
COMMON_WORDS = "the of and to in a is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\tWORDS \n",
    "no\xa0break here\x1c\x85 but\x00here",
    "İstanbul ΟΔΟΣ Kelvin 😀 é <|endoftext|> it's",
    "x" * 3000,
    "ha " * 300,
    "line one\n\nline one\n \n \nline one\r\n#*$%&|<>",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc value count place shard Slot run secrets contaminated overlaps row _row _alignments words"
    " variant n_words licenses diverges _language _reference toxic toxic_probability labels size"
    " kept node text_hash _text_hash learn score _suspect _clean_text _block _marked"
).split() + ["odd.name"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic words mixed with stop words; different seeds share no passage."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        is_common = rng.random() < 0.3
        return (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"other{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: dict | Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from IDs and texts; null or empty texts get null metadata."""
    rows = rows.items() if isinstance(rows, dict) else rows
    records = [
        (
            doc_id,
            text,
            *(("en", f"s{len(text) % 3}", len(text)) if text else [None] * 3),
        )
        for doc_id, text in rows
    ]
    return create_small_df(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_preserves_extra_columns(
    result: DataFrame, added_columns: Iterable[str]
) -> None:
    """Assert that each conflicting column appears once, unchanged unless in ``added_columns``."""
    added_columns = {name.lower() for name in added_columns}
    extra_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert len(result.columns) == 5 + len(extra_columns) + len(added_columns)
    table = result.toArrow()
    assert {value for name in extra_columns for value in table[name].to_pylist()} == {
        "mine"
    }
