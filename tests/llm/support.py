"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.llm.tables import DOCUMENTS_SCHEMA

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key count size rank row salt salts record join_key join_match draw Score kept copies shard slot
    n_lines words node stays dotted.name""".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_text(seed: int, word_count: int, alphabet: str = "abcdefghij") -> str:
    """Generate sentences totalling ``word_count`` random words, including English stop words."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        random_word = "".join(rng.choices(alphabet, k=rng.randint(4, 8)))
        word = (
            random_word if index % 4 else rng.choice("the of and to with that".split())
        )
        return word + "." * (index % 12 == 11 or index == word_count - 1)

    return " ".join(map(generate_word, range(word_count)))


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "Ünï çödé 𝔘 \x00 </s> ÜNÏ"),
    (7, generate_text(7, 60_000)),
    (8, "x" * 30_000),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (10, generate_text(10, 70)),
    (10, generate_text(11, 70)),
    (None, generate_text(12, 90)),
    (None, None),
    (-(2**63), "12 34 !!"),
    (2**63 - 1, generate_text(9, 80)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows.

    The result has several partitions and includes the conflicting columns.
    """
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return with_conflicting_columns(
        from_rows(spark, padded_rows, DOCUMENTS_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_other_columns(result: DataFrame, *replaced: str) -> None:
    """Assert that column names are unique and conflicting columns not in ``replaced`` are intact."""
    column_names = [name.lower() for name in result.columns]
    assert len(column_names) == len(set(column_names))
    passthrough_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMN_NAMES if name.lower() not in replaced
    ]
    assert set(result.select(passthrough_cols).first()) == {"extra"}


def reference_component_labels(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(node_count))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
