"""Small test corpora. All texts, including the toxic examples, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.texts import WORD_PATTERN
from tillworks.session import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    id row results size source_size target rate copies draw piece place score language spans version
    list repeats rest removed_words digest component component_id kept links n_links signature label
    token_ids decoded fingerprint block a.b
""".split()

SYLLABLES = {
    "north": "sk vik ør ung hal dag fjel stor".split(),
    "south": "lla mo cci ne ti ba zio pe".split(),
    "east": "ни ко ва ре ст до ля жу".split(),
}


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(words(rng, count, language))


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column; empty, blank and very long texts; and duplicate rows and ids.
    """
    rng = random.Random(7)
    shared_text = generate_text(rng, 80)
    texts = [
        None,
        "",
        " \t\r\n",
        "12 + 3 = 15 !",
        "x" * 200_000,
        generate_text(rng, 40_000),
        "\0 😀 é́",
    ]
    rows = [
        (doc_id, text, "north", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        *[(10, shared_text, "north", "books", len(shared_text))] * 2,
        (11, shared_text, None, None, None),
        (11, generate_text(rng, 60), "north", "web", None),
        (None, shared_text, "north", "web", len(shared_text)),
        (None, None, None, None, None),
        (-(2**63), generate_text(rng, 70, "south"), "south", "books", 0),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(
        create_small_dataframe(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def assert_extra_columns_preserved(rows: Sequence, *overwritten: str) -> None:
    """Assert that each extra column appears once and only the ``overwritten`` ones changed."""
    for row in rows:
        assert len(row.asDict()) == len(row)
        assert {
            name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"
        } == set(overwritten)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
