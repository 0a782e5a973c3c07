"""Small test corpora and naive reference implementations of the operators. All text in these tests is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomtide.expected_sql import expected_sql
from roomtide.llm.words import WORD_PATTERN
from tests.support import in_order, collect_sorted_rows

# Column names that the operators use internally, plus some that need escaping in any query.
CLASHING_NAMES = (
    "id lane cell part place size row box others digest ids copy score a.b c`d".split()
)


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def splitmix64(value: int) -> int:
    value %= 2**64
    for shift, multiplier in [
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ]:
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def find_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_matches_sql(result: DataFrame, name: str, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(expected_sql(name))
        assert result.columns == expected.columns
        assert collect_sorted_rows(result) == in_order(expected.fetchall())
