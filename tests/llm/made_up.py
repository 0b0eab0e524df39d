"""Synthetic text generators and helpers for reading the sample corpus in tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.made_up_fleet import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "one",
    "?!",
    "\0nul\r\nand  two spaces ",
    "\N{BYTE ORDER MARK}Straße İstanbul e\N{COMBINING ACUTE ACCENT} \N{GRINNING FACE} 東京都に行く。",
]


def generate_words(count: int, seed: object) -> list[str]:
    """Generate pronounceable lowercase words that rarely collide across seeds."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(n_sentences: int, seed: object, per_line: int = 3) -> str:
    """Generate a text of eight-word sentences, with `per_line` sentences on each line."""
    sentences = [
        " ".join(generate_words(8, (seed, n))).capitalize() + "."
        for n in range(n_sentences)
    ]
    return "\n".join(
        " ".join(sentences[i : i + per_line]) for i in range(0, n_sentences, per_line)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", *enumerate(texts))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect the rows of a DataFrame, sorted by the `key` column."""
    return sorted(df.collect(), key=lambda row: row[key])


def sample(data_dir: str, table: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
