"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row result size key range block bitmap text_sha256 id_hash text_hash spans cut score tokens"
    " seed copies host paths kept n_words first n payload _lane"
).split() + ["odd.name"]


def prose(seed: object, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, or from texts with IDs assigned from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def passed_through(row, replaced: str = "") -> bool:
    return all(
        row[name] == "mine" for name in CLASHING_COLUMNS if name not in replaced.split()
    )
