"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def words(count: int, seed: int) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    """Generate random text in nine-word sentences."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def junk(count: int, seed: int) -> str:
    """Generate one of three kinds of low-quality text: a navigation menu, all caps, or symbol-heavy."""
    tokens = words(count, seed)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), "### ".join(tokens)][
        seed % 3
    ]


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "Ünïcödé\u00a0wörds 文字 🙂 \x00 end"),
    (905, prose(60, 905)),
    (905, prose(60, 905)),
    (None, prose(60, 906)),
    # A sample this large happens to contain an honorific, which would correctly flag the next word as a name.
    (907, prose(60_000, 907).replace(" mrs.", ".")),
    (908, "x" * 150_000),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that may collide with an operator's internal columns."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(3)
    return df.withColumns({name: F.lit("mine") for name in ("a.b", *extra_columns)})
