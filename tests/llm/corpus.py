"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "é", "ßo", "vin", "qu"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï ÇODE 😀 a\xa0b\x1cc\x00",
    "twin text",
    "twin text",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count size node root words lines host kept spans ids bytes start n_words n_tokens "
    "component_id document_key shingle score draw lot weight content tile length n_copies"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text[, source])` rows and add `CONFLICTING_COLUMNS`."""
    rows = [(*row, "main")[:3] for row in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return with_conflicting_columns(df.coalesce(3))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Enumerate `texts` and `EDGE_CASE_TEXTS`; add a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (0, "another text under the first id"),
        (None, texts[0]),
        (None, None),
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
