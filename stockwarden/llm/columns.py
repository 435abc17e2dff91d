"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def document_key() -> Column:
    """Return a 16-byte key that distinguishes documents even if `doc_id` is null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(doc_id, F.lit(":"), sanitize_text())))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` per element in higher-order functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, shift: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        shifts = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return F.aggregate(shifts, array, add_shifted)

    return evaluate_once(values, scan)
