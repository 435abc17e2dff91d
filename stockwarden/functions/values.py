"""Column expressions for parsing raw JSON into typed columns and validating schema constraints."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    TimestampType,
)

from stockwarden.sources.schemas import NOW, TEXT, TIMESTAMP, Field

# The required format for each data type in a dump. Any scalar is valid text.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TYPE_PATTERNS = {
    LongType: r"-?\d+",
    IntegerType: r"-?\d+",
    DecimalType: r"-?\d+(\.\d+)?",
    DateType: _DATE_PATTERN,
    TimestampType: _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    BooleanType: "true|false",
}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_NEXT_BARE_NUMBER = rf'\G((?:{_JSON_STRING}|[^"\d-]++)*+)({_JSON_NUMBER})(?!\s*:)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_fields(payload: Column) -> Column:
    """Parse a JSON object into a map of raw string values; return null for any other payload.

    `from_json` alone has two problems. It parses numbers as doubles, which loses precision, so
    they are quoted first. It also ignores trailing content after the first value, so the payload
    is wrapped in an array that must end with a sentinel derived from the payload's hash.
    """
    quoted = F.regexp_replace(payload, _NEXT_BARE_NUMBER, '$1"$2"')
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, ArrayType(MapType(TEXT, TEXT)), _STRICT_JSON)
    # Bind the array to a lambda variable with `transform` so that the JSON is parsed only once.
    return F.transform(
        F.array(parsed),
        lambda items: F.when(F.get(items, 1)["end"] == sentinel, F.get(items, 0)),
    )[0]


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    literal = F.concat(text, F.lit("Z")) if data_type == TIMESTAMP else text
    return F.when(_is_well_formed(text, data_type), literal.try_cast(data_type))


def check_type_format(text: Column, data_type: DataType) -> Column:
    """Validate `text` against a non-text type, returning FORM, RANGE, or null if it is valid."""
    is_numeric = F.lit(isinstance(data_type, NumericType))
    reason = F.when(is_numeric & _is_well_formed(text, data_type), "RANGE").otherwise(
        "FORM"
    )
    return F.when(
        text.isNotNull() & parse_typed_value(text, data_type).isNull(), reason
    )


def _is_well_formed(text: Column, data_type: DataType) -> Column:
    return text.rlike(rf"\A(?:{TYPE_PATTERNS[type(data_type)]})\z")


def check_text_constraints(
    text: Column, max_length: Column, allowed_values: Column
) -> Column:
    """Validate `text`, returning LENGTH, UNLISTED, or null if it is valid.

    Either constraint may be null. `allowed_values` must be lowercase.
    """
    is_unlisted = ~F.array_contains(allowed_values, F.lower(text))
    return F.when(F.length(text) > max_length, "LENGTH").when(is_unlisted, "UNLISTED")


def get_allowed_values(field: Field) -> list[str] | None:
    """Return the allowed values of `field` in lowercase, or None if it is unrestricted."""
    return [value.lower() for value in field.values] or None


def default_value(field: Field, now: Column) -> Column:
    """Return the default value for rows that omit `field`."""
    return now if field.default is NOW else F.lit(field.default).cast(field.type)


def check_column_constraints(field: Field) -> Column:
    """Return the constraint a typed row violates in `field`: REQUIRED, LENGTH, UNLISTED or null."""
    value = F.col(field.name)
    required_violation = F.when(value.isNull() & F.lit(field.required), "REQUIRED")
    if field.type != TEXT:
        return required_violation
    allowed_values = F.lit(get_allowed_values(field)).cast("array<string>")
    return required_violation.otherwise(
        check_text_constraints(value, F.lit(field.max_length), allowed_values)
    )


def first_constraint_violation(fields: list[Field]) -> Column:
    """Return a typed row's first violation category across `fields`: REQUIRED, DOMAIN or null."""
    missing = any_of(F.col(field.name).isNull() for field in fields if field.required)
    invalid = any_of(
        check_column_constraints(field).isNotNull()
        for field in fields
        if field.type == TEXT
    )
    return F.when(missing, "REQUIRED").when(invalid, "DOMAIN")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical OR."""
    return reduce(or_, conditions, F.lit(False))
