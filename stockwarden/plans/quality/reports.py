"""Data quality checks that report violations in a raw dump or in the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators import constraints, dump
from stockwarden.sources.schemas import IMPORT_RECORDS, STORED_TABLES
from stockwarden.sources.warehouse import read


def check_required_values(spark: SparkSession, source: str) -> DataFrame:
    """List the required values that are missing or null in a raw dump."""
    return dump.missing_values(_read_parsed_dump(spark, source))


def check_value_domains(spark: SparkSession, source: str) -> DataFrame:
    """List the values in a raw dump that violate a type, length or allowed-values constraint."""
    return dump.invalid_values(_read_parsed_dump(spark, source))


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the records in a raw dump that duplicate an id, a SKU or a product's threshold entry."""
    return dump.repeated_keys(_read_parsed_dump(spark, source))


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """List the records in a raw dump that reference a product or batch missing from the dump."""
    return dump.dangling_references(_read_parsed_dump(spark, source))


def check_stored_tables(spark: SparkSession, source: str) -> DataFrame:
    """List the rows in the five stored tables that violate a declared constraint."""
    tables = read(spark, source, *STORED_TABLES.values())
    return constraints.find_all_violations(dict(zip(STORED_TABLES, tables)))


def _read_parsed_dump(spark: SparkSession, source: str) -> DataFrame:
    return dump.parse(*read(spark, source, IMPORT_RECORDS))
