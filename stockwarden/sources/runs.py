"""Atomic writes across multiple Parquet tables.

Plain Parquet cannot be updated in place, and a job often changes several tables that must stay
consistent. Each run therefore writes its rows to new directories, then creates a small commit
record that lists them:

    output/alerts/000003-9f2c41d0/part-*.parquet
    output/_runs/000003.json

Uncommitted runs are invisible to readers, and committed runs are not re-executed. Nothing is ever
overwritten or deleted. An output directory supports only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwarden.sources.files import Location

RUN_RECORDS_DIR = "_runs"

# Tiered compaction factor: how many commit records, or upserts to a table, merge at each level.
FOLD = 8

# A page is the smallest unit a Parquet scan can read, so use small pages for key lookups.
_KEYED_WRITE_OPTIONS = {"parquet.page.row.count.limit": 500}


class WriteMode(StrEnum):
    """How new rows are combined with a table's existing rows."""

    APPEND = "append"
    REPLACE = "replace"
    UPSERT = "upsert"


# Rows to write. A callable is evaluated concurrently with the run's other writes.
Rows = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Write:
    """A pending table write. Rows are written sorted by `keys`, the merge or lookup keys.

    For an upsert, `absorbed` is the number of immediately preceding upserts compacted into it.
    """

    mode: WriteMode
    rows: Rows
    keys: Sequence[str] = ()
    absorbed: int = 0


# A run's pending writes, keyed by table name.
Writes = Mapping[str, Write]


def append(rows: Rows) -> Write:
    """Return a write that appends `rows` to a table."""
    return Write(WriteMode.APPEND, rows)


def replace(rows: Rows) -> Write:
    """Return a write that replaces a table's contents with `rows`."""
    return Write(WriteMode.REPLACE, rows)


@dataclass(frozen=True)
class Part:
    """A Parquet directory that belongs to a table, with its schema as DDL."""

    mode: WriteMode
    path: str
    schema: str
    keys: Sequence[str] = ()
    absorbed: int = 0


@dataclass(frozen=True)
class Run:
    """The commit record of a run. `source` is the directory containing the initial tables."""

    number: int
    name: str
    source: str
    settings: dict[str, str]
    parts: dict[str, Part]


def build_run_name(*parts: object) -> str:
    """Join a job name and run identifiers with slashes, skipping None values."""
    return "/".join(str(part) for part in parts if part is not None)


def to_ddl(schema: StructType) -> str:
    """Convert `schema` to a DDL string with all columns nullable, as they are when read back."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def write_parts(
    spark: SparkSession, output: str, number: int, writes: Writes
) -> dict[str, Part]:
    """Write a run's tables concurrently so that small writes do not leave the cluster idle."""
    dir_name = f"{number:06d}-{uuid.uuid4().hex[:8]}"

    def write_part(table_name: str, write: Write) -> Part:
        path = f"{output}/{table_name}/{dir_name}"
        df = write.rows if isinstance(write.rows, DataFrame) else write.rows()
        if write.keys:
            df.sortWithinPartitions(*write.keys).write.options(
                **_KEYED_WRITE_OPTIONS
            ).parquet(path)
        else:
            df.write.parquet(path)
        return Part(write.mode, path, to_ddl(df.schema), write.keys, write.absorbed)

    with ThreadPoolExecutor() as pool:
        futures = {
            table_name: pool.submit(
                inheritable_thread_target(spark)(write_part), table_name, write
            )
            for table_name, write in writes.items()
        }
        return {table_name: future.result() for table_name, future in futures.items()}


def count_merged_entries(number: int) -> int:
    """Return how many entries are compacted into entry `number` (1-based), including itself."""
    return FOLD * count_merged_entries(number // FOLD) if number % FOLD == 0 else 1


def commit_run(output: Location, runs: Sequence[Run]) -> None:
    """Write the commit record for the last of `runs`, failing if another writer used its number."""
    *earlier, record = (
        _serialize_run(output, run) for run in runs[-count_merged_entries(len(runs)) :]
    )
    _record_path(output, len(runs)).create_json({**record, "earlier": earlier})


def load_committed_runs(output: Location) -> list[Run]:
    """Load the runs committed to `output`, oldest first, reading O(log n) files."""

    def is_missing(number: int) -> bool:
        return not _record_path(output, number).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    run_count = bisect_left(
        range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
    )
    records = []
    while len(records) < run_count:
        record = _record_path(output, run_count - len(records)).read_json()
        records[:0] = [*record.pop("earlier", []), record]
    return [_deserialize_run(output, record) for record in records]


def _record_path(output: Location, number: int) -> Location:
    return output / f"{RUN_RECORDS_DIR}/{number:06d}.json"


def _serialize_run(output: Location, run: Run) -> dict:
    """Convert `run` to a dict, using relative paths so the output directory can be moved."""
    record = asdict(run)
    for part in record["parts"].values():
        part["path"] = part["path"].removeprefix(f"{output}/")
    return record


def _deserialize_run(output: Location, record: dict) -> Run:
    parts = {
        table_name: Part(**{**part, "path": f"{output}/{part['path']}"})
        for table_name, part in record["parts"].items()
    }
    return Run(**{**record, "parts": parts})
