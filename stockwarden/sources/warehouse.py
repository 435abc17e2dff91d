"""Warehouse tables, built from the initial Parquet files plus the writes of committed runs."""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwarden.scale.joins import KeyFilter, build_key_filter, lookup_join
from stockwarden.session import new_scratch_path
from stockwarden.sources import runs
from stockwarden.sources.files import Location
from stockwarden.sources.runs import WriteMode, Part, Run, Write, Writes
from stockwarden.sources.schemas import Table, memory


class Warehouse:
    """Reads tables from `source` and writes changes to `output`.

    `source` contains one `<table>.parquet` per table and feed. It can also be the output directory
    of earlier runs, in which case the warehouse resumes from them. Otherwise, `output` defaults to
    a new path under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, source: str, output: str | None = None):
        self.spark = spark
        source_dir = Location(spark, source)
        if not source_dir.exists():
            raise FileNotFoundError(f"There is no warehouse in {source}.")
        is_resuming = (source_dir / runs.RUN_RECORDS_DIR).exists()
        self._output = output or (source if is_resuming else None)
        committed_runs = runs.load_committed_runs(self.output) if self._output else []
        self._runs = {run.name: run for run in committed_runs}
        self.source = committed_runs[0].source if committed_runs else str(source_dir)
        if is_resuming and str(self.output) != str(source_dir):
            raise ValueError(
                f"{source} holds earlier runs, so it is its own output folder."
            )
        if not is_resuming and self.source != str(source_dir):
            raise ValueError(
                f"{output} continues the tables in {self.source}, not {source}."
            )

    @cached_property
    def output(self) -> Location:
        """The directory that runs write to."""
        return Location(self.spark, self._output or new_scratch_path(self.spark))

    def opening_path(self, table: Table) -> str:
        """Return the path of the initial source data for `table`."""
        return f"{self.source}/{table.name}.parquet"

    def feed(self, feed: Table, path: str | None = None) -> DataFrame:
        """Read a feed with its declared schema from `path` or the initial source files."""
        return self.spark.read.schema(feed.schema).parquet(
            path or self.opening_path(feed)
        )

    def table(
        self,
        table: Table,
        *,
        before: Run | None = None,
        matching: KeyFilter | None = None,
    ) -> DataFrame:
        """Read a table's declared columns from the current snapshot or the one `before` a run.

        The `matching` filter is applied before upserts are merged, and uses the table's sorted
        copy if `keep_sorted` has created one.
        """
        base_parts, upserts = self._settled_and_upserts(table, before)
        if matching and (
            sort_run := self._runs.get(
                _sorted_copy_run_name(base_parts, matching.columns[0])
            )
        ):
            base_parts = list(sort_run.parts.values())
        df = (
            self._read(base_parts, table.columns)
            if base_parts
            else create_empty_df(self.spark, table.schema)
        )
        df = matching(df) if matching else df
        if not upserts:
            return df
        keys = tuple(upserts[0].keys)
        versions = self._versions(table, upserts)
        if not matching:
            return _apply_upserts(df, versions, keys)
        if matching.columns == keys:
            return _apply_upserts(df, list(map(matching, versions)), keys)
        # A newer version must supersede a matching row even if it no longer matches the filter.
        candidates = reduce(DataFrame.unionByName, map(matching, versions), df)
        return matching(
            _apply_upserts(
                df, list(map(build_key_filter(candidates, *keys), versions)), keys
            )
        )

    def tables(
        self, *tables: Table, matching: KeyFilter | None = None
    ) -> list[DataFrame]:
        """Read the current snapshot of each table."""
        return [self.table(table, matching=matching) for table in tables]

    def keep_sorted(self, table: Table, *keys: str) -> None:
        """Write one sorted copy of a table per key to speed up selective lookups.

        Each copy is written once; upserts do not invalidate it.
        """
        base_parts, _ = self._settled_and_upserts(table)
        for key in keys:
            df = self._read(base_parts, table.columns).repartitionByRange(key)
            writes = {f"{table.name}_by_{key}": Write(WriteMode.REPLACE, df, [key])}
            self.run_once(_sorted_copy_run_name(base_parts, key), writes.copy)

    def written(self, name: str, *from_runs: Run) -> DataFrame:
        """Read the rows that `from_runs` wrote to table `name`, or the whole table by default."""
        if from_runs:
            return self._read(
                [run.parts[name] for run in from_runs if name in run.parts]
            )
        return self.table(self.describe(name))

    def was_written(self, name: str) -> bool:
        """Return whether any run has written to table `name`."""
        return any(name in run.parts for run in self._runs.values())

    def describe(self, name: str) -> Table:
        """Build the definition of table `name` from the schema of its latest write."""
        for run in reversed(self._runs.values()):
            if name in run.parts:
                schema = StructType.fromDDL(run.parts[name].schema)
                return memory(name, **{field.name: field.dataType for field in schema})
        raise ValueError(f"No run has written a table named {name}.")

    def highest_id(self, table: Table, *, before: Run | None = None) -> int:
        """Return the table's maximum ID, used as the offset for new IDs, or 0 if it is empty."""

        def get_max_id(df: DataFrame) -> int | None:
            return df.agg(F.max(table.key)).first()[0]

        # IDs increase with each append, so only the latest non-empty parts need to be scanned.
        parts, lookback = self._current_parts(table, before), 1
        while lookback < len(parts) and all(
            part.mode == WriteMode.APPEND for part in parts[-lookback:]
        ):
            if max_id := get_max_id(self._read(parts[-lookback:], [table.key])):
                return max_id
            lookback *= 2
        return get_max_id(self.table(table, before=before)) or 0

    def upsert(self, table: Table, df: DataFrame, *keys: str) -> Write:
        """Return a write that upserts `df` into a table. `df` must have one row per key.

        Earlier upserts are periodically compacted to limit read amplification. Rows that have
        never been upserted are not rewritten.
        """
        keys = keys or (table.key,)
        _, upserts = self._settled_and_upserts(table)
        num_compacted = runs.count_merged_entries(len(upserts) + 1) - 1
        if num_compacted:
            versions = [
                *self._versions(table, upserts[-num_compacted:]),
                df.select(*table.columns),
            ]
            df = _get_latest_records(versions, keys).repartitionByRange(*keys)
        return Write(WriteMode.UPSERT, df, keys, num_compacted)

    def run_once(
        self, name: str, build_writes: Callable[[], Writes], **settings: object
    ) -> Run:
        """Atomically commit the result of `build_writes`, unless run `name` is already committed.

        Repeating a run with different `settings` raises ValueError, so that a stale result cannot
        be mistaken for a new one.
        """
        serialized_settings = {key: str(value) for key, value in settings.items()}
        if name not in self._runs:
            number = len(self._runs) + 1
            parts = runs.write_parts(
                self.spark, str(self.output), number, build_writes()
            )
            run = Run(number, name, self.source, serialized_settings, parts)
            runs.commit_run(self.output, [*self._runs.values(), run])
            self._runs[name] = run
        run = self._runs[name]
        if run.settings != serialized_settings:
            raise ValueError(
                f"{name} has already run with {run.settings}, not {serialized_settings}."
            )
        return run

    def run_anew(self, job: str, build_writes: Callable[[], Writes]) -> Run:
        """Commit a new run even if `job` has run before. The job must be safe to rerun."""
        return self.run_once(f"{job}/{len(self._runs) + 1}", build_writes)

    def runs_of(self, job: str) -> list[Run]:
        """Return the committed runs named `<job>/...`, oldest first."""
        return [run for name, run in self._runs.items() if name.startswith(f"{job}/")]

    def _current_parts(self, table: Table, before: Run | None = None) -> list[Part]:
        history = (
            run
            for run in self._runs.values()
            if not before or run.number < before.number
        )
        parts = [run.parts[table.name] for run in history if table.name in run.parts]
        replace_indices = [
            i for i, part in enumerate(parts) if part.mode == WriteMode.REPLACE
        ]
        if replace_indices:
            return parts[replace_indices[-1] :]
        initial_path = self.opening_path(table)
        if table.may_start_empty and not Location(self.spark, initial_path).exists():
            return parts
        return [
            Part(WriteMode.REPLACE, initial_path, runs.to_ddl(table.schema)),
            *parts,
        ]

    def _settled_and_upserts(
        self, table: Table, before: Run | None = None
    ) -> tuple[list[Part], list[Part]]:
        parts = self._current_parts(table, before)
        upserts = [part for part in parts if part.mode == WriteMode.UPSERT]
        return [part for part in parts if part.mode != WriteMode.UPSERT], upserts

    def _versions(self, table: Table, upserts: list[Part]) -> list[DataFrame]:
        """Read the `upserts` that have not been compacted into a later one, oldest first."""
        if not upserts:
            return []
        earlier_versions = self._versions(table, upserts[: -1 - upserts[-1].absorbed])
        return [*earlier_versions, self._read(upserts[-1:], table.columns)]

    def _read(self, parts: list[Part], columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read `parts` with one scan per schema, as a job may have widened a quantity to bigint."""
        paths_by_schema: dict[str, list[str]] = {}
        for part in parts:
            paths_by_schema.setdefault(part.schema, []).append(part.path)
        scans = (
            self.spark.read.schema(schema).parquet(*paths).select(*columns)
            for schema, paths in paths_by_schema.items()
        )
        return reduce(DataFrame.unionByName, scans)


def read(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    """Read tables and feeds from the warehouse at `source` with their declared schemas."""
    return Warehouse(spark, source).tables(*tables)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def _sorted_copy_run_name(parts: list[Part], key: str) -> str:
    """Build the name of the run that sorts `parts` by `key`. The last part identifies the set."""
    return "/".join(["sorted", key, *(parts[-1].path.split("/")[-2:] if parts else [])])


def _get_latest_records(versions: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    if len(versions) == 1:
        return versions[0]
    versioned = (
        df.withColumn("_version", F.lit(index)) for index, df in enumerate(versions)
    )
    latest = F.max_by(F.struct(*versions[0].columns), "_version").alias("newest")
    return (
        reduce(DataFrame.unionByName, versioned)
        .groupBy(*keys)
        .agg(latest)
        .select("newest.*")
    )


def _apply_upserts(
    base_df: DataFrame, versions: list[DataFrame], keys: Sequence[str]
) -> DataFrame:
    upserted_keys = reduce(DataFrame.unionByName, versions).select(*keys)
    return lookup_join(base_df, upserted_keys, keys, "left_anti").unionByName(
        _get_latest_records(versions, keys)
    )
