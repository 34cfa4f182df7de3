"""Upserts on plain Parquet, for merges and streams that must not read or rewrite a large table each time."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapfolio.errors import InputError
from gapfolio.operators.relational import (
    bloom_semi_join,
    union_all,
    semi_join,
    without_keys,
    without_rare_keys,
)
from gapfolio.sources import storage
from gapfolio.sources.files import COMMIT_OPTIONS

log = logging.getLogger(__name__)

RUN_PREFIX = "run-"
SIZE_RATIO = 4
HASH_BITS = 63
PAGE_ROWS = 500
# Limits on the number of lookup keys pushed down as predicates, per batch and per scan.
MAX_PROBED_KEYS, KEYS_PER_SCAN = 10_000, 250
# Parquet skips pages per value for IN lists up to this size; longer lists use only their min and max.
_MAX_IN_LIST_SIZE = 10
_COMMIT_MARKER = "_ROWS-"


class _Run(NamedTuple):
    """A folder holding the writes from version ``first`` to ``version``; ``whole`` marks a full snapshot.

    Versions may be skipped: ``due`` is the next expected version at the time this run was written.
    """

    version: int
    due: int
    first: int
    whole: int
    range_bits: int
    rows: int
    notes: frozenset[str]
    folder: str


def keyed_table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains a ``KeyedTable`` run, committed or not."""
    return any(name.startswith(RUN_PREFIX) for name in storage.list_names(spark, path))


@dataclass(frozen=True)
class KeyedTable:
    """An LSM-style table stored as *runs*: folders of Parquet files, where newer runs override older ones by key.

    Each write creates one run, which becomes visible on commit. An interrupted write therefore leaves the previous
    snapshot intact, and replaying a committed version is a no-op. The latest runs are compacted into the new one
    unless they are over ``SIZE_RATIO`` times larger, so both run count and write amplification are logarithmic.

    A run is sorted by a hash of ``located_by`` (all keys by default) and partitioned into hash ranges of at most about
    ``rows_per_file`` rows. A lookup opens only the files for its keys, and a small lookup reads only their pages.
    Reading a run with several ranges shuffles only the rows that may be requested or overridden.

    The snapshots before the last ``keep_versions`` writes stay readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    located_by: tuple[str, ...] = ()
    rows_per_file: int = 1_000_000
    keep_versions: int = 8

    def next_version(self) -> int:
        """Return the version for the next write, or 0 if nothing has been committed."""
        return max((run.version + 1 for run in self._runs()), default=0)

    def notes(self) -> frozenset[str]:
        """Return the tags attached to the latest write."""
        return next((run.notes for run in self._runs()), frozenset())

    def latest_folder(self) -> str:
        """Return a folder identifying the current snapshot, for markers that later writes must not inherit."""
        return next((run.folder for run in self._runs()), self.path)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the current snapshot, or the one preceding version ``before``, excluding rows older than ``since``."""
        runs = [run for run in self._state(before) if run.version >= since]
        merged_df = self._merged([self._scan(run.folder) for run in runs], runs)
        return self._visible(
            merged_df.filter(F.col("_version") >= since) if since else merged_df
        )

    def rows_for(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``lookup_df`` on the ``located_by`` columns."""
        return semi_join(
            self.rows_near(lookup_df, before), lookup_df, self.located_by or self.keys
        )

    def rows_near(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``rows_for`` without the final semi join: may also return rows for other keys, which may be stale."""
        runs = self._state(before)
        hashes_df = lookup_df.select(self._hash()).distinct()
        large_runs = [run for run in runs if run.range_bits]
        probes = (
            [value for (value,) in hashes_df.limit(MAX_PROBED_KEYS + 1).collect()]
            if large_runs
            else []
        )
        if not (within_probe_limit := len(probes) <= MAX_PROBED_KEYS):
            # Collect one hash per range, so the driver gets no more rows than the table has files.
            finest_bucket = _hash_bucket(max(run.range_bits for run in large_runs))
            probes = [
                value
                for _, value in hashes_df.groupBy(finest_bucket)
                .agg(F.min("_hash"))
                .collect()
            ]
        scans = [
            (
                self._scan_for(run, sorted(probes), within_probe_limit)
                if run in large_runs
                else self._scan(run.folder)
            )
            for run in runs
        ]
        join_keys = self.located_by or self.keys
        filtered_scans = [
            bloom_semi_join(scan, lookup_df, join_keys) if run in large_runs else scan
            for run, scan in zip(runs, scans)
        ]
        return self._visible(
            self._merged(filtered_scans, () if within_probe_limit else runs)
        )

    def changed_keys(self, since: int) -> DataFrame | None:
        """Return keys written or deleted from ``since`` on; None after a full rewrite or if the prior snapshot expired."""
        runs = [run for run in self._state() if run.version >= since]
        if (
            any(run.whole for run in runs)
            or _resolve_snapshot_runs(self._runs(), since) is None
        ):
            return None
        return (
            self._scan(*[run.folder for run in runs])
            .filter(F.col("_version") >= since)
            .select(*self.keys)
            .distinct()
        )

    def upsert(
        self,
        version: int,
        df: DataFrame,
        delete_where: str = "false",
        notes: Iterable[str] = (),
    ) -> None:
        """Insert or replace the rows for each key in ``df``; a row matching ``delete_where`` deletes its key instead."""
        runs = self._state()
        if runs and version <= runs[0].version:
            return
        changes_df, size = storage.materialize_with_count(
            self._marked(df, version, delete_where)
        )
        runs_to_compact = []
        while runs and runs[0].rows <= SIZE_RATIO * size:
            runs_to_compact.append(runs.pop(0))
            size += runs_to_compact[-1].rows
        merged_df = self._merged(
            [changes_df, *[self._scan(run.folder) for run in runs_to_compact]],
            runs_to_compact,
        )
        self._write(merged_df, size, version, runs[0] if runs else None, notes)
        storage.release_scratch_tables(changes_df)

    def delete(
        self, version: int, keys_df: DataFrame, notes: Iterable[str] = ()
    ) -> None:
        """Delete all rows with the given keys."""
        self.upsert(
            version,
            union_all([self._visible(self._scan()), keys_df.select(*self.keys)]),
            "true",
            notes,
        )

    def replace(self, df: DataFrame, notes: Iterable[str] = ()) -> int:
        """Overwrite the table and return the row count. ``df`` is counted first, so it should be materialized."""
        version = self.next_version()
        return self._write(
            self._marked(df, version, "false"), df.count(), version, None, notes
        )

    def expired(self) -> list[str]:
        """List folders that no retained snapshot needs. A writer deletes its own; earlier jobs' are safe to delete."""
        runs = self._runs()
        snapshots = [
            self._state(),
            *[
                _resolve_snapshot_runs(runs, run.version) or ()
                for run in runs[: self.keep_versions]
            ],
        ]
        referenced = {
            run.folder.rpartition("/")[2] for snapshot in snapshots for run in snapshot
        }
        unreferenced = (
            sorted(set(storage.list_names(self.spark, self.path)) - referenced)
            if runs
            else []
        )
        # Aborted writes also leave unreferenced folders, but one with a later version may still be in progress.
        expired_names = [
            name
            for name in unreferenced
            if name.startswith(RUN_PREFIX)
            and int(name.split("-")[1]) <= runs[0].version
        ]
        return [f"{self.path}/{name}" for name in expired_names]

    def _write(
        self,
        df: DataFrame,
        size: int,
        version: int,
        parent_run: _Run | None,
        notes: Iterable[str],
    ) -> int:
        runs = self._runs()
        expected_version = runs[0].version + 1 if runs else version
        first_version = (
            parent_run.version + 1
            if parent_run
            else min((run.first for run in runs), default=version)
        )
        range_bits = (max(size - 1, 0) // self.rows_per_file).bit_length()
        name = f"{RUN_PREFIX}{version:012d}-{expected_version}-{first_version}-{int(not parent_run)}-{range_bits}-{'_'.join(sorted(notes))}"
        folder = storage.own_folder(self.path, name)
        observation = Observation()

        bucketed_df = (df if parent_run else df.filter("NOT _deleted")).withColumn(
            "range", _hash_bucket(range_bits)
        )
        # Spread the write over several tasks, even for a small run with a single range.
        rebalanced_df = (
            bucketed_df.withColumn("_task", _hash_bucket(max(range_bits, 3)))
            .hint("rebalance", "_task")
            .drop("_task")
        )
        sorted_df = rebalanced_df.observe(
            observation, F.count("*").alias("rows")
        ).sortWithinPartitions("range", "_hash")
        page_options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.dictionary.page.size": 128 << 10,
        }
        sorted_df.write.options(**COMMIT_OPTIONS, **page_options).partitionBy(
            "range"
        ).parquet(folder, compression="zstd")
        rows_written = observation.get["rows"] if size else 0
        if self._runs()[:1] != runs[:1]:
            raise InputError(
                f"Another job has written to {self.path} meanwhile; nothing was changed, so run again."
            )
        storage.touch(self.spark, f"{folder}/{_COMMIT_MARKER}{rows_written}")
        if undeleted := [
            folder
            for folder in self.expired()
            if not storage.delete_if_owned(self.spark, folder)
        ]:
            log.info(
                "%d folders that earlier jobs wrote under %s have expired",
                len(undeleted),
                self.path,
            )
        return rows_written

    def _marked(self, df: DataFrame, version: int, delete_where: str) -> DataFrame:
        """Cast rows to the table schema and add the metadata columns; tombstones keep only their key values."""
        is_deleted = F.expr(delete_where)
        columns = [
            F.when(
                ~is_deleted | (field.name in self.keys),
                F.col(field.name).cast(field.dataType),
            ).alias(field.name)
            for field in StructType.fromDDL(self.schema)
        ]
        metadata_columns = (
            self._hash(),
            is_deleted.alias("_deleted"),
            F.lit(version).cast("long").alias("_version"),
        )
        return df.select(*columns, *metadata_columns)

    def _hash(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        columns = [
            F.col(name).cast(schema[name].dataType)
            for name in self.located_by or self.keys
        ]
        return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS).alias("_hash")

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _hash BIGINT, _deleted BOOLEAN, _version BIGINT"
        )
        return (
            reader.option("recursiveFileLookup", True)
            .parquet(*folders)
            .filter(F.lit(bool(folders)))
        )

    def _scan_for(
        self, run: _Run, hashes: Sequence[int], has_all_hashes: bool
    ) -> DataFrame:
        """Scan the run's partitions that cover the sorted hashes, pushing down a predicate if that skips most rows."""

        def scan_partitions(probes: Sequence[int]) -> DataFrame:
            folders = {
                f"{run.folder}/range={value >> (HASH_BITS - run.range_bits)}"
                for value in probes
            }
            return self._scan(
                *[
                    folder
                    for folder in sorted(folders)
                    if storage.exists(self.spark, folder)
                ]
            )

        if not (has_all_hashes and 0 < len(hashes) * PAGE_ROWS < run.rows / 2):
            return scan_partitions(hashes)
        chunks = [
            hashes[start : start + KEYS_PER_SCAN]
            for start in range(0, len(hashes), KEYS_PER_SCAN)
        ]
        return union_all(
            scan_partitions(chunk).filter(_build_hash_predicate(chunk))
            for chunk in chunks
        )

    def _merged(self, scans: Sequence[DataFrame], runs: Sequence[_Run]) -> DataFrame:
        """Merge scans ordered newest first, keeping the latest rows for each key. The last scan is the large one.

        ``runs`` are the runs scanned mostly in full. If any has several ranges, the anti join on the last scan
        shuffles only the rows that may be overridden.
        """
        if len(scans) < 2:
            return scans[0] if scans else self._scan()
        changes_df = union_all(scans[:-1])
        max_versions_df = changes_df.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        latest_df = (
            semi_join(changes_df, max_versions_df, max_versions_df.columns)
            if len(scans) > 2
            else changes_df
        )
        anti_join = (
            without_rare_keys if any(run.range_bits for run in runs) else without_keys
        )
        return anti_join(scans[-1], changes_df, self.keys).unionByName(latest_df)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").drop("_hash", "_deleted", "_version")

    def _runs(self) -> list[_Run]:
        """List the committed runs, newest first."""
        names = storage.list_names(self.spark, self.path)
        if unexpected := sorted(
            name for name in names if not name.startswith((RUN_PREFIX, "."))
        ):
            raise InputError(
                f"{self.path} holds {unexpected[-1]}, a table in another layout; choose another folder."
            )
        runs = []
        for marker in (
            storage.glob(self.spark, f"{self.path}/{RUN_PREFIX}*/{_COMMIT_MARKER}*")
            if names
            else ()
        ):
            folder, _, row_count = marker.rpartition(f"/{_COMMIT_MARKER}")
            _, *numeric_fields, notes, _ = folder.rpartition("/")[2].split("-")
            runs.append(
                _Run(
                    *map(int, numeric_fields),
                    int(row_count),
                    frozenset(notes.split("_")) - {""},
                    folder,
                )
            )
        return runs[::-1]

    def _state(self, before: int | None = None) -> list[_Run]:
        if (runs := _resolve_snapshot_runs(self._runs(), before)) is None:
            raise InputError(
                f"The state of {self.path} before version {before} has expired."
            )
        return runs


def list_expired_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the expired folders of every keyed table under ``parent``, regardless of schema."""
    paths = [f"{parent}/{name}" for name in sorted(storage.list_names(spark, parent))]
    tables = [
        KeyedTable(spark, path, "", ())
        for path in paths
        if keyed_table_exists(spark, path)
    ]
    return [folder for table in tables for folder in table.expired()]


def _resolve_snapshot_runs(
    runs: Sequence[_Run], before: int | None
) -> list[_Run] | None:
    """Return the runs of the snapshot preceding version ``before``, newest first, or None if any is missing."""
    later_runs = [run for run in runs if before is not None and run.version >= before]
    if not runs or (later_runs and before <= min(run.first for run in runs)):
        return []
    if later_runs and later_runs[-1].due > before:
        return None
    runs_by_version = {run.version: run for run in runs}
    snapshot_runs = []
    target_version = later_runs[-1].due - 1 if later_runs else runs[0].version
    while run := runs_by_version.get(target_version):
        snapshot_runs.append(run)
        if run.whole:
            return snapshot_runs
        target_version = run.first - 1
    return None


def _hash_bucket(bits: int) -> Column:
    return F.shiftright("_hash", HASH_BITS - bits)


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a binary-search predicate over sorted hashes, which is cheap per row and enables Parquet page skipping."""
    if len(hashes) <= _MAX_IN_LIST_SIZE:
        return f"_hash IN ({', '.join(f'{value}L' for value in hashes)})"
    low = hashes[: len(hashes) // 2]
    high = hashes[len(hashes) // 2 :]
    return f"(_hash <= {low[-1]}L AND {_build_hash_predicate(low)} OR _hash >= {high[0]}L AND {_build_hash_predicate(high)})"
