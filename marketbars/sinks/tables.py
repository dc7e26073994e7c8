"""Versioned output tables stored as plain Parquet or JSON folders, whose files are never overwritten.

Every write goes to a new `version=N` folder and becomes visible once committed; see `commits`. An interrupted write
therefore has no effect, a job can read the table it is replacing, and a DataFrame keeps reading the snapshot it was
created from. Concurrent writers are supported. This module never deletes files; `superseded` lists the versions that
a retention job may remove.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from marketbars.operators.ordered import latest
from marketbars.session import run_concurrently
from marketbars.sinks.commits import CommitLog, PartitionVersion, Snapshot
from marketbars.sinks.folders import Folder, escape_glob

WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    # Skip _SUCCESS markers and checksum files: without its native library, Hadoop spawns a process for every local
    # file. The commit log already records that a version is complete.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# The integer column values that identify a partition. A prefix of the values selects all partitions under it.
Numbers = int | tuple[int, ...]


def load_folders(
    spark: SparkSession,
    root: Folder,
    folder_names: Sequence[str],
    schema: StructType,
    partition_cols: Sequence[str],
    file_format: str,
    **options: str,
) -> DataFrame:
    """Read the given folders of a table, adding a `version` column. `partition_cols` are parsed from the paths."""
    schema = StructType(list(schema)).add("version", "integer")
    # With no files, the text reader has no paths from which to discover its partition columns.
    if not folder_names:
        return spark.read.schema(schema).parquet()
    paths = [escape_glob(f"{root.path}/{name}") for name in folder_names]
    rows = spark.read.load(paths, file_format, schema, basePath=root.path, **options)
    # Spark writes empty-string partition values as null. Key columns are never null, so restore the empty string.
    string_cols = [
        name for name in partition_cols if schema[name].dataType == StringType()
    ]
    return rows.selectExpr(
        *(
            f"coalesce({col}, '') AS {col}" if col in string_cols else col
            for col in schema.names
        )
    )


class VersionedTable:
    """Base class for tables stored as version folders.

    Each version is partitioned by the `partition_by` columns and then by the `split_by` columns, which are used only
    for partition pruning on read. With `sort_by`, rows are rebalanced into evenly sized files, so that many tasks
    write a large partition, and sorted within each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        max_file_rows: int = 0,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.log = CommitLog(self.folder)
        self._partition_by = partition_by
        self._levels = [*partition_by, *split_by]
        self._sort_by = sort_by
        self._format = file_format
        self._max_file_rows = max_file_rows

    def parts(self, *partitions: Numbers) -> list[PartitionVersion]:
        """Return the current parts (partition versions) of the given partitions, or of the whole table."""
        partition_names = [self._name(values) for values in partitions or [()]]
        return [
            part for part in self.log.current().parts if part.lies_in(*partition_names)
        ]

    def exists(self, partition: Numbers = ()) -> bool:
        """Return whether the given partition (by default, any) has been written, even if it is empty."""
        return bool(self.parts(partition))

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced versions. Running jobs may still use them, so delete only old ones."""
        referenced = {f"version={part.version}" for part in self.parts()}
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.glob("version=*")
            if name not in referenced
        ]

    def load(self, parts: Iterable[PartitionVersion]) -> DataFrame:
        """Read the given parts, including the `version` column."""
        folder_names = [part.folder for part in parts if part.writes]
        return load_folders(
            self.spark,
            self.folder,
            folder_names,
            self.schema,
            self._levels,
            self._format,
        )

    def _name(self, partition: Numbers) -> str:
        values = partition if isinstance(partition, tuple) else (partition,)
        return "/".join(
            f"{self._partition_by[level]}={value:d}"
            for level, value in enumerate(values)
        )

    def _add_version(
        self, rows: DataFrame, expected: Iterable[str] = ()
    ) -> list[PartitionVersion]:
        """Write an uncommitted version and return its parts, plus empty ones for `expected` partitions with no rows."""
        version = self.log.claim_version()
        rows = rows.to(self.schema)
        if self._sort_by:
            rows = rows.hint("rebalance", *self._levels).sortWithinPartitions(
                *self._levels, *self._sort_by
            )
        writer = rows.write.options(
            maxRecordsPerFile=self._max_file_rows, **WRITE_OPTIONS
        )
        writer.save(
            f"{self.folder.path}/version={version}",
            self._format,
            "errorifexists",
            self._levels,
        )
        return self._parts_written(version, expected)

    def _parts_written(
        self, version: int, expected: Iterable[str] = ()
    ) -> list[PartitionVersion]:
        if self._partition_by:
            folders = self.folder.glob(
                "/".join(
                    [
                        f"version={version}",
                        *(f"{name}=*" for name in self._partition_by),
                    ]
                )
            )
            parts = [
                PartitionVersion(version, name.partition("/")[2]) for name in folders
            ]
        else:
            parts = [
                PartitionVersion(
                    version,
                    "",
                    int(bool(self.folder.glob(f"version={version}/[!_.]*"))),
                )
            ]
        missing = set(expected) - {part.partition for part in parts}
        return parts + [
            PartitionVersion(version, name, 0)
            for name in sorted(missing)
            if not any(p.lies_in(name) for p in parts)
        ]


class Table(VersionedTable):
    """A table with dynamic partition overwrite semantics. If it is unpartitioned, each write replaces all rows."""

    def write(
        self,
        rows: DataFrame,
        replacing: Iterable[Numbers] = (),
        unless: Numbers | None = None,
    ) -> None:
        """Overwrite the partitions in `rows`, plus those in `replacing` even without new rows; `()` means all.

        The last writer of a partition wins, but the write is a no-op if the partition `unless` exists at commit time.
        Use `update` if the rows are derived from this table.
        """
        overwrite = self._replacement(rows, replacing)
        self.log.commit(
            lambda current: (
                current
                if unless is not None and self.exists(unless)
                else overwrite(current)
            )
        )

    def write_whole(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self.write(rows, [()])

    def write_with(self, write_fn: Callable[[str], DataFrame]) -> DataFrame:
        """Overwrite the table with the files `write_fn` writes to the new folder passed to it; return its result."""
        version = self.log.claim_version()
        result = write_fn(f"version={version}")
        parts = self._parts_written(version, [""])
        self.log.commit(lambda current: current._replace(parts=parts))
        return result

    def update(
        self, build_rows: Callable[[], DataFrame], replacing: Sequence[Numbers] = ()
    ) -> None:
        """Like `write`, for rows derived from this table. They are recomputed if a concurrent writer commits first."""
        self.log.commit(
            lambda current: self._replacement(build_rows(), replacing)(current)
        )

    def forget(self, parts: Iterable[PartitionVersion]) -> None:
        """Remove the given parts from the table without deleting their files or any parts that have replaced them."""
        to_remove = set(parts)
        self.log.commit(
            lambda current: current._replace(
                parts=[p for p in current.parts if p not in to_remove]
            )
        )

    def compact(self) -> None:
        """Rewrite the current partitions, including empty ones, as a single version that supersedes all others."""

        def compact_snapshot(current: Snapshot) -> Snapshot:
            if len({part.version for part in current.parts}) < 2:
                return current
            partitions = (part.partition for part in current.parts)
            return current._replace(
                parts=self._add_version(self.load(current.parts), partitions)
            )

        self.log.commit(compact_snapshot)

    def read(self, partition: Numbers = ()) -> DataFrame:
        """Read the given partition, or the whole table. The result is empty if nothing has been written yet."""
        return self.load(self.parts(partition)).drop("version")

    def partitions(self, *prefix: int) -> list[int]:
        """List the values of the written partitions one level below `prefix`, including empty partitions."""
        suffixes = (
            part.partition.split("/")[len(prefix) :]
            for part in self.parts(prefix)
            if part.partition
        )
        return sorted(
            {int(segments[0].partition("=")[2]) for segments in suffixes if segments}
        )

    def _replacement(
        self, rows: DataFrame, replacing: Iterable[Numbers]
    ) -> Callable[[Snapshot], Snapshot]:
        """Write an uncommitted version and return a function that applies the overwrite to a snapshot."""
        targets = [self._name(values) for values in replacing]
        new_parts = self._add_version(rows, targets)
        written_partitions = {part.partition for part in new_parts}

        def apply_overwrite(current: Snapshot) -> Snapshot:
            unchanged = [
                p
                for p in current.parts
                if p.partition not in written_partitions and not p.lies_in(*targets)
            ]
            return current._replace(parts=unchanged + new_parts)

        return apply_overwrite


class TieredTable(VersionedTable):
    """An append-heavy table that uses tiered compaction to limit the number of folders per partition.

    When a partition's newest `fold_at` parts are in the same tier, `fold` compacts them into one part of the next
    tier, which may cascade. After n appends there are about log n parts, and each row has been rewritten about log n
    times. `merge` may deduplicate or reduce the rows of several parts; their `version` increases in commit order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        fold_at: int = 3,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        **layout,
    ) -> None:
        if fold_at < 2:
            raise ValueError(
                f"at least two parts must be folded at a time, not {fold_at}"
            )
        super().__init__(spark, path, schema, **layout)
        self._fold_at, self._merge = fold_at, merge

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch was the last one appended. Spark replays a batch that was interrupted."""
        return (
            batch_id is not None
            and self.log.current().notes.get("batch_id") == batch_id
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        notes: Callable[[], dict] = dict,
    ) -> None:
        """Append rows, skipping a replayed batch. `notes` is called after the write to supply commit metadata."""
        if self.has_batch(batch_id):
            return
        new_parts = [part for part in self._add_version(rows) if part.writes]
        metadata = notes() | ({} if batch_id is None else {"batch_id": batch_id})
        self.log.commit(
            lambda s: (
                s
                if self.has_batch(batch_id)
                else Snapshot(s.parts + new_parts, s.notes | metadata)
            )
        )

    def fold(self) -> None:
        """Compact the tiers that are full."""
        self._merge_newest(partial(full_tiers, fold_at=self._fold_at))

    def compact(self) -> None:
        """Compact each partition into a single part."""
        self._merge_newest(len)

    def read(self, *partitions: Numbers) -> DataFrame:
        """Read and merge the rows of the given partitions, or of the whole table."""
        return self._merged(self.parts(*partitions))

    def _merged(self, parts: list[PartitionVersion]) -> DataFrame:
        rows = self.load(parts)
        if self._merge and len({part.partition for part in parts}) < len(parts):
            # Commit order may differ from the order in which writers claimed their version numbers.
            commit_order = ", ".join(dict.fromkeys(str(part.version) for part in parts))
            rows = self._merge(
                rows.withColumn(
                    "version", expr(f"array_position(array({commit_order}), version)")
                )
            )
        return rows.drop("version")

    def _merge_newest(self, count_to_merge: Callable[[list[int]], int]) -> None:
        def compact_snapshot(current: Snapshot) -> Snapshot:
            by_partition = defaultdict(list)
            for part in current.parts:
                by_partition[part.partition].append(part)
            counts = {
                name: count_to_merge([part.writes for part in parts])
                for name, parts in by_partition.items()
            }
            to_merge = {
                name: by_partition[name][-count:]
                for name, count in counts.items()
                if count > 1
            }
            if not to_merge:
                return current
            input_parts = [
                part
                for part in current.parts
                if part in to_merge.get(part.partition, ())
            ]
            unchanged = [
                part
                for part in current.parts
                if part not in to_merge.get(part.partition, ())
            ]
            new_parts = [
                part
                for part in self._add_version(self._merged(input_parts))
                if part.writes
            ]
            compacted = [
                p._replace(writes=sum(old.writes for old in to_merge[p.partition]))
                for p in new_parts
            ]
            return current._replace(parts=unchanged + compacted)

        self.log.commit(compact_snapshot)


class KeyedTable(TieredTable):
    """A merge-on-read table with one row per key, where upsert cost is roughly proportional to the changed rows.

    Changes are appended, then merged on read and during compaction. By default the latest row per key wins; a custom
    `merge` must reduce each key's rows to one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        **options,
    ) -> None:
        super().__init__(
            spark,
            path,
            schema,
            **{"merge": partial(latest, keys=key, order=["version"])} | options,
        )

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int | None = None,
        notes: Callable[[], dict] = dict,
    ) -> None:
        """Upsert rows, which must be unique by key. Streams pass `batch_id` to make batch replays idempotent."""
        if self.has_batch(batch_id):
            # Force evaluation: a streaming query commits its state only once the batch has been computed.
            changes.write.format("noop").mode("append").save()
        self.append(changes, batch_id, notes)
        self.fold()


def full_tiers(writes: Sequence[int], fold_at: int) -> int:
    """Return how many of a partition's newest parts to compact, given their write counts from oldest to newest."""
    count = 1
    while (candidate := count + fold_at - 1) <= len(writes) and max(
        writes[-candidate:-count]
    ) <= sum(writes[-count:]):
        count = candidate
    return count


def publish(rows: DataFrame, path: str, **layout) -> DataFrame:
    """Write `rows` to the `Table` at `path` and read the table back."""
    table = Table(rows.sparkSession, path, rows.schema, **layout)
    table.write(rows)
    return table.read()


def publish_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish independent tables concurrently, each under its name in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(publish, rows, f"{folder}/{name}") for name, rows in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))
