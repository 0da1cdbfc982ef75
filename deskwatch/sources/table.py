"""Atomic, idempotent writes to plain Parquet, as an alternative to a table format's ``MERGE INTO``.

Each write stores its changed rows in a new directory (a segment) and then publishes a small manifest
listing the current segments. Readers merge on read, taking each key's row from the latest segment
that contains it. Write cost is therefore proportional to the changes, partial writes are never
visible, and files are immutable. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.operators.joins import null_safe_join
from deskwatch.session import apply_defaults, cached
from deskwatch.sources.parquet import require_columns
from deskwatch.sources.pruning import apply_pruning_filters
from deskwatch.workspace import HadoopFileSystem

# Idempotency key for a write: a micro-batch ID or a load name.
LoadId = int | str | None

_SEGMENT = "_segment"
_SEGMENT_FOLDER_PATTERN = re.compile(
    rf"{_SEGMENT}=(?P<segment>(?P<version>\d+)-[0-9a-f]+)"
)
_DELETED = "_deleted"
_MERGE_FAN_IN = 8
_SMALL_SEGMENT_BYTES = 2**20
_FULL_SEGMENT = 2**34

# How long compacted segments are retained for in-flight readers.
GRACE_SECONDS = 6 * 3600


class StorageConflictError(ValueError):
    """The directory holds data managed by a different kind of job, which a write would corrupt."""


@dataclass(frozen=True)
class _Manifest:
    columns: dict
    keys: list[str]
    partition_by: str | None
    cluster_by: str | None
    version: int = 0
    # Segment name to size in bytes, oldest first.
    segments: dict[str, int] = field(default_factory=dict)
    last_batch: int = -1
    loads: list[str] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    @property
    def layout(self) -> list[str]:
        return list(filter(None, [self.partition_by, self.cluster_by]))

    def has(self, load_id: LoadId) -> bool:
        return (
            load_id <= self.last_batch
            if isinstance(load_id, int)
            else load_id in self.loads
        )

    def noting(self, load_id: LoadId) -> _Manifest:
        if isinstance(load_id, int):
            return replace(self, last_batch=load_id)
        return self if load_id is None else replace(self, loads=[*self.loads, load_id])

    def worth_merging(self) -> list[str]:
        """Return the segments to compact, starting at the oldest one no larger than all later ones combined.

        Compaction at least doubles that segment, so n writes result in O(log n) segments and rewrites
        per row. Tables without keys gain nothing from rewriting a segment that is already large.
        """
        names = list(self.segments)
        sizes = list(self.segments.values())
        start_index, newer_bytes = len(names), 0
        for i in reversed(range(len(names))):
            if not self.keys and sizes[i] > _FULL_SEGMENT:
                break
            if sizes[i] <= max(newer_bytes, _SMALL_SEGMENT_BYTES):
                start_index = i
            newer_bytes += sizes[i]
        return names[start_index:]

    def newest(self, rows: DataFrame, segments: int) -> DataFrame:
        """Return the latest row or tombstone per key. ``segments`` is the number of segments scanned."""
        if segments < 2 or not self.keys:
            return rows
        latest_row = F.max_by(F.struct(*self.values, _DELETED, _SEGMENT), _SEGMENT)
        return (
            rows.groupBy(*self.keys)
            .agg(latest_row.alias("_row"))
            .select(*self.keys, "_row.*")
        )

    def live(self, rows: DataFrame) -> DataFrame:
        return rows.where(~F.col(_DELETED)).select(*self.schema.names)


class Table:
    """A Parquet-backed table with one current row per key, or append-only if it has no keys."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_defaults(spark)
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._known: _Manifest | None = None
        # Segments written by this instance, mapped to the last time each was part of the table.
        self._written: dict[str, float] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> Table:
        """Open the table at ``path``, creating it if it does not exist.

        Rows are partitioned by ``partition_by`` and clustered by the integer column ``cluster_by``.
        If the table has keys, both columns are added to them. An incompatible existing table raises
        an error before anything is written.
        """
        table = cls(spark, path)
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        keys = (
            list(dict.fromkeys(filter(None, [*keys, partition_by, cluster_by])))
            if keys
            else []
        )
        if table._files.exists(f"{path}/_spark_metadata"):
            raise StorageConflictError(f"{path} holds a table that a stream appends to")
        if not table.exists():
            table._publish(
                _Manifest(schema.jsonValue(), keys, partition_by, cluster_by)
            )
        manifest = table._manifest()
        require_columns(manifest.schema, schema, path)
        if (set(manifest.keys), manifest.partition_by, manifest.cluster_by) != (
            set(keys),
            partition_by,
            cluster_by,
        ):
            raise StorageConflictError(
                f"{path} holds a table with the keys {manifest.keys} and the layout {manifest.layout}"
            )
        return table

    @classmethod
    def save(
        cls,
        rows: DataFrame,
        path: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> Table:
        """Overwrite the table at ``path`` with ``rows``."""
        table = cls.create(
            rows.sparkSession, path, rows.schema, keys, partition_by, cluster_by
        )
        table._commit(replace(table._manifest(), segments={}, loads=[]), rows)
        return table

    def exists(self) -> bool:
        def is_missing(version: int) -> bool:
            return not self._files.is_file(self._manifest_file(version))

        # Versions are contiguous, so exponential search finds the latest without a directory listing.
        known_version = -1 if self._known is None else self._known.version
        step = 1
        while not is_missing(known_version + step):
            step *= 2
        if num_new_versions := bisect_left(
            range(known_version + 1, known_version + step),
            True,
            lo=step // 2,
            key=is_missing,
        ):
            self._known = self._version(known_version + num_new_versions)
        return self._known is not None

    def has(self, load_id: LoadId) -> bool:
        """Return whether a write with this ID has already been committed."""
        return self._manifest().has(load_id)

    def folders(self) -> list[str]:
        """Return the active segment paths. Other directories under ``data`` only serve readers of older versions."""
        return [self._folder(name) for name in self._manifest().segments]

    def leftovers(self, grace_seconds: float = GRACE_SECONDS) -> list[str]:
        """Return the segment paths not needed by any write, or by any reader started within the grace period.

        The paths are only listed, because a job never deletes files written by an earlier run.
        """
        versions = range(self._manifest().version + 1)
        cutoff_time = time.time() - grace_seconds
        num_older = bisect_left(
            versions,
            True,
            key=lambda version: self._files.modified(self._manifest_file(version))
            > cutoff_time,
        )
        cutoff_manifest = self._version(max(num_older - 1, 0))
        matches = (
            _SEGMENT_FOLDER_PATTERN.fullmatch(name)
            for name in self._files.names(f"{self.path}/data")
        )
        candidates = (
            match["segment"]
            for match in matches
            if match and int(match["version"]) <= cutoff_manifest.version
        )
        return [
            self._folder(segment)
            for segment in candidates
            if segment not in cutoff_manifest.segments
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        manifest = self._manifest()
        segments = list(manifest.segments)
        if len(segments) < 2 or not manifest.keys:
            return manifest.live(self._scan(manifest, segments))
        # The oldest segment is usually by far the largest, so use an anti join to avoid aggregating it.
        base_df = self._scan(manifest, segments[:1])
        delta_df = self._scan(manifest, segments[1:])
        unchanged_df = null_safe_join(
            base_df, delta_df.select(*manifest.keys), manifest.keys, "left_anti"
        )
        return manifest.live(
            unchanged_df.unionByName(manifest.newest(delta_df, len(segments) - 1))
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, which holds a subset of the key columns.

        If it includes the partition or cluster column, the scan is pruned on that column.
        """
        manifest = self._manifest()
        if manifest.keys and not set(keys_df.columns) <= set(manifest.keys):
            raise ValueError(
                f"{keys_df.columns} are not all key columns of {self.path}"
            )
        rows = self._scan(manifest, list(manifest.segments))
        if not manifest.segments:
            return manifest.live(rows)
        pruned_df = apply_pruning_filters(
            rows, keys_df, manifest.partition_by, manifest.cluster_by
        )
        matched_df = null_safe_join(
            pruned_df, keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return manifest.live(manifest.newest(matched_df, len(manifest.segments)))

    def fetched(self, keys_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager that caches the result of :meth:`lookup` for reuse."""
        return (cached if self._manifest().segments else nullcontext)(
            self.lookup(keys_df)
        )

    def append(self, rows: DataFrame, load_id: LoadId = None) -> None:
        """Append rows. If the table has keys, they replace existing rows with the same key."""
        manifest = self._manifest()
        if manifest.has(load_id):
            return
        manifest = self._commit(manifest.noting(load_id), rows)
        if len(segments_to_merge := manifest.worth_merging()) >= _MERGE_FAN_IN:
            self._merge(manifest, segments_to_merge)

    def upsert(
        self,
        rows: DataFrame,
        load_id: LoadId = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert or update ``rows``, which must have one row per key.

        ``replacing`` holds the existing rows that ``rows`` supersedes. Those whose key is missing
        from ``rows`` are deleted, and unchanged ones are not rewritten.
        """
        manifest = self._manifest()
        if not manifest.keys:
            raise ValueError(f"{self.path} has no keys")
        if replacing is not None and manifest.segments:
            value_struct = F.struct(*manifest.values, F.lit(False).alias(_DELETED))
            new_df = rows.select(*manifest.keys, value_struct.alias("_new"))
            old_df = replacing.select(*manifest.keys, value_struct.alias("_old"))
            changed_df = null_safe_join(new_df, old_df, manifest.keys, "full").where(
                ~F.col("_new").eqNullSafe(F.col("_old"))
            )
            rows = changed_df.select(*manifest.keys, "_new.*").fillna({_DELETED: True})
        self.append(rows, load_id)

    def accumulate(
        self, totals_df: DataFrame, load_id: LoadId, greatest: Sequence[str] = ()
    ) -> None:
        """Upsert ``totals_df``, adding its values to the stored ones, or taking the max for columns in ``greatest``."""
        manifest = self._manifest()
        if not manifest.segments:
            self.upsert(totals_df, load_id)
        elif not manifest.has(load_id):
            with cached(totals_df):
                grouped = (
                    self.lookup(totals_df.select(*manifest.keys))
                    .unionByName(totals_df)
                    .groupBy(*manifest.keys)
                )
                agg_exprs = (
                    (F.max if name in greatest else F.sum)(name).alias(name)
                    for name in manifest.values
                )
                self.upsert(grouped.agg(*agg_exprs), load_id)

    def compact(self) -> None:
        """Rewrite the table as a single segment with one stored row per key."""
        manifest = self._manifest()
        if manifest.segments:
            self._merge(manifest, list(manifest.segments))

    def delete(self, condition: Column) -> None:
        """Delete matching rows from a table without keys, compacting affected and non-full segments into one."""
        manifest = self._manifest()
        if manifest.keys:
            raise ValueError(f"{self.path} has keys; its rows are deleted by an upsert")
        affected_df = (
            self._scan(manifest, list(manifest.segments))
            .where(condition)
            .select(_SEGMENT)
            .distinct()
        )
        affected_segments = {row[_SEGMENT] for row in affected_df.collect()}
        retained_segments = {
            name: size
            for name, size in manifest.segments.items()
            if size > _FULL_SEGMENT and name not in affected_segments
        }
        if segments_to_rewrite := [
            name for name in manifest.segments if name not in retained_segments
        ]:
            rows = self._scan(manifest, segments_to_rewrite).where(
                ~condition.eqNullSafe(True)
            )
            self._commit(
                replace(manifest, segments=retained_segments),
                rows.hint("rebalance", *manifest.layout),
            )

    def free(self, grace_seconds: float) -> None:
        """Delete segments written by this instance that have been unused for more than ``grace_seconds``."""
        self._clear_up(set(self._manifest().segments), grace_seconds)

    def _folder(self, segment: str) -> str:
        return f"{self.path}/data/{_SEGMENT}={segment}"

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:012d}.json"

    def _version(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._files.read(self._manifest_file(version))))

    def _manifest(self) -> _Manifest:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._known

    def _publish(self, manifest: _Manifest) -> _Manifest:
        self._files.publish(
            self._manifest_file(manifest.version), json.dumps(asdict(manifest))
        )
        self._known = manifest
        return manifest

    def _commit(self, manifest: _Manifest, rows: DataFrame) -> _Manifest:
        version = manifest.version + 1
        segment = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        is_deleted = (
            F.col(_DELETED)
            if _DELETED in rows.columns
            else F.lit(False).alias(_DELETED)
        )
        rows = rows.select(*manifest.schema.names, is_deleted)
        require_columns(rows.schema, manifest.schema, f"a write to {self.path}")
        rows = (
            rows.sortWithinPartitions(manifest.layout) if manifest.cluster_by else rows
        )
        rows.write.parquet(self._folder(segment), partitionBy=manifest.partition_by)
        segments = manifest.segments | {
            segment: self._files.size(self._folder(segment))
        }
        recent = {*self._known.segments, segment}
        new_manifest = self._publish(
            replace(manifest, version=version, segments=segments)
        )
        self._written[segment] = time.monotonic()
        self._clear_up(recent, GRACE_SECONDS)
        return new_manifest

    def _clear_up(self, recent: set[str], grace_seconds: float) -> None:
        """Delete this writer's expired segments. Segments from other writers are never deleted."""
        for segment, last_used in list(self._written.items()):
            if segment in recent:
                self._written[segment] = time.monotonic()
            elif time.monotonic() - last_used > grace_seconds:
                self._files.remove(self._folder(segment))
                del self._written[segment]

    def _merge(self, manifest: _Manifest, newest: list[str]) -> None:
        older_segments = {
            name: size for name, size in manifest.segments.items() if name not in newest
        }
        rows = manifest.newest(self._scan(manifest, newest), len(newest))
        if not older_segments:
            rows = manifest.live(rows)
        self._commit(
            replace(manifest, segments=older_segments),
            rows.hint("rebalance", *manifest.layout),
        )

    def _scan(self, manifest: _Manifest, segments: list[str]) -> DataFrame:
        storage_schema = manifest.schema.add(_DELETED, "boolean").add(
            _SEGMENT, "string"
        )
        if not segments:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(storage_schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*map(self._folder, segments))
