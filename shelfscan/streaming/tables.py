"""Parquet tables written by a streaming query, one micro-batch at a time.

Each batch writes only to the folder named after its batch id and reads only earlier folders. Replaying a batch
after a restart is therefore idempotent, and readers never see a partially written folder.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators.lookup import Lookup
from shelfscan.sources.folders import (
    list_complete_folders,
    resolve_hadoop_path,
    parse_numeric_suffixes,
    size_in_bytes,
)
from shelfscan.sources.scratch import materialize
from shelfscan.sources.tables import save_table

MAX_LISTED_KEY_BYTES = 64 * 1024


@dataclass(frozen=True)
class AppendedTable:
    """An append-only Parquet table with one partition per batch."""

    spark: SparkSession
    folder: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's partition and read it back."""
        return save_table(df, f"{self.folder}/batch={batch_id}")

    def read(self, before: float = math.inf) -> DataFrame | None:
        """Read the batches with an id below ``before`` (all by default), or return None if there are none."""
        batch_ids = parse_numeric_suffixes(
            "batch=", list_complete_folders(self.spark, self.folder)
        )
        paths = [
            f"{self.folder}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id < before
        ]
        return self.spark.read.parquet(*paths) if paths else None


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch replaces or appends rows by key. Keys must not be null.

    Each batch writes only its delta. After ``snapshot_every`` batches totalling at least a quarter of the table's
    size, or after ``snapshot_every ** 2`` batches, the current rows are compacted into a snapshot that supersedes
    all earlier folders. Snapshots are sorted by key to enable data skipping, and then by row hash to spread hot
    keys across several files.

    Folders written by this instance are deleted only once two snapshots have superseded them, so slow readers can
    finish. Folders from earlier runs are not deleted; :meth:`superseded` lists them.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 16
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self._folders())

    def rows_of(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the rows matching ``keys`` (the full key or a prefix of it) as they were prior to batch ``before``."""
        if not (prior_folders := self._folders(before)):
            return self._current([])
        return self._current(prior_folders, Lookup(keys.distinct(), keys.columns))

    def replace(
        self, df: DataFrame, batch_id: int, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite all rows for the keys in ``df``, delete those for ``cleared`` keys and return the written rows."""
        return self._save(_with_batch_metadata(df, batch_id), batch_id, cleared).select(
            df.columns
        )

    def add(
        self, df: DataFrame, batch_id: int, cleared: DataFrame | None = None
    ) -> None:
        """Append ``df``, deleting existing rows only for the ``cleared`` keys."""
        self._save(_with_batch_metadata(df, batch_id, adds=True), batch_id, cleared)

    def merge(
        self,
        updates: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``combine`` to the union of ``updates`` and the existing rows for its keys, and upsert the result."""
        if self._folders(before=batch_id):
            updates = materialize(updates)
            updates = updates.unionByName(
                self.rows_of(updates.select(*self.keys), batch_id)
            )
        return self.replace(combine(updates), batch_id)

    def superseded(self) -> list[str]:
        """List folders older than the second-latest snapshot, which neither readers nor replayed batches need."""
        names = list_complete_folders(self.spark, self.folder)
        cutoff = max(parse_numeric_suffixes("before-", names)[:-1], default=0)
        prefixes = ("before-", "batch-")
        return [
            f"{self.folder}/{p}{n}"
            for p in prefixes
            for n in parse_numeric_suffixes(p, names)
            if n < cutoff
        ]

    def _save(
        self, entries: DataFrame, batch_id: int, cleared: DataFrame | None
    ) -> DataFrame:
        if self._needs_snapshot(prior_folders := self._folders(before=batch_id)):
            current = self._current(prior_folders)
            snapshot = current.orderBy(*self.keys, F.xxhash64(*current.columns))
            self._write(
                _with_batch_metadata(snapshot, batch_id - 1), f"before-{batch_id}"
            )
            for path in self._written.intersection(self.superseded()):
                file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
                self._written.remove(path)
        if cleared is not None:
            tombstones = _with_batch_metadata(
                cleared.select(*self.keys).distinct(), batch_id, is_row=False
            )
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        return self._write(entries, f"batch-{batch_id}").filter("_is_row")

    def _write(self, entries: DataFrame, name: str) -> DataFrame:
        self._written.add(f"{self.folder}/{name}")
        return save_table(entries, f"{self.folder}/{name}")

    def _needs_snapshot(self, folders: list[str]) -> bool:
        if len(folders) <= self.snapshot_every:
            return False
        base_size, *delta_sizes = (
            size_in_bytes(self.spark, folder) for folder in folders
        )
        return (
            4 * sum(delta_sizes) >= base_size
            or len(delta_sizes) >= self.snapshot_every**2
        )

    def _folders(self, before: float = math.inf) -> list[str]:
        """Return the paths of the latest snapshot and subsequent batches, oldest first."""
        names = list_complete_folders(self.spark, self.folder)
        snapshot_ids = [
            n for n in parse_numeric_suffixes("before-", names) if n <= before
        ][-1:]
        start_id = max(snapshot_ids, default=0)
        batch_ids = [
            n for n in parse_numeric_suffixes("batch-", names) if start_id <= n < before
        ]
        return [f"{self.folder}/before-{n}" for n in snapshot_ids] + [
            f"{self.folder}/batch-{n}" for n in batch_ids
        ]

    def _current(
        self, folders: list[str], key_lookup: Lookup | None = None
    ) -> DataFrame:
        entries = self._entries(folders)
        rows = entries.filter("_is_row")
        if key_lookup is not None:
            rows = key_lookup.join_to(
                rows.filter(_scan_filter(key_lookup)), rows.columns, "left_semi"
            )
        if len(folders) > 1:
            overwrites = self._entries(folders[1:]).filter("_adds IS NOT TRUE")
            latest_overwrites = overwrites.groupBy(*self.keys).agg(
                F.max("_batch").alias("_last")
            )
            rows = Lookup(latest_overwrites, self.keys).join_to(
                rows, rows.columns, "left"
            )
            rows = rows.filter("_last IS NULL OR _last <= _batch")
        return rows.select(entries.drop("_batch", "_is_row", "_adds").columns)

    def _entries(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint, _is_row boolean, _adds boolean"
        return self.spark.read.schema(schema).parquet(*folders)


def _scan_filter(key_lookup: Lookup) -> Column:
    """Build a pushdown predicate to skip Parquet row groups: an IN list for small key sets, otherwise a key range."""
    key = F.col(key_lookup.keys[0])
    if key_lookup.size_in_bytes <= MAX_LISTED_KEY_BYTES:
        return key.isin({value for (value,) in key_lookup.table.select(key).collect()})
    return key.between(*key_lookup.table.agg(F.min(key), F.max(key)).first())


def _with_batch_metadata(
    df: DataFrame, batch_id: int, is_row: bool = True, adds: bool = False
) -> DataFrame:
    return df.withColumns(
        {
            "_batch": F.lit(batch_id).cast("bigint"),
            "_is_row": F.lit(is_row),
            "_adds": F.lit(adds),
        }
    )
