"""A directory of Parquet tables that are published together atomically.

Parquet has no transactions, so a load never modifies a file. It writes new folders and then one
small version file that lists the folders of every table::

    <root>/<table>/load=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_versions/<version>.json
    <root>/_drafts/<version>/<step>.json      checkpoint of an unpublished load

Readers use the highest version, so they see all of a load or none of it. Only one job may write
at a time. This module never deletes files; :meth:`Warehouse.unused_folders` lists the folders
that can be deleted.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.model.table import LOAD, TEXT, UPDATES, Layout, Table
from wardhouse.operators.frames import empty_frame, union_all
from wardhouse.operators.joins import (
    semi_join,
    key_range_predicate,
    lacking_key,
    build_bitmap_filter,
)
from wardhouse.sources import files
from wardhouse.sources.catalog import register_tables, get_registered_versions
from wardhouse.sources.scratch import materialize, create_scratch_folder
from wardhouse.sources.writer import apply_defaults, with_shard, write_table

# Property key for the catalog database in which each new version is registered.
DATABASE = "database"

_DRAFT_ID = "draft_id"

# Pending updates are compacted into the base table once it has fewer rows per update than this.
ROWS_PER_UPDATE = 32

# Broadcast up to this many delete keys to avoid shuffling the retained rows.
MAX_BROADCAST_KEYS = 1_000_000

_log = logging.getLogger(__name__)


class ConcurrentLoadError(RuntimeError):
    """Another job published while this one was writing."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata for one table in a version file."""

    comment: str
    schema: dict[str, Any]
    folder_column: str | None
    folders: list[str]
    last_key: int


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one version, keyed by name, and the ``properties`` published with them."""

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        stored: Mapping[str, StoredTable],
        properties: dict[str, Any],
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.version = version
        self.stored = dict(stored)
        self.properties = deepcopy(properties)
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{name} has not been loaded at {self.warehouse.root}")
        return self._updated(
            name, self._scan(name, self.stored[name].folders).drop(LOAD)
        )

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored.copy())

    def __len__(self) -> int:
        return len(self.stored)

    def read(self, table: Table) -> DataFrame:
        """Read a declared table, or return an empty DataFrame if it was never written."""
        return (
            self[table.name]
            if table.name in self
            else empty_frame(self.spark, table.schema)
        )

    def matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of ``keys``, whose rows must be distinct.

        Partitions are pruned when the key columns determine them. A lookup by a single id column
        with a Bloom filter must scan every partition, so it delegates to :meth:`sifted`.
        """
        if len(keys.columns) == 1 and keys.columns[0] in table.layout.bloom_filters:
            return self.sifted(table, keys)
        if table.name not in self:
            return self.read(table)
        return semi_join(
            self._updated(table.name, self._near(table, keys).drop(LOAD)), keys
        )

    def sifted(self, table: Table, keys: DataFrame) -> DataFrame:
        """Semi-join like :meth:`matching`, with a bitmap prefilter to reduce the shuffle.

        Intended for selective lookups in a large table. ``keys`` is evaluated several times, and
        its first column must be an integer.
        """
        if table.name not in self:
            return self.read(table)
        df = self._updated(table.name, self._near(table, keys).drop(LOAD))
        return semi_join(build_bitmap_filter(keys.select(keys.columns[0]))(df), keys)

    def columns(self, name: str) -> list[str]:
        """Return a table's stored column names, or an empty list if it was never written."""
        return (
            StructType.fromJson(self.stored[name].schema).names if name in self else []
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the table directory."""
        return self.stored[name].folders if name in self else []

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key assigned so far, including keys of deleted rows."""
        return self.stored[table.name].last_key if table.name in self else 0

    def written_since(self, baseline: Snapshot) -> dict[str, DataFrame]:
        """Return the rows in folders added since ``baseline``, keyed by table name."""
        dfs_by_table = defaultdict(list)
        for name in self:
            if new_folders := set(self.folders(name)) - set(baseline.folders(name)):
                dfs_by_table[name.removesuffix(UPDATES)].append(
                    self._scan(name, new_folders).drop(LOAD)
                )
        return {name: union_all(dfs) for name, dfs in dfs_by_table.items()}

    def partitions_written_since(self, baseline: Snapshot, name: str) -> DataFrame:
        """Return all rows, old and new, in partitions with a folder added since ``baseline``."""
        return self._updated(
            name, self._scan(name, self._touched_since(baseline, name)).drop(LOAD)
        )

    def kept_beside(self, baseline: Snapshot, name: str) -> DataFrame:
        """Return the rows in :meth:`partitions_written_since` but not in :meth:`written_since`."""
        retained_folders = self._touched_since(baseline, name) & set(
            baseline.folders(name)
        )
        df = self._scan(name, retained_folders).drop(LOAD)
        updates_name = name + UPDATES
        if updates_name in self and self.folders(updates_name) != baseline.folders(
            updates_name
        ):
            return lacking_key(
                df, self[updates_name].select(self.columns(updates_name)[0])
            )
        return self._updated(name, df)

    def _touched_since(self, baseline: Snapshot, name: str) -> set[str]:
        changed_partitions = set(
            map(_partition_of, set(self.folders(name)) - set(baseline.folders(name)))
        )
        return {
            folder
            for folder in self.folders(name)
            if _partition_of(folder) in changed_partitions
        }

    def _near(self, table: Table, keys: DataFrame) -> DataFrame:
        """Scan the table, pruned to the partitions and shard key range covered by ``keys``."""
        folders, layout = self.folders(table.name), table.layout
        sharded_keys = with_shard(keys, layout)
        if layout.folder_column in sharded_keys.columns and len(folders) > 1:
            path_rows = (
                sharded_keys.select(_partition_path(layout.folder_column))
                .distinct()
                .collect()
            )
            partitions = {row[0] for row in path_rows}
            folders = [
                folder for folder in folders if _partition_of(folder) in partitions
            ]
        df = self._scan(table.name, folders)
        if folders and layout.shard_by in keys.columns:
            df = df.filter(key_range_predicate(keys.select(layout.shard_by)))
        return df

    def _updated(self, name: str, df: DataFrame) -> DataFrame:
        if name + UPDATES not in self:
            return df
        updates = self[name + UPDATES]
        return union_all([lacking_key(df, updates.select(updates.columns[0])), updates])

    def _scan(self, name: str, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self.stored[name].schema).add(LOAD, TEXT)
        if not folders:
            return empty_frame(self.spark, schema)
        base_path = f"{self.warehouse.root}/{name}"
        paths = tuple(f"{base_path}/{folder}" for folder in sorted(folders))
        # Folders are immutable, so reuse the scan to avoid listing their files again.
        if paths not in self._scans:
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            self._scans[paths] = reader.parquet(*paths)
        return self._scans[paths]


class Draft(Snapshot):
    """The next version, whose writes are visible only to itself until :meth:`publish`.

    Different tables may be written from different threads.
    """

    _saving = Lock()

    def freeze(self) -> Snapshot:
        """Return a snapshot of the draft that is unaffected by later writes."""
        return Snapshot(self.warehouse, self.version, self.stored, self.properties)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as written."""
        self.stored.pop(table.name + UPDATES, None)
        return self._write(table, df, keep=[])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the new rows as written."""
        return self._write(table, df, keep=self.folders(table.name))

    def insert_absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows whose natural key is not in the table. ``df`` must be unique on that key."""
        if table.name in self:
            df = lacking_key(df, self[table.name].select(*table.natural_key))
        return self.append(table, df)

    def merge(self, table: Table, df: DataFrame, replacing: DataFrame) -> None:
        """Delete the rows that match ``replacing`` on all of its columns, then insert ``df``.

        Only folders containing a deleted row are rewritten. ``replacing`` is evaluated more than
        once, so it should be cheap to compute.
        """
        affected_folders = self._folders_holding(table, replacing)
        retained_rows = None
        if affected_folders:
            existing_rows = self._scan(table.name, affected_folders).drop(LOAD)
            if replacing.count() <= MAX_BROADCAST_KEYS:
                retained_rows = lacking_key(existing_rows, F.broadcast(replacing))
            else:
                df = union_all(
                    [apply_defaults(df, table), lacking_key(existing_rows, replacing)]
                )
        self._write(
            table,
            df,
            set(self.folders(table.name)) - set(affected_folders),
            retained_rows,
        )

    def revise(self, table: Table, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, merging only the rows that differ."""
        if table.name not in self:
            self.append(table, new_rows)
            return
        tagged_rows = union_all(
            df.to(table.schema).withColumn("_is_new", F.lit(is_new))
            for df, is_new in ((old_rows, False), (new_rows, True))
        )
        diff = materialize(
            tagged_rows.groupBy(*table.columns)
            .agg(
                F.every("_is_new").alias("_added"),
                (~F.some("_is_new")).alias("_removed"),
            )
            .filter("_added OR _removed")
        )
        if not diff.isEmpty():
            merge_keys = [
                name for name in (*table.natural_key, table.layout.partition_by) if name
            ]
            added = diff.filter("_added")
            removed = diff.filter("_removed")
            self.merge(table, added.select(*table.columns), removed.select(*merge_keys))

    def supersede(self, table: Table, df: DataFrame) -> None:
        """Update rows by surrogate key using merge-on-read.

        For updates scattered across a large table, rewriting the affected folders would rewrite
        the whole table. Instead, updates go to a small table that is merged in at read time, and
        are compacted once there are enough to justify a full rewrite.
        """
        updates_table = replace(
            table, name=table.name + UPDATES, surrogate_key=None, layout=Layout()
        )
        retained_updates = lacking_key(
            self.read(updates_table), df.select(table.surrogate_key)
        )
        pending_count = self.replace(
            updates_table, union_all([retained_updates, df])
        ).count()
        if (
            pending_count * ROWS_PER_UPDATE
            > self._scan(table.name, self.folders(table.name)).count()
        ):
            self.replace(table, self[table.name])

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns."""
        self.merge(table, self.read(table).limit(0), keys)

    def rewrite(
        self,
        table: Table,
        folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact ``folders`` into one load with fewer, larger files, applying ``transform``."""
        df = transform(self._scan(table.name, folders).drop(LOAD))
        self._write(table, df, keep=set(self.folders(table.name)) - set(folders))

    def drop(self, names: Iterable[str]) -> None:
        """Drop tables from this version, which resets their surrogate key sequences."""
        for name in names:
            self.stored.pop(name, None)
            self.stored.pop(name + UPDATES, None)

    def save(self) -> None:
        """Checkpoint the draft so that :meth:`Warehouse.saved_draft` can restore it."""
        folder = f"{self.warehouse.root}/_drafts/{self.version:08d}"
        with self._saving:
            self.properties.setdefault(_DRAFT_ID, uuid4().hex)
            files.append_text(self.spark, folder, self._as_json())

    def publish(self) -> Snapshot:
        """Commit the draft atomically, making all of its writes visible to readers."""
        path = self.warehouse.version_file(self.version)
        try:
            files.create_text(self.spark, path, self._as_json())
        except FileExistsError as error:
            raise ConcurrentLoadError(f"{path} was published by another job") from error
        _log.info("Published version %d of %s", self.version, self.warehouse.root)
        if DATABASE in self.properties:
            register_tables(self, self.properties[DATABASE])
        return self.freeze()

    def _write(
        self,
        table: Table,
        df: DataFrame,
        keep: Collection[str],
        retained_rows: DataFrame | None = None,
    ) -> DataFrame:
        load_folder = f"{LOAD}={self.version:08d}-{uuid4().hex[:12]}"
        path = f"{self.warehouse.root}/{table.name}/{load_folder}"
        last_key = self.last_key(table)
        schema = write_table(df, table, path, last_key, retained_rows)
        written_rows = self.spark.read.schema(schema).parquet(path)
        if table.surrogate_key:
            last_key = max(
                last_key, written_rows.agg(F.max(table.surrogate_key)).first()[0] or 0
            )
        partition_column = table.layout.folder_column
        if partition_column:
            new_folders = [
                f"{load_folder}/{partition}"
                for partition in files.list_names(self.spark, path)
            ]
        else:
            new_folders = [] if keep and written_rows.isEmpty() else [load_folder]
        self.stored[table.name] = StoredTable(
            table.comment,
            schema.jsonValue(),
            partition_column,
            sorted([*keep, *new_folders]),
            last_key,
        )
        _log.info(
            "Wrote %s: %d new folders, %d kept", table.name, len(new_folders), len(keep)
        )
        return written_rows

    def _folders_holding(self, table: Table, keys: DataFrame) -> list[str]:
        """Return the folders with a row matching ``keys``. Only folder names are collected."""
        if not self.folders(table.name):
            return []
        partition_columns = [
            column for column in (LOAD, table.layout.folder_column) if column
        ]
        partitions = (
            semi_join(self._near(table, keys), keys)
            .select(*partition_columns)
            .distinct()
        )
        return [
            row[0]
            for row in partitions.select(_partition_path(*partition_columns)).collect()
        ]

    def _as_json(self) -> str:
        # Copy the properties first, so they never refer to a write missing from the table metadata.
        properties = deepcopy(self.properties)
        tables = {
            name: asdict(table) for name, table in sorted(self.stored.copy().items())
        }
        return json.dumps({"properties": properties, "tables": tables})


class Warehouse:
    """Versioned tables under ``root``, which defaults to a new folder in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )
        version_files = files.list_names(spark, f"{self.root}/_versions")
        self._latest = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )

    def current(self) -> Snapshot:
        """Return the latest published snapshot, which has no tables before the first load."""
        while files.exists(self.spark, self.version_file(self._latest + 1)):
            self._latest += 1
        return self.at(self._latest)

    def at(self, version: int) -> Snapshot:
        """Return a published version, which stays readable while its folders are retained."""
        if version == 0:
            return Snapshot(self, 0, {}, {})
        text = files.read_text(self.spark, self.version_file(version))
        return Snapshot(self, version, *_parse_version_file(text))

    def draft(self) -> Draft:
        """Start the next version from the current one."""
        current = self.current()
        current.properties.pop(_DRAFT_ID, None)
        return Draft(self, current.version + 1, current.stored, current.properties)

    def saved_draft(self) -> Draft | None:
        """Return the last saved draft, or ``None`` if there is none or it has been published.

        If other versions were published in the meantime, the draft's version number is already
        in use and publishing it will fail.
        """
        versions = files.list_names(self.spark, f"{self.root}/_drafts")
        draft_json = versions and files.read_latest_text(
            self.spark, f"{self.root}/_drafts/{versions[-1]}"
        )
        if not draft_json:
            return None
        draft = Draft(self, int(versions[-1]), *_parse_version_file(draft_json))
        published = self.at(min(draft.version, self.current().version))
        return (
            None
            if published.properties.get(_DRAFT_ID) == draft.properties[_DRAFT_ID]
            else draft
        )

    def publish_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table, publish the new version and return the rows as written."""
        draft = self.draft()
        written_rows = draft.replace(table, df)
        draft.publish()
        return written_rows

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders left by failed loads or used only by expired versions.

        The last ``keep_versions`` versions are retained. Folders of the version being written, a
        saved draft, or a version registered in the catalog are never listed.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        current = self.current()
        min_version = max(current.version - keep_versions + 1, 0)
        versions = {
            *range(min_version, current.version + 1),
            *get_registered_versions(self.spark, self.root),
        }
        retained_snapshots = [*map(self.at, versions), self.saved_draft() or current]
        referenced_paths = {
            f"{self.root}/{name}/{folder}"
            for snapshot in retained_snapshots
            for name in snapshot
            for folder in snapshot.folders(name)
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced_paths}
        load_paths = [
            f"{self.root}/{name}/{load_folder}"
            for name in files.list_names(self.spark, self.root)
            for load_folder in files.list_names(self.spark, f"{self.root}/{name}")
            if f"{LOAD}=" < load_folder < f"{LOAD}={current.version + 1:08d}"
        ]
        candidates = [path for path in load_paths if path not in referenced_parents]
        for path in referenced_parents.intersection(load_paths):
            candidates += [
                f"{path}/{partition}"
                for partition in files.list_names(self.spark, path)
            ]
        return sorted(set(candidates) - referenced_paths)

    def version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"


def _parse_version_file(text: str) -> tuple[dict[str, StoredTable], dict[str, Any]]:
    metadata = json.loads(text)
    tables = {name: StoredTable(**table) for name, table in metadata["tables"].items()}
    return tables, metadata["properties"]


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _partition_path(*columns: str) -> Column:
    """Build each row's Hive-style partition path, formatted as ``name=value/name=value``."""
    return F.concat_ws(
        "/", *(F.concat_ws("=", F.lit(column), column) for column in columns)
    )
