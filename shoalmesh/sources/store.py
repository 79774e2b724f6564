"""Versioned Parquet tables with atomic multi-table commits.

Data files are immutable. A job writes new files and then commits a versioned manifest that lists
each table's current files. Readers use the latest manifest, so partial output from a failed job is
never visible and rerunning the job is always safe. Only one writer is supported at a time.

Superseded files are retained for readers of earlier snapshots. A run can garbage-collect the files
it wrote itself; files from earlier runs are only listed, never deleted.
"""

import json
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoalmesh.plans.joins import build_key_range_filter, prefilter_by_keys
from shoalmesh.plans.layout import (
    Layout,
    partition_by_key_ranges,
    by_location,
    sort_by_keys,
)
from shoalmesh.plans.limits import limit
from shoalmesh.plans.scratch import resolve_output_dir, materialize_with_metrics
from shoalmesh.sources.filesystem import Folder, OwnFile, ScratchFolder
from shoalmesh.sources.formats import write_parquet

_MANIFESTS = "_manifests"
_ANY_MANIFEST = "[0-9]*.json"
_ALL_DATA_FILES = {"recursiveFileLookup": True, "pathGlobFilter": "part-*"}
# Up to this many files, scanning them is faster than computing which ones a batch can skip.
_FEW_FILES = 32
# Minimum number of output files for the rows that a merge changes in a spatially clustered table.
_FILES_FOR_CHANGES = 4
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass
class _TrackedFile:
    """A data file or manifest written by this run, with the time it was written or last current."""

    file: OwnFile
    folder: ScratchFolder | None = None
    needed_at: float = field(default_factory=time.monotonic)


# Files written by this run, keyed by the store's manifest folder URI and then by (table, file).
_made_by_store: dict[str, dict[tuple[str, str], _TrackedFile]] = defaultdict(dict)


class Snapshot:
    """A store's tables as of the latest commit, plus the jobs' progress checkpoints in `marks`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._manifests = Folder(spark, f"{root}/{_MANIFESTS}")
        self._made = _made_by_store[self._manifests.uri]
        latest_name = self._manifests.last_name(_ANY_MANIFEST)
        manifest = (
            json.loads(self._manifests.read_text(latest_name)) if latest_name else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._published = self._in_use()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a table. Later changes to the store do not affect the result."""
        if name not in self:
            raise KeyError(f"No table '{name}' has been published in {self.root}.")
        return self._read_files(name, self._tables[name]["files"])

    def unused_files(self) -> DataFrame:
        """Return the path and length of data files that are superseded or orphaned by a failed job."""
        all_files = (
            self.spark.read.format("binaryFile")
            .options(**_ALL_DATA_FILES)
            .load(self.root)
        )
        names = [
            _get_base_name(file)
            for table in self._tables.values()
            for file in table["files"]
        ]
        active_files = self.spark.createDataFrame(
            pa.table({"name": pa.array(names, pa.string())})
        )
        listing = all_files.withColumn("name", F.substring_index("path", "/", -1))
        return listing.join(active_files, "name", "left_anti").select("path", "length")

    def rows_on_disk(self, name: str) -> DataFrame:
        """Read all of a table's data files, including those not referenced by this snapshot."""
        reader = self.spark.read.schema(self.read(name).schema).options(
            **_ALL_DATA_FILES
        )
        return reader.parquet(f"{self.root}/{name}")

    def _reclaim(self, retention: timedelta) -> Counter:
        freed_bytes = Counter()
        cutoff = time.monotonic() - retention.total_seconds()
        for (name, file), tracked in list(self._made.items()):
            if tracked.needed_at <= cutoff and (name, file) not in self._published:
                freed_bytes[name] += tracked.file.remove()
                del self._made[name, file]
                if tracked.folder:
                    tracked.folder.remove_if_empty()
        return freed_bytes

    def _in_use(self) -> set[tuple[str, str]]:
        files = {
            (name, file)
            for name, table in self._tables.items()
            for file in table["files"]
        }
        return files | {(_MANIFESTS, _manifest_name(self.version))}

    def _read_files(self, name: str, files: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return reader.parquet(*(f"{self.root}/{name}/{file}" for file in files))


class Transaction(Snapshot):
    """Pending changes to a store, visible here immediately and to other readers after `commit`."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows`, creating it if absent. Returns the stored rows."""
        stored = self._write(name, rows, keep=[])
        self._tables[name].pop("layout", None)
        return stored

    def cluster(
        self, name: str, rows: DataFrame, n_rows: int, layout: Layout
    ) -> DataFrame:
        """Like `replace`, but cluster the rows by location. Later merges preserve the layout."""
        stored = self.replace(name, by_location(rows, n_rows, layout))
        self._tables[name]["layout"] = layout
        return stored

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to a table, creating it if absent. Returns the appended rows as stored."""
        return self._write(
            name, rows, keep=self._tables[name]["files"] if name in self else []
        )

    def append_new(
        self, name: str, incoming: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate by `keys` and append rows whose key is new. Returns the appended rows."""
        keys, columns = list(keys), incoming.columns
        new_rows = incoming.dropDuplicates(keys)
        if name in self:
            new_rows, candidates = self._candidates(name, new_rows, keys)
            new_rows = new_rows.join(candidates, keys, "left_anti")
        return self.append(name, new_rows.select(*columns).sortWithinPartitions(*keys))

    def merge(
        self,
        name: str,
        incoming: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] = lambda matched: matched,
    ) -> DataFrame:
        """Upsert rows by their unique, non-null `keys`, creating the table if absent.

        `resolve` receives the incoming rows with a `stored` struct, which is null for a new key, and
        returns the rows to write with their final values. Only files that contain an updated row are
        rewritten. Returns the written rows with an `outcome` of 'inserted' or 'updated'.
        """
        keys, columns = list(keys), incoming.columns
        if name not in self:
            written = self.replace(name, sort_by_keys(incoming, *keys))
            return written.withColumn("outcome", F.lit("inserted"))

        incoming, candidates = self._candidates(name, incoming, keys)
        stored = candidates.select(*keys, F.struct(*columns).alias("stored"), "_file")
        changes, metrics = materialize_with_metrics(
            resolve(incoming.join(stored, keys, "left")).select(*columns, "_file"),
            n_rows=F.count("*"),
            files=F.collect_set("_file"),
        )
        if metrics["n_rows"]:
            self._rewrite(name, metrics["files"], keys, changes.drop("_file"))
        outcome = F.when(F.isnull("_file"), "inserted").otherwise("updated")
        return changes.select(*columns, outcome.alias("outcome"))

    def absorb(
        self,
        name: str,
        incoming: DataFrame,
        keys: Sequence[str],
        find_matches: Callable[[DataFrame, DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace matching stored rows with `combine` applied to their union with `incoming`.

        `find_matches` receives the stored and incoming rows and returns the stored rows to replace.
        `keys` uniquely identify a row. Only files that contain a matched row are rewritten.
        """
        keys = list(keys)
        if name not in self:
            self.replace(name, sort_by_keys(combine(incoming), *keys))
            return
        matches, metrics = materialize_with_metrics(
            find_matches(_with_file_name(self.read(name)), incoming),
            files=F.collect_set("_file"),
        )
        combined = combine(matches.drop("_file").unionByName(incoming))
        self._rewrite(name, metrics["files"], keys, combined, replaced=matches)

    def commit(self) -> None:
        """Commit all changes. Raises FileExistsError if a concurrent writer committed first."""
        version = self.version + 1
        if (self._manifests.last_name(_ANY_MANIFEST) or "") > _manifest_name(
            self.version
        ):
            raise FileExistsError(f"Another writer has published in {self.root}.")
        manifest = {"version": version, "marks": self.marks, "tables": self._tables}
        manifest_file = self._manifests.publish_text(
            _manifest_name(version), json.dumps(manifest)
        )
        self._made[_MANIFESTS, _manifest_name(version)] = _TrackedFile(manifest_file)
        for key in self._published & self._made.keys():
            self._made[key].needed_at = time.monotonic()
        self.version = version
        self._published = self._in_use()

    def _candidates(
        self, name: str, incoming: DataFrame, keys: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the materialized incoming rows and the stored rows that may match their keys.

        Stored rows include a `_file` column. The scan skips data outside the batch's ranges of the
        leading key, and the rest is prefiltered before any shuffle, so the cost of a merge scales
        with the batch size rather than the table size.
        """
        leading_key = keys[0]
        incoming, metrics = materialize_with_metrics(
            incoming,
            n_rows=F.count("*"),
            low=F.min(leading_key),
            high=F.max(leading_key),
        )
        low, high = metrics["low"], metrics["high"]
        if isinstance(low, int) and len(self._tables[name]["files"]) > _FEW_FILES:
            range_filter = build_key_range_filter(incoming, leading_key, low, high)
        else:
            range_filter = F.col(leading_key).between(F.lit(low), F.lit(high))
        stored = _with_file_name(self.read(name)).where(range_filter)
        return incoming, prefilter_by_keys(stored, incoming, metrics["n_rows"], keys)

    def _rewrite(
        self,
        name: str,
        file_names: Iterable[str],
        keys: list[str],
        rows: DataFrame,
        replaced: DataFrame | None = None,
    ) -> None:
        """Rewrite the given files copy-on-write, with `rows` replacing stored rows of the same key."""
        file_names, files = set(file_names), self._tables[name]["files"]
        touched_files = {file for file in files if _get_base_name(file) in file_names}
        untouched_files = [file for file in files if file not in touched_files]
        removed_keys = (rows if replaced is None else replaced).select(*keys)
        if layout := self._tables[name].get("layout"):
            # Changed rows may have moved to any location, so write them to separate files.
            clustered = by_location(
                rows, rows.count(), Layout(*layout), _FILES_FOR_CHANGES
            )
            self._write(name, clustered, keep=untouched_files)
            if touched_files:
                self.append(name, self._in_place(name, touched_files, removed_keys))
            return
        stored = (
            self._read_files(name, touched_files) if touched_files else rows.limit(0)
        )
        if replaced is None:
            rows = _upsert_rows(stored, rows, keys)
        else:
            rows = sort_by_keys(
                rows.unionByName(stored.join(removed_keys, keys, "left_anti")), *keys
            )
        self._write(name, rows, keep=untouched_files)

    def _in_place(
        self, name: str, files: set[str], removed_keys: DataFrame
    ) -> DataFrame:
        """Read `files` minus `removed_keys`, preserving row layout so min/max bounds only shrink."""
        rows = _with_file_name(self._read_files(name, files))
        return (
            rows.withColumn("_row", F.col("_metadata.row_index"))
            .join(removed_keys, removed_keys.columns, "left_anti")
            .repartitionByRange(2 * len(files), "_file")
            .sortWithinPartitions("_file", "_row")
        )

    def _write(self, name: str, rows: DataFrame, keep: list[str]) -> DataFrame:
        output_dir = ScratchFolder(
            self.spark, f"{self.root}/{name}", f"v{self.version + 1}"
        )
        if keep:
            rows = rows.to(StructType.fromJson(self._tables[name]["schema"]))
        options = {
            **_NO_MARKER,
            "maxRecordsPerFile": str(limit(self.spark, "fileRows")),
        }
        stored = write_parquet(rows, f"{self.root}/{name}", output_dir.name, **options)
        new_files = {
            f"{output_dir.name}/{file}": output_dir.file(file)
            for file in output_dir.names("part-*")
        }
        self._made.update(
            {
                (name, path): _TrackedFile(file, output_dir)
                for path, file in new_files.items()
            }
        )
        entry = {"schema": stored.schema.jsonValue(), "files": [*keep, *new_files]}
        self._tables[name] = self._tables.get(name, {}) | entry
        return stored


class TableStore:
    """A collection of named tables under a root folder, which is created on first write.

    If `root` is omitted, the store uses a new scratch folder and lasts only as long as that folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_dir(spark, root)

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of all tables as of the latest commit."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def compact(self, name: str, *keys: str) -> None:
        """Rewrite a table in key order to compact the small, overlapping files left by merges."""
        with self.transaction() as txn:
            txn.replace(name, sort_by_keys(txn.read(name), *keys))

    def reclaim(self, retention: timedelta) -> Counter:
        """Delete files written by this run that have been unreferenced for at least `retention`.

        Returns the bytes freed per table. Current files are never deleted, so an interruption loses
        no data. `retention` must outlast open transactions and readers of earlier snapshots.
        """
        return self.snapshot()._reclaim(retention)

    def begin(self) -> Transaction:
        """Start a transaction. Call its `commit` method to publish the changes."""
        return Transaction(self.spark, self.root)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        txn = self.begin()
        yield txn
        txn.commit()


def _upsert_rows(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert `changes` into `stored` and sort by key. Both inputs are already materialized.

    Sorting places each change next to the row it replaces, which avoids an extra shuffle for a join.
    """
    rows = changes.withColumn("_old", F.lit(0)).unionByName(
        stored.withColumn("_old", F.lit(1))
    )
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    return (
        partition_by_key_ranges(rows, rows.count(), *keys)
        .withColumn("_newest", F.min("_old").over(Window.partitionBy(*keys)))
        .where((F.col("_old") == F.col("_newest")) | has_null_key)
        .drop("_old", "_newest")
        .sortWithinPartitions(*keys)
    )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _with_file_name(stored: DataFrame) -> DataFrame:
    return stored.withColumn("_file", F.col("_metadata.file_name"))


def _get_base_name(file: str) -> str:
    """Return a data file's base name, which Spark makes unique across all writes."""
    return file.rpartition("/")[2]
