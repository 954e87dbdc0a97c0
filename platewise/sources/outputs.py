"""Atomic publishing of a job's tables to an output folder.

Spark writes each table to a new folder under `<output>/_parts`. A small manifest in `<output>/_versions` then records
which folders make up each table. As a result, readers never see partial output, a job can read the table it is
replacing, and a failed run leaves the previous version intact.

Part folders are immutable and never moved, so a DataFrame from `Output.read` is a snapshot that later commits do not
affect. For tools that cannot read manifests, a table that is fully overwritten also has a copy, which is renamed to
`<output>/<table>/current`.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from time import monotonic

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from platewise.placement import Fetch, broadcast_if_small, map_concurrently
from platewise.sources import formats
from platewise.sources.folders import Folder

MAX_CHANGE_SETS = 8
REWRITE_SHARE = 0.25
MAX_PUSHED_KEYS = 256
GRACE_SETTING = "spark.platewise.readerGraceSeconds"
DEFAULT_GRACE_SECONDS = 6 * 3600
# Up to this size, copying the files is faster than running a Spark job.
MAX_FILE_COPY_BYTES = 64 << 20
# An empty marker file with this prefix identifies the copy in a `current` folder and shows that this library wrote it.
_PART_MARKER = "_part-"
_COPY_SUFFIX = "-copy"


class Output:
    """The tables published in one folder. Supports a single writer at a time.

    A writer that publishes repeatedly, such as a stream, deletes its own superseded parts after a grace period
    that lets readers finish. The period defaults to six hours and can be configured with `GRACE_SETTING`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifest = self._latest_manifest()
        self._grace_seconds = float(
            spark.conf.get(GRACE_SETTING, str(DEFAULT_GRACE_SECONDS))
        )
        self._kept_until: dict[str, float] = {}

    def _latest_manifest(self) -> dict:
        versions = self.folder.names("_versions/*.json")
        if not versions:
            return {"version": 0, "batches": {}, "tables": {}}
        return json.loads(self.folder.read_text(f"_versions/{versions[-1]}"))

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def names(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def last_batch(self, stream: str) -> int:
        """Return the ID of the last micro-batch that a stream committed to this output, or -1 if there is none."""
        return self._manifest["batches"].get(stream, -1)

    def locations(self, name: str) -> list[str]:
        """Return a table's part folders, oldest first. A table that is only ever overwritten has exactly one."""
        return [self.folder / part for part in self._manifest["tables"][name]["parts"]]

    def _shown(self, name: str) -> str | None:
        """Return the original path of the copy in a table's `current` folder, or None if there is no marker file."""
        markers = self.folder.names(f"{_current_path(name)}/{_PART_MARKER}*")
        return (
            f"_parts/{name}/{markers[0].removeprefix(_PART_MARKER)}"
            if markers
            else None
        )

    def superseded(self) -> list[str]:
        """List unreferenced folders for the caller to expire, excluding those of a run that may still be writing."""
        referenced_paths = _get_referenced_paths(self._manifest)
        return [
            self.folder / f"_parts/{name}/{part}"
            for name in self.names
            for part in self.folder.names(f"_parts/{name}/*")
            if (
                part_match := re.fullmatch(
                    rf"(\d+)-[0-9a-f]{{16}}({_COPY_SUFFIX})?", part
                )
            )
            and int(part_match[1]) <= self._manifest["version"]
            and f"_parts/{name}/{part}" not in referenced_paths
        ]

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally only those matching `keys`, a DataFrame of key columns.

        Keyed tables are stored sorted by key, so for a few keys Parquet reads only the pages that contain them.
        With more keys, the table is filtered during the scan, and is shuffled only if there are too many to broadcast.
        """
        if name not in self:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self.folder.path}"
            )
        table = self._manifest["tables"][name]
        reader = _create_table_reader(self.spark, table)
        paths = self.locations(name)
        parts = (
            [reader.load(path) for path in paths]
            if "key" in table
            else [reader.load(paths)]
        )
        if keys is not None:
            lookup_df = broadcast_if_small(keys.distinct())
            predicate = _build_pushdown_filter(lookup_df)
            parts = [
                part.where(predicate).join(lookup_df, keys.columns, "left_semi")[
                    part.columns
                ]
                for part in parts
            ]
        base, *change_sets = parts
        snapshot = (
            _upsert(base, _get_latest_changes(change_sets, table["key"]), table["key"])
            if change_sets
            else base
        )
        return snapshot.where(table.get("keep", "true"))

    def fetcher(self, name: str) -> Fetch:
        """Return `read` bound to one table, for operators that determine their own lookup keys."""
        return partial(self.read, name)

    def publish(self, tables: dict[str, DataFrame]) -> "Output":
        """Overwrite the given tables in a single atomic commit."""
        with self.update() as update:
            map_concurrently(
                self.spark, lambda name: update.replace(name, tables[name]), tables
            )
        return self

    @contextmanager
    def update(self, batches: dict[str, int] | None = None) -> Iterator["Update"]:
        """Stage writes and commit them atomically when the block exits without an error."""
        previous = self._manifest
        update = Update(self, previous["version"] + 1, dict(previous["tables"]))
        yield update
        if self._latest_manifest()["version"] != previous["version"]:
            raise FileExistsError(
                f"another job has published in {self.folder.path} meanwhile"
            )
        batch_ids = previous["batches"] | (batches or {})
        manifest = {
            "version": update.version,
            "batches": batch_ids,
            "tables": update.tables,
        }
        self.folder.create_text(_manifest_path(manifest), json.dumps(manifest))
        self._manifest = manifest
        self.show_current()
        now = monotonic()
        self._kept_until = {
            part: expiry for part, expiry in self._kept_until.items() if expiry > now
        }
        self._kept_until |= dict.fromkeys(_parts(previous), now + self._grace_seconds)
        self.folder.remove_created(
            except_for={
                *_get_referenced_paths(manifest),
                _manifest_path(previous),
                *self._kept_until,
            }
        )

    def show_current(self) -> None:
        """Sync the `current` folders with the manifest. This also completes the sync of an interrupted run."""
        for name, table in self._manifest["tables"].items():
            current_copy = self._shown(name)
            target_copy = table.get("copy")
            if current_copy and current_copy != target_copy:
                self.folder.move(_current_path(name), current_copy)
            if target_copy and current_copy != target_copy:
                self.folder.move(target_copy, _current_path(name))


class Update:
    """The writes staged in one `Output.update` block. Returned DataFrames are read back from storage."""

    def __init__(self, output: Output, version: int, tables: dict):
        self.output = output
        self.version = version
        self.tables = tables

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with `df` and stage a copy for its `current` folder."""
        if not self.output._shown(name):
            self._require_free(name)
        written_df = self._write(name, df, file_format, kept=[])
        folder, (part,) = self.output.folder, self.tables[name]["parts"]
        copy_path = self.tables[name]["copy"] = folder.new_name(
            f"_parts/{name}/{self.version:06d}", _COPY_SUFFIX
        )
        if folder.size(part) <= MAX_FILE_COPY_BYTES:
            folder.copy(part, copy_path)
        else:
            formats.create_writer(written_df, file_format).save(folder / copy_path)
        folder.touch(f"{copy_path}/{_PART_MARKER}{copy_path.rpartition('/')[2]}")
        return written_df

    def replace_partitioned(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Overwrite the table with `df`, partitioned on its last column `by`. No `current` copy is written."""
        return self._write(
            name, df.hint("rebalance", by), "parquet", kept=[], partition_by=[by]
        )

    def reserve(self, name: str, schema: StructType) -> None:
        """Register a table whose `current` folder will be written by Spark's streaming file sink."""
        self._require_free(name)
        self.tables[name] = {
            "format": "parquet",
            "schema": schema.jsonValue(),
            "parts": [_current_path(name)],
        }

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to the table. Small parts are compacted, so the part count grows only logarithmically."""
        kept, part_dfs, sizes = self._stored(name)
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(kept),
        )
        if len(kept) - start >= MAX_CHANGE_SETS:
            df = reduce(DataFrame.unionByName, [*part_dfs[start:], df]).hint(
                "rebalance"
            )
            kept = kept[:start]
        self._write(name, df, "parquet", kept)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], keep: str = "true"
    ) -> DataFrame:
        """Upsert `df` into the table by `key`. A row that fails the `keep` predicate deletes its key.

        Only the changes are written. Accumulated change sets are compacted into one, and the table is fully
        rewritten only once they exceed `REWRITE_SHARE` of the base size.
        """
        kept = self.tables[name]["parts"] if name in self.tables else []
        if len(kept) > MAX_CHANGE_SETS:
            _, (base, *change_sets), (base_size, *change_sizes) = self._stored(name)
            df = _get_latest_changes([*change_sets, df], key)
            kept = kept[:1]
            if sum(change_sizes) > REWRITE_SHARE * base_size:
                df, kept = _upsert(base, df, key).where(keep), []
        return self._write(
            name,
            df.sortWithinPartitions(*key),
            "parquet",
            kept,
            key=list(key),
            keep=keep,
        )

    def _require_free(self, name: str) -> None:
        if self.output.folder.exists(_current_path(name)):
            raise FileExistsError(
                f"{self.output.folder / _current_path(name)} was not written by this job"
            )

    def _stored(self, name: str) -> tuple[list[str], list[DataFrame], list[int]]:
        """Return the paths, DataFrames and sizes in bytes of a table's parts."""
        output = self.output
        parts = self.tables[name]["parts"] if name in self.tables else []
        part_dfs = [
            _create_table_reader(output.spark, self.tables[name]).load(
                output.folder / part
            )
            for part in parts
        ]
        return parts, part_dfs, [output.folder.size(part) for part in parts]

    def _write(
        self, name: str, df: DataFrame, file_format: str, kept: list[str], **metadata
    ) -> DataFrame:
        folder = self.output.folder
        part = folder.new_name(f"_parts/{name}/{self.version:06d}")
        formats.create_writer(df, file_format).save(
            folder / part, partitionBy=metadata.get("partition_by")
        )
        self.tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "parts": [*kept, part],
            **metadata,
        }
        return _create_table_reader(self.output.spark, self.tables[name]).load(
            folder / part
        )


def _current_path(name: str) -> str:
    return f"{name}/current"


def _manifest_path(manifest: dict) -> str:
    return f"_versions/{manifest['version']:010d}.json"


def _parts(manifest: dict) -> list[str]:
    return [part for table in manifest["tables"].values() for part in table["parts"]]


def _get_referenced_paths(manifest: dict) -> set[str]:
    copies = [table["copy"] for table in manifest["tables"].values() if "copy" in table]
    return {_manifest_path(manifest), *_parts(manifest), *copies}


def _create_table_reader(spark: SparkSession, table: dict) -> DataFrameReader:
    return formats.create_reader(spark, table["format"]).schema(
        StructType.fromJson(table["schema"])
    )


def _build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a pushdown predicate on the first key column. Parquet skips pages on equality filters, not on IN sets."""
    key_column = keys.columns[0]

    def equals_any(values: list) -> Column:
        mid = len(values) // 2
        return (
            equals_any(values[:mid]) | equals_any(values[mid:])
            if mid
            else col(key_column) == values[0]
        )

    key_values = keys.limit(MAX_PUSHED_KEYS + 1).toArrow()[key_column].to_pylist()
    return (
        equals_any(key_values)
        if 0 < len(key_values) <= MAX_PUSHED_KEYS
        else lit(bool(key_values))
    )


def _get_latest_changes(change_sets: list[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key."""
    if len(change_sets) == 1:
        return change_sets[0]
    indexed_dfs = [
        df.withColumn("change_set", lit(index)) for index, df in enumerate(change_sets)
    ]
    latest = max_by(struct(*change_sets[0].drop(*key).columns), "change_set").alias(
        "latest"
    )
    merged = reduce(DataFrame.unionByName, indexed_dfs).groupBy(*key).agg(latest)
    return merged.select(*key, "latest.*").select(*change_sets[0].columns)


def _upsert(base: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge `changes` into `base`, replacing rows with matching keys and inserting the rest."""
    return (
        base.join(changes, list(key), "left_anti")
        .select(*base.columns)
        .unionByName(changes)
    )
