"""Table commit log, stored as small JSON files in each table's directory.

A write first creates a new directory of Parquet files, then publishes the next numbered commit with an atomic rename.
The highest-numbered commit defines the table, so any process that can read the directory has its complete state.
That includes tombstones: the parts that were removed from the table but are still on disk, with their removal times.
"""

import json
import time
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from playmart.schemas import Field, Table

# Paths created by this process, across all warehouses. It never deletes any other path.
_created_paths: set[str] = set()


class FileGroup(NamedTuple):
    """The files from one write (``part``), or the subset in one partition ``folder`` such as ``week=2025-01-06``.

    Their rows come from the loads numbered ``first_load`` through ``last_load``.
    """

    part: str
    folder: str | None
    first_load: int
    last_load: int


def make_batch_load_id(series: str, batch_id: int) -> str:
    """Build the load id for a batch of a stream, or of any other series whose batches are applied in order."""
    return f"{series}@{batch_id}"


def parse_batch_load_id(load_id: str) -> tuple[str, int]:
    series, _, batch_id = load_id.partition("@")
    return series, int(batch_id)


class AppliedLoads(dict[str, int]):
    """Mapping from the id of each load applied to a table to its 1-based sequence number.

    Only the latest batch of a series is stored, as a high-water mark; ``in`` is also true for all earlier batches.
    """

    def __contains__(self, load_id: str) -> bool:
        if high_water_mark := self._mark(load_id):
            return parse_batch_load_id(load_id) <= parse_batch_load_id(high_water_mark)
        return super().__contains__(load_id)

    @property
    def last(self) -> int:
        return max(self.values(), default=0)

    @property
    def has_series(self) -> bool:
        return any(map(self._mark, self))

    def add(self, load_id: str) -> int:
        """Record the load unless this exact id is already stored, and return its sequence number."""
        if self.get(load_id) is None:
            load_number = self.last + 1
            self.pop(self._mark(load_id), None)
            self[load_id] = load_number
        return self[load_id]

    def _mark(self, load_id: str | None) -> str | None:
        series, separator, _ = (load_id or "").partition("@")
        return (
            next(
                (
                    applied_id
                    for applied_id in self
                    if applied_id.startswith(f"{series}@")
                ),
                None,
            )
            if separator
            else None
        )


@dataclass
class Commit:
    """A table snapshot: its definition, applied loads and active file groups."""

    table: Table
    loads: AppliedLoads = field(default_factory=AppliedLoads)
    pieces: list[FileGroup] = field(default_factory=list)


class StorageFolder:
    """A directory on any Hadoop file system available to the session. Only paths tracked in ``made`` are deleted."""

    def __init__(self, spark: SparkSession, path: str, made: set[str] = _created_paths):
        self._made = made
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def names(self, rel_path: str) -> list[str]:
        """List the non-hidden entries of a subdirectory, or return an empty list if it does not exist."""
        directory = self._at(rel_path)
        names = (
            [status.getPath().getName() for status in self._files.listStatus(directory)]
            if self.has(rel_path)
            else []
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, rel_path: str) -> bool:
        return self._files.exists(self._at(rel_path))

    def claim(self, rel_path: str) -> str:
        """Register a new entry as created by this process and return its full path."""
        self._made.add(f"{self.path}/{rel_path}")
        return f"{self.path}/{rel_path}"

    def remove_own(self, rel_path: str, subdir: str | None = None) -> None:
        """Delete an entry, or one of its subdirectories, if this process created the entry."""
        if f"{self.path}/{rel_path}" in self._made:
            self._files.delete(
                self._at(f"{rel_path}/{subdir}" if subdir else rel_path), True
            )

    def latest_commit(self, table_name: str) -> Commit | None:
        """Return the table's latest commit, or None if the table was never created or has been dropped."""
        record = self._record(table_name, self.names(f"{table_name}/commits"))
        if "table" not in record:
            return None
        loads = AppliedLoads(record["loads"])
        # A file group with no recorded load range may contain rows from any load.
        file_groups = [
            (
                FileGroup(*entry)
                if len(entry) == 4
                else FileGroup(*entry[:2], 0, loads.last)
            )
            for entry in record["pieces"]
        ]
        return Commit(_deserialize_table(**record["table"]), loads, file_groups)

    def retired(self, table_name: str) -> dict[str, float]:
        """Map each fully or partially removed part that is still on disk to its removal time in epoch seconds."""
        return self._record(table_name, self.names(f"{table_name}/commits")).get(
            "retired", {}
        )

    def add_commit(self, table_name: str, commit: Commit | None) -> None:
        """Append ``commit`` to the table's commit log. Passing None drops the table."""
        commits_dir = f"{table_name}/commits"
        commit_files = self.names(commits_dir)
        record = asdict(commit) if commit else {}
        record["retired"] = self._retired_by(
            table_name, self._record(table_name, commit_files), commit
        )
        file_name = f"{int(commit_files[-1].removesuffix('.json')) + 1 if commit_files else 1:012}.json"
        temp_path = self._at(f"{commits_dir}/_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self.has(f"{commits_dir}/{file_name}") or not self._files.rename(
            temp_path, self._at(f"{commits_dir}/{file_name}")
        ):
            raise RuntimeError(f"Another writer has changed {self.path}/{table_name}")
        self.claim(f"{commits_dir}/{file_name}")
        # A concurrent reader may have just listed the previous commit, so delete only older ones.
        for old_file in commit_files[:-1]:
            self.remove_own(f"{commits_dir}/{old_file}")

    def _record(self, table_name: str, commit_files: list[str]) -> dict:
        if not commit_files:
            return {}
        stream = self._files.open(self._at(f"{table_name}/commits/{commit_files[-1]}"))
        try:
            return json.loads(bytes(stream.readAllBytes())) or {}
        finally:
            stream.close()

    def _retired_by(
        self, table_name: str, previous_record: dict, commit: Commit | None
    ) -> dict[str, float]:
        active_groups = (
            {file_group[:2] for file_group in commit.pieces} if commit else set()
        )
        removed_parts = [
            part
            for part, folder, *_ in previous_record.get("pieces", ())
            if (part, folder) not in active_groups
        ]
        tombstones = previous_record.get("retired", {}) | dict.fromkeys(
            removed_parts, time.time()
        )
        parts_on_disk = (
            {name.partition("=")[2] for name in self.names(table_name)}
            if tombstones
            else set()
        )
        return {
            part: removed_at
            for part, removed_at in tombstones.items()
            if part in parts_on_disk
        }

    def _at(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")


def _deserialize_table(
    fields: list[dict], bookkeeping: list[dict], folders: list[str], **kwargs
) -> Table:
    fields, bookkeeping = (
        tuple(Field(**spec) for spec in specs) for specs in (fields, bookkeeping)
    )
    return Table(
        fields=fields, bookkeeping=bookkeeping, folders=tuple(folders), **kwargs
    )
