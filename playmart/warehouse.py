"""A warehouse is a directory of persistent Parquet tables that are updated through atomic commits.

Each write creates a new ``part=<id>`` directory under its table and then commits it (see :mod:`playmart.commits`),
so readers see either the old snapshot or the new one. Rejected rows are written in the same pass and commit.
Each table is assumed to have a single writer at a time.

Unreferenced files are deleted by the process that wrote them. A process never deletes files written by an
earlier one; :meth:`Warehouse.leftovers` lists those for operators to clean up.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.commits import Commit, StorageFolder, AppliedLoads, FileGroup
from playmart.schemas import (
    REJECT_COLUMNS,
    REJECT_REASON,
    Field,
    Table,
    make_unconstrained_fields,
)
from playmart.scratch import new_scratch_path

_LOAD_FIELDS = make_unconstrained_fields(load_no="int", load_id="string")
_REJECT_FIELDS = tuple(Field(name, "string") for name in REJECT_COLUMNS)
# Metadata columns that identify each stored row's part and partition during a rewrite.
_PART, _FOLDER = "part", "_folder"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class UnreferencedFolder(NamedTuple):
    """An unreferenced table directory, with when a commit retired it (if any) and whether its write is unfinished."""

    table_name: str
    folder: str
    retired_at: datetime | None
    unfinished: bool


class Warehouse:
    """The tables under ``location``, which defaults to ``<name>.db`` in ``spark.sql.warehouse.dir``."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A warehouse name has only letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.name = name
        self._folder = StorageFolder(
            spark, location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
        )
        self.location = self._folder.path

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, f"playmart_{uuid4().hex}", new_scratch_path(spark))

    def reopened(self) -> "Warehouse":
        """Reopen the warehouse as a new process would: in a new session, owning none of the existing files."""
        warehouse = Warehouse(self.spark.newSession(), self.name, self.location)
        warehouse._folder = StorageFolder(warehouse.spark, self.location, made=set())
        return warehouse

    def tables(self) -> list[Table]:
        """Return the definitions of all stored tables."""
        return [
            commit.table
            for commit in map(self._folder.latest_commit, self._folder.names(""))
            if commit
        ]

    def exists(self, table: Table) -> bool:
        return self._folder.latest_commit(table.name) is not None

    def require(self, *tables: Table) -> None:
        """Raise unless all ``tables`` exist, so that a mistyped warehouse name is not treated as an empty warehouse."""
        if missing := [table.name for table in tables if not self.exists(table)]:
            raise MissingTableError(
                f"{self.location} has no table {', '.join(missing)}; reset or load it first"
            )

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows with their bookkeeping columns; the result is empty if the table was never written."""
        return self._accepted(table, lambda piece: True)

    def read_folders(self, table: Table, partition_values: Iterable[str]) -> DataFrame:
        """Read the committed rows whose first partition column is in ``partition_values``, pruning other partitions."""
        selected_values = set(partition_values)
        return self._accepted(
            table, lambda piece: _get_partition_value(piece) in selected_values
        )

    def read_where_folder(
        self, table: Table, predicate: Callable[[str], bool]
    ) -> DataFrame:
        """Read the committed rows, pruning partitions that fail ``predicate``; the caller must filter the rest."""
        return self._accepted(
            table,
            lambda piece: piece.folder is None
            or predicate(_get_partition_value(piece)),
        )

    def read_loads(self, table: Table, load_ids: Iterable[str]) -> DataFrame:
        """Read the committed rows of the given loads, skipping the files of other loads."""
        selected_ids = list(load_ids)
        # Load numbers of a stream's earlier batches are no longer tracked, so any file group may contain them.
        load_numbers = set(map(self.loads(table).get, selected_ids))
        df = self._accepted(
            table,
            lambda piece: any(
                n is None or piece.first_load <= n <= piece.last_load
                for n in load_numbers
            ),
        )
        return df.filter(F.col("load_id").isin(selected_ids))

    def read_since(self, table: Table, load_no: int) -> DataFrame:
        """Read the committed rows from load ``load_no`` onward, skipping the files of earlier loads."""
        return self._accepted(table, lambda piece: piece.last_load >= load_no).filter(
            F.col("load_no") >= load_no
        )

    def rejects(self, table: Table) -> DataFrame:
        """Read the rows rejected by committed loads, each with its reject reason."""
        commit = self._commit(table)
        rejected_df = self._scan(commit, commit.pieces).filter(
            F.col(REJECT_REASON).isNotNull()
        )
        return rejected_df.select(
            *[field.name for field in _get_stored_fields(commit.table)]
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view, and its rejected rows as ``<table>_rejects``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)
            if table.keeps_rejects:
                self.rejects(table).createOrReplaceTempView(f"{table.name}_rejects")

    def loads(self, table: Table) -> AppliedLoads:
        """Return the ids of the loads applied to the table, mapped to their 1-based load numbers."""
        return self._commit(table).loads

    def folders(self, table: Table, load_id: str | None = None) -> list[str]:
        """List the values of the first partition column, optionally only for file groups last written by ``load_id``."""
        commit = self._commit(table)
        matching_pieces = [
            piece
            for piece in commit.pieces
            if not load_id or piece.last_load == commit.loads.get(load_id)
        ]
        return sorted(
            {_get_partition_value(piece) for piece in matching_pieces if piece.folder}
        )

    def create(self, table: Table) -> None:
        """Create an empty table, raising an error if one with that name already exists."""
        if self.exists(table):
            raise ValueError(f"{self.name}.{table.name} already exists")
        self._folder.add_commit(table.name, Commit(table))

    def drop(self, table: Table) -> None:
        """Drop the table, if it exists, along with its data and rejects."""
        if self.exists(table):
            self._folder.add_commit(table.name, None)
        self.purge(table)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None = None,
        merged: bool = False,
    ) -> None:
        """Atomically overwrite the table with ``df``; a failed write leaves the previous contents intact.

        The load history is reset unless ``merged`` indicates that ``df`` combines the existing rows with this load.
        Replaced files are retained until the next overwrite so that running queries can finish.
        """
        self.purge(table)
        commit = Commit(table, self.loads(table) if merged else AppliedLoads())
        commit.pieces = self._write_load(commit, df, load_id or generate_load_id())
        self._folder.add_commit(table.name, commit)

    def append(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Append ``df`` as a single load. This is idempotent: repeating a ``load_id`` is a no-op."""
        if not table.by_load:
            raise ValueError(
                f"{table.name} is not kept by load, so it cannot be appended to"
            )
        commit = self._commit(table)
        if _validate_load_id(load_id) not in commit.loads:
            commit.pieces += self._write_load(commit, df, load_id)
            self._folder.add_commit(table.name, commit)

    def replace_folders(
        self,
        table: Table,
        df: DataFrame,
        emptied: Iterable[str | None] = (),
        load_id: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop the ``emptied`` partitions in a single commit.

        Without a ``load_id`` the write is treated as a correction and is not recorded in the load history.
        """
        if not table.folders:
            raise ValueError(f"{table.name} is not kept in folders")
        self.purge(table)
        commit = self._commit(table)
        new_pieces = self._write_load(commit, df, load_id)
        replaced_partitions = {*emptied, *map(_get_partition_value, new_pieces)}
        commit.pieces = [
            piece
            for piece in commit.pieces
            if _get_partition_value(piece) not in replaced_partitions
        ] + new_pieces
        self._folder.add_commit(table.name, commit)

    def remove_rows(
        self,
        table: Table,
        filter_fn: Callable[[DataFrame], DataFrame],
        since_load: int = 0,
    ) -> None:
        """Delete the stored rows, accepted or rejected, that ``filter_fn`` filters out.

        File groups older than load number ``since_load`` are skipped, and only those with deleted rows are
        rewritten. The remaining rows keep all their values, including their load metadata.
        """
        commit = self._commit(table)
        recent_pieces = [
            piece for piece in commit.pieces if piece.last_load >= since_load
        ]
        stored_df = self._scan(commit, recent_pieces)
        deleted_counts = (
            _count_rows_by_partition(stored_df)
            - _count_rows_by_partition(filter_fn(stored_df))
            if recent_pieces
            else {}
        )
        affected_pieces = [
            piece
            for piece in recent_pieces
            if (piece.part, _get_partition_value(piece)) in deleted_counts
        ]
        new_pieces = []
        for column in {_get_partition_column(piece) for piece in affected_pieces}:
            column_pieces = [
                piece
                for piece in affected_pieces
                if _get_partition_column(piece) == column
            ]
            derived_columns = (
                {}
                if column in (None, *commit.table.folders)
                else {column: F.col(_FOLDER)}
            )
            new_pieces += self._write(
                commit.table,
                filter_fn(self._scan(commit, column_pieces)),
                _get_load_range(column_pieces),
                derived_columns,
            )
        self._exchange(commit, affected_pieces, new_pieces)

    def merge_pieces(self, table: Table, max_writes: int) -> None:
        """Compact each partition that has accumulated files from more than ``max_writes`` writes.

        Unpartitioned files from a stream's earlier batches are compacted in the same way, each at most once.
        """
        commit = self._commit(table)
        tracked_loads = set(commit.loads.values())
        candidates = [
            piece
            for piece in commit.pieces
            if piece.folder
            or (
                piece.first_load == piece.last_load
                and piece.last_load not in tracked_loads
            )
        ]
        write_counts = Counter(piece.folder for piece in candidates)
        if to_compact := [
            piece for piece in candidates if write_counts[piece.folder] > max_writes
        ]:
            df = _rebalance_for_write(commit.table, self._scan(commit, to_compact))
            self._exchange(
                commit,
                to_compact,
                self._write(commit.table, df, _get_load_range(to_compact)),
            )

    def refile(
        self,
        table: Table,
        column: str,
        partition_values: Iterable[str],
        repartition_fn: Callable[[DataFrame], DataFrame],
        max_rows_per_file: int,
    ) -> None:
        """Rewrite unpartitioned rows and those in ``partition_values``, partitioning them by a derived ``column``.

        ``repartition_fn`` adds that column and distributes rows across tasks; ``max_rows_per_file`` caps each file.
        Rejected rows are moved to a separate part.
        """
        commit = self._commit(table)
        selected_values = {None, *partition_values}
        old_pieces = [
            piece
            for piece in commit.pieces
            if _get_partition_value(piece) in selected_values
        ]
        stored_df = self._scan(commit, old_pieces)
        accepted_df = stored_df.filter(F.isnull(REJECT_REASON))
        rejected_df = stored_df.filter(F.isnotnull(REJECT_REASON))
        new_pieces = self._write(
            commit.table,
            repartition_fn(accepted_df),
            _get_load_range(old_pieces),
            {column: F.col(column)},
            max_rows_per_file,
        )
        new_pieces += self._write(
            commit.table, rejected_df.hint("rebalance"), _get_load_range(old_pieces)
        )
        self._exchange(commit, old_pieces, new_pieces)

    def files(self, table: Table) -> DataFrame:
        """Read the accepted rows with their file path in ``file`` and their partition value, if any, in ``folder``."""
        commit = self._commit(table)
        stored_df = self._scan(
            commit, commit.pieces, F.col("_metadata.file_path").alias("file")
        )
        return _exclude_rejects(commit.table, stored_df).withColumnRenamed(
            _FOLDER, "folder"
        )

    def leftovers(self, table_name: str | None = None) -> list[UnreferencedFolder]:
        """List unreferenced directories, including those of dropped tables, regardless of which process wrote them."""
        unreferenced = []
        for name in [table_name] if table_name else self._folder.names(""):
            retired_times = self._folder.retired(name)
            for part, folder in self._unused(name):
                path = "/".join(filter(None, (self.location, part, folder)))
                retired_at = retired_times.get(part.partition("=")[2])
                unfinished = retired_at is None and self._folder.has(
                    f"{part}/_temporary"
                )
                unreferenced.append(
                    UnreferencedFolder(
                        name,
                        path,
                        retired_at and datetime.fromtimestamp(retired_at, UTC),
                        unfinished,
                    )
                )
        return unreferenced

    def purge(self, table: Table) -> None:
        """Delete the table's unreferenced directories that this process wrote."""
        for part, folder in self._unused(table.name):
            self._folder.remove_own(part, folder)

    def _unused(self, name: str) -> list[tuple[str, str | None]]:
        commit = self._folder.latest_commit(name)
        referenced = {}
        unreferenced = []
        for piece in commit.pieces if commit else ():
            referenced.setdefault(f"{_PART}={piece.part}", set()).add(piece.folder)
        for part in (
            entry for entry in self._folder.names(name) if entry.startswith(f"{_PART}=")
        ):
            if part not in referenced:
                unreferenced.append((f"{name}/{part}", None))
            elif None not in referenced[part]:
                folders = self._folder.names(f"{name}/{part}")
                unreferenced += [
                    (f"{name}/{part}", folder)
                    for folder in folders
                    if folder not in referenced[part]
                ]
        return unreferenced

    def _commit(self, table: Table) -> Commit:
        return self._folder.latest_commit(table.name) or Commit(table)

    def _accepted(
        self, table: Table, predicate: Callable[[FileGroup], bool]
    ) -> DataFrame:
        commit = self._commit(table)
        accepted_df = _exclude_rejects(
            commit.table, self._scan(commit, list(filter(predicate, commit.pieces)))
        )
        return accepted_df.select(
            *[field.name for field in _get_visible_fields(commit.table)]
        )

    def _scan(
        self, commit: Commit, pieces: list[FileGroup], *extra_columns: Column
    ) -> DataFrame:
        """Read all stored columns from ``pieces``, plus each row's part and partition value."""
        fields = _get_stored_fields(commit.table)
        base_path = f"{self.location}/{commit.table.name}"
        column_names = [field.name for field in fields]
        scans = []
        for column in {_get_partition_column(piece) for piece in pieces} or {None}:
            paths = [
                "/".join(
                    filter(None, (base_path, f"{_PART}={piece.part}", piece.folder))
                )
                for piece in pieces
                if _get_partition_column(piece) == column
            ]
            partition_fields = make_unconstrained_fields(
                **{
                    name: "string"
                    for name in (_PART, column)
                    if name and name not in column_names
                }
            )
            reader = self.spark.read.schema(_to_ddl(fields + partition_fields))
            df = (
                reader.option("basePath", base_path).parquet(*paths)
                if paths
                else reader.parquet()
            )
            partition_value = F.col(column) if column else F.lit(None)
            scans.append(
                df.select(
                    *column_names,
                    _PART,
                    partition_value.cast("string").alias(_FOLDER),
                    *extra_columns,
                )
            )
        return reduce(DataFrame.union, scans)

    def _write_load(
        self, commit: Commit, df: DataFrame, load_id: str | None
    ) -> list[FileGroup]:
        load_no = (
            commit.loads.add(_validate_load_id(load_id))
            if load_id
            else commit.loads.last
        )
        df = df.withColumns(
            {"load_no": F.lit(load_no), "load_id": F.lit(load_id).cast("string")}
        )
        return self._write(
            commit.table, _rebalance_for_write(commit.table, df), (load_no, load_no)
        )

    def _exchange(
        self, commit: Commit, old_pieces: list[FileGroup], new_pieces: list[FileGroup]
    ) -> None:
        if old_pieces:
            replaced_pieces = set(old_pieces)
            commit.pieces = [
                piece for piece in commit.pieces if piece not in replaced_pieces
            ] + new_pieces
            self._folder.add_commit(commit.table.name, commit)
        self.purge(commit.table)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        load_range: tuple[int, int],
        derived_columns: dict[str, Column] | None = None,
        max_rows_per_file: int = 0,
    ) -> list[FileGroup]:
        """Write a new, uncommitted part, partitioned by ``derived_columns`` or else the table's partition columns."""
        fields, derived_columns = _get_stored_fields(table), derived_columns or {}
        missing_columns = {
            field.name for field in table.bookkeeping + _REJECT_FIELDS
        } - set(df.columns)
        projection = [
            (
                F.lit(None).cast(f.type).alias(f.name)
                if f.name in missing_columns
                else f.name
            )
            for f in fields
        ]
        df = df.select(
            *projection, *[expr.alias(name) for name, expr in derived_columns.items()]
        )
        df = df.to(
            StructType(
                [
                    *StructType.fromDDL(_to_ddl(fields)),
                    *[df.schema[name] for name in derived_columns],
                ]
            )
        )
        part = uuid4().hex
        partition_columns = [*derived_columns] or table.folders
        part_path = f"{table.name}/{_PART}={part}"
        try:
            writer = df.write.option("maxRecordsPerFile", max_rows_per_file)
            writer.parquet(
                self._folder.claim(part_path), partitionBy=list(partition_columns)
            )
        except Exception:
            self._folder.remove_own(part_path)
            raise
        return [
            FileGroup(part, folder, *load_range)
            for folder in (
                self._folder.names(part_path) if partition_columns else [None]
            )
        ]


def generate_load_id() -> str:
    """Generate a random id for a load that will never be resubmitted."""
    return uuid4().hex


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[\w.:-]+(@\d+)?", load_id, re.ASCII):
        raise ValueError(
            f"A load id has only letters, digits and the signs _ . : -, not {load_id!r}"
        )
    return load_id


def _rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by partition columns to avoid small files while still splitting skewed partitions across tasks."""
    partition_columns = [F.col(name) for name in table.folders if name in df.columns]
    return df.hint("rebalance", *partition_columns) if partition_columns else df


def _exclude_rejects(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(F.col(REJECT_REASON).isNull()) if table.keeps_rejects else df


def _count_rows_by_partition(df: DataFrame) -> Counter[tuple[str, str | None]]:
    return Counter(
        {
            (part, partition_value): count
            for part, partition_value, count in df.groupBy(_PART, _FOLDER)
            .count()
            .collect()
        }
    )


def _get_load_range(pieces: list[FileGroup]) -> tuple[int, int]:
    return min((piece.first_load for piece in pieces), default=0), max(
        (piece.last_load for piece in pieces), default=0
    )


def _get_partition_column(piece: FileGroup) -> str | None:
    return piece.folder and piece.folder.partition("=")[0]


def _get_partition_value(piece: FileGroup) -> str | None:
    value = piece.folder and unquote(piece.folder.partition("=")[2])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def _get_visible_fields(table: Table) -> tuple[Field, ...]:
    return table.fields + table.bookkeeping + (_LOAD_FIELDS if table.by_load else ())


def _get_stored_fields(table: Table) -> tuple[Field, ...]:
    return _get_visible_fields(table) + (_REJECT_FIELDS if table.keeps_rejects else ())


def _to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)
