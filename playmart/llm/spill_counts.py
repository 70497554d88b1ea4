"""Count the rows containing each id pair, using an external merge of compressed, sorted runs.

Each task buffers (pair, row) records up to a limit, then spills one zstd-compressed run per radix (the low bits of
the pair's major id). Runs are DataFrame rows, so Spark handles their storage and shuffling. They are merged in a
tree with a fixed fan-in, and the totals are propagated back down the same tree. This avoids skew even when a pair
occurs in every row, because a task only processes one bucket of runs at a time.
"""

import heapq
from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import stored

# ``run`` is the spill's first row number. ``pairs`` holds (pair, row count) sorted by major id, and ``records``
# holds (row offset within the spill, occurrences) for each of those rows.
RUNS_SCHEMA = "radix int, run long, pairs binary, records binary"
ID_BITS = 20
_ROW_BITS = 63 - 2 * ID_BITS
MAX_SPILL_ROWS = 1 << _ROW_BITS
_MERGED_RUNS_SCHEMA = "radix int, run long, pairs binary"
_ENTRIES_PER_BLOCK = 4096


class Spill:
    """Buffer of (pair, row) records for consecutive rows starting at ``first_row``."""

    def __init__(self, first_row: int):
        self.first_row, self.size = first_row, 0
        self._keys, self._occurrences = [], []

    def add(
        self, rows: np.ndarray, major_ids: np.ndarray, minor_ids: np.ndarray
    ) -> None:
        """Record one occurrence per entry. All entries for a row must be passed in the same call."""
        pairs = major_ids.astype(np.int64) << ID_BITS | minor_ids
        keys, occurrences = np.unique(
            pairs << _ROW_BITS | rows - self.first_row, return_counts=True
        )
        self._keys.append(keys)
        self._occurrences.append(occurrences.astype(np.uint32))
        self.size += len(keys)

    def runs(self, radix_bits: int) -> list[dict]:
        """Return the buffered records as :data:`RUNS_SCHEMA` rows, one per non-empty radix partition."""
        keys = np.concatenate(self._keys)
        occurrences = np.concatenate(self._occurrences)
        radixes = (keys >> ID_BITS + _ROW_BITS & (1 << radix_bits) - 1).astype(
            np.uint16
        )
        partitions = np.split(
            np.argsort(radixes, kind="stable"), np.cumsum(np.bincount(radixes))
        )
        runs = []
        for radix, indices in enumerate(partitions):
            if len(indices):
                indices = indices[np.argsort(keys[indices], kind="stable")]
                pairs = _compress_columns(
                    *np.unique(keys[indices] >> _ROW_BITS, return_counts=True)
                )
                records = _compress_columns(
                    (keys[indices] % MAX_SPILL_ROWS).astype(np.uint32),
                    occurrences[indices],
                )
                runs.append(
                    {
                        "radix": radix,
                        "run": self.first_row,
                        "pairs": pairs,
                        "records": records,
                    }
                )
        return runs


def compute_row_contributions(runs: DataFrame, fan_in: int) -> DataFrame:
    """Compute two aggregates over the pair occurrences of each ``row`` that has at least one pair.

    ``count_sum`` sums each pair's global row count. ``n_best`` counts occurrences of pairs that have the highest
    row count for their major id, including ties. Each task processes about ``fan_in`` runs at a time.
    """
    num_spills = runs.select("run").distinct().count()
    partial_sums = _map_runs_with_totals(
        runs,
        num_spills,
        fan_in,
        _compute_contributions,
        "row long, n_best long, count_sum long",
    )
    return partial_sums.groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )


def _map_runs_with_totals(
    runs: DataFrame, runs_per_radix: int, fan_in: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket of runs, cogrouped with its (pair, count, max count for the major id) totals."""
    num_buckets = max(1, ceil(runs_per_radix / fan_in))
    bucketed = runs.withColumn("lot", F.pmod(F.xxhash64("run"), F.lit(num_buckets)))
    grouped_pairs = bucketed.select("radix", "lot", "pairs").groupBy("radix", "lot")
    totals = stored(
        grouped_pairs.applyInArrow(
            _merge_runs if num_buckets > 1 else _merge_final_runs, _MERGED_RUNS_SCHEMA
        )
    )
    if num_buckets > 1:
        totals = stored(
            _map_runs_with_totals(
                totals, num_buckets, fan_in, _split_totals_by_run, _MERGED_RUNS_SCHEMA
            )
        )
    return (
        bucketed.groupBy("radix", "lot")
        .cogroup(totals.groupBy("radix", "run"))
        .applyInArrow(func, schema)
    )


def _merge_runs(runs: pa.Table) -> pa.Table:
    return _build_merged_run(runs, *_merge_pair_counts(runs))


def _merge_final_runs(runs: pa.Table) -> pa.Table:
    """Merge runs and add the max count per major id. Its pairs are contiguous, so no extra grouping is needed."""
    pairs, counts = _merge_pair_counts(runs)
    group_starts = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
    max_counts = np.repeat(
        np.maximum.reduceat(counts, group_starts),
        np.diff(group_starts, append=len(pairs)),
    )
    return _build_merged_run(runs, pairs, counts, max_counts)


def _build_merged_run(runs: pa.Table, *columns: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "radix": runs["radix"][:1],
            "run": runs["lot"][:1],
            "pairs": [_compress_columns(*columns)],
        }
    )


def _merge_pair_counts(runs: pa.Table) -> np.ndarray:
    """Sum the counts per distinct pair with a k-way heap merge, decompressing one block per run at a time."""
    merged = heapq.merge(*map(_iter_entries, runs["pairs"]))
    counts = (
        (pair, sum(map(itemgetter(1), entries)))
        for pair, entries in groupby(merged, itemgetter(0))
    )
    return np.fromiter(counts, np.dtype((np.int64, 2))).T


def _iter_entries(pairs: pa.BinaryScalar) -> Iterator[list[int]]:
    with zstandard.ZstdDecompressor().stream_reader(pairs.as_py()) as stream:
        while block := stream.read(_ENTRIES_PER_BLOCK * 2 * np.int64().nbytes):
            yield from np.frombuffer(block, np.int64).reshape(-1, 2).tolist()


def _split_totals_by_run(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Filter the totals to each merged run's own pairs, so they can be propagated to its child runs."""
    compressed_totals = [
        _compress_columns(*run_totals) for _, run_totals in _lookup_totals(runs, totals)
    ]
    return pa.table(
        {"radix": runs["radix"], "run": runs["run"], "pairs": compressed_totals}
    )


def _compute_contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    tables = []
    for run, records, (local_counts, (_, counts, max_counts)) in zip(
        runs["run"], runs["records"], _lookup_totals(runs, totals)
    ):
        rows, occurrences = _decompress_columns(records, np.uint32, 2).astype(np.int64)
        n_best, count_sum = np.zeros((2, rows.max() + 1), np.int64)
        np.add.at(
            n_best, rows, occurrences * np.repeat(counts == max_counts, local_counts)
        )
        np.add.at(count_sum, rows, occurrences * np.repeat(counts, local_counts))
        nonzero_rows = np.flatnonzero(count_sum)
        tables.append(
            pa.table(
                {
                    "row": run.as_py() + nonzero_rows,
                    "n_best": n_best[nonzero_rows],
                    "count_sum": count_sum[nonzero_rows],
                }
            )
        )
    return pa.concat_tables(tables)


def _lookup_totals(
    runs: pa.Table, totals: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each run's local pair counts and the matching global totals."""
    pair_totals = _decompress_columns(totals["pairs"][0], np.int64, 3)
    for compressed in runs["pairs"]:
        pairs, local_counts = _decompress_columns(compressed, np.int64, 2)
        yield local_counts, pair_totals[:, np.searchsorted(pair_totals[0], pairs)]


def _compress_columns(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.column_stack(columns).tobytes(), 1)


def _decompress_columns(
    compressed: pa.BinaryScalar, dtype: type, num_columns: int
) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed.as_py()), dtype)
        .reshape(-1, num_columns)
        .T.copy()
    )
