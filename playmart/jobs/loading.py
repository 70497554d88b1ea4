"""Load options and the shared write path from jobs to the warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.operators.constraints import fail_on_rejects
from playmart.schemas import Table
from playmart.warehouse import Warehouse, generate_load_id


@dataclass(frozen=True)
class LoadOptions:
    """Options shared by all table loads.

    ``append`` adds to the existing rows instead of overwriting them. An append with an explicit ``load_id``
    is idempotent. A ``strict`` load fails, leaving the table unchanged, on any row that would otherwise
    be rejected; it also enforces the string length limits of the star schema tables.
    """

    append: bool = False
    load_id: str | None = None
    strict: bool = False


REPLACE_OPTIONS = LoadOptions()


def write_with_rejects(
    warehouse: Warehouse,
    table: Table,
    candidates: DataFrame,
    options: LoadOptions = REPLACE_OPTIONS,
) -> None:
    """Write valid rows to the table and invalid rows to its rejects."""
    if options.strict:
        candidates = fail_on_rejects(candidates, table)
    write = warehouse.append if options.append else warehouse.replace
    write(table, candidates, options.load_id or generate_load_id())
