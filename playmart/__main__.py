"""Reset a warehouse, load JSON logs and catalogue files into it, look after it, or print its reports."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs import (
    embargo,
    incremental,
    leftovers,
    nightly,
    reset,
    staging,
    star_load,
    sync,
    upkeep,
)
from playmart.jobs.loading import LoadOptions
from playmart.quality import reconcile
from playmart.quality.profile import profile_columns
from playmart.quality.rejects import count_rejects
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES
from playmart.scratch import discarding_scratch, materialize
from playmart.sources import mapping
from playmart.sources.files import read_documents, read_lines
from playmart.warehouse import Warehouse

# Should exceed the size of any printed summary; Spark prints a notice if it truncates the output.
_MAX_DISPLAY_ROWS = 500
# Exit code for a command that completed but found that erased rows remain on disk or that two warehouses differ.
EXIT_NOT_CONVERGED = 3


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"playmart {args.warehouse}").getOrCreate()
    with discarding_scratch():
        args.command(Warehouse(spark, args.warehouse, args.location), args)


def _reset(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Drop the staging and star tables and create them empty."""
    reset.reset_warehouse(warehouse)
    _show(reset.describe_warehouse(warehouse))
    _warn_about_stale_folders(warehouse)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage both sources, build the star schema, then report."""
    path_mapping = mapping.from_file(warehouse.spark, args.log_paths)
    nightly.run_etl(
        warehouse.spark,
        args.logs,
        args.songs,
        warehouse.name,
        path_mapping,
        _build_load_options(args),
        args.location,
    )
    _report(warehouse, args)
    _warn_about_stale_folders(warehouse)


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage one new delivery and merge it into the stored star schema."""
    spark = warehouse.spark
    log_lines_df = read_lines(spark, args.logs)
    song_files_df = read_documents(spark, args.songs)
    incremental.merge_delivery(
        warehouse,
        log_lines_df,
        mapping.from_file(spark, args.log_paths),
        song_files_df,
        args.load_id,
    )
    _show_rejects(warehouse)


def _stage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Only stage both sources, and account for every record."""
    path_mapping = mapping.from_file(warehouse.spark, args.log_paths)
    _show(
        staging.stage_source_folders(
            warehouse, args.logs, path_mapping, args.songs, _build_load_options(args)
        )
    )


def _sync(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage the log files that are new or have changed since the last sync."""
    file_changes_df = sync.sync_logs(
        warehouse, args.logs, mapping.from_file(warehouse.spark, args.log_paths)
    )
    _show(
        file_changes_df.groupBy("change")
        .agg(F.count("*").alias("files"))
        .orderBy("change")
    )


def _profile(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the gaps, range, variety and dominant value of every staged column."""
    warehouse.require(*STAGING_TABLES)
    for table in STAGING_TABLES:
        profile_df = profile_columns(
            warehouse.read(table).select(*table.columns), table.name
        )
        profile_df.orderBy("column_name").show(_MAX_DISPLAY_ROWS)


def _reconcile(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compare the star schema with that of a newer warehouse, and fail if they differ."""
    newer_warehouse = Warehouse(warehouse.spark, args.newer, args.newer_location)
    diff_df = materialize(reconcile.reconcile_warehouses(warehouse, newer_warehouse))
    if args.output:
        diff_df.write.parquet(args.output)
    _show(reconcile.count_changes(diff_df).orderBy("table_name", "change"))
    if not diff_df.isEmpty():
        sys.exit(EXIT_NOT_CONVERGED)


def _star(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Only rebuild the star schema from the staging tables."""
    warehouse.require(STAGING_EVENTS, STAGING_SONGS)
    staging_dfs = warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    if args.run_id:
        star_load.resume_star_load(warehouse, *staging_dfs, args.run_id, dense_ids=True)
    else:
        star_load.load_star_schema(warehouse, *staging_dfs, dense_ids=True)
    _show(star_load.count_rows_and_keys(warehouse))


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the refused rows by reason, and the headline reports."""
    report_df = nightly.build_headline_report(warehouse)
    _show_rejects(warehouse)
    _show(report_df.orderBy("report", F.desc("value"), "label"))


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the fact's files into a few per date, or those of the staged events into a few per delivery day."""
    compact = upkeep.compact_staged_events if args.staging else upkeep.compact_songplays
    compact(warehouse, args.rows_per_file)
    _warn_about_stale_folders(warehouse)


def _withdraw(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Take the logs delivered on some days back out of the tables and summaries, and keep streams from them."""
    for name in upkeep.withdraw_deliveries(warehouse, args.first_day, args.last_day):
        print(
            f"{name} cannot tell deliveries apart and may still count these; build it again.",
            file=sys.stderr,
        )
    _show(star_load.count_rows_and_keys(warehouse))


def _readmit(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Let streams and syncs take corrected deliveries of withdrawn days."""
    embargo.unblock_deliveries(warehouse, args.first_day, args.last_day)


def _erase(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove the rows of some users from every table; fail, listing the folders, while any file still holds one."""
    user_ids_df = (
        warehouse.spark.read.schema("user_id bigint")
        .option("mode", "FAILFAST")
        .csv(args.users)
    )
    if folders := upkeep.erase_users(warehouse, user_ids_df):
        print(*folders, sep="\n")
        print(
            f"The erasure is not complete: delete these {len(folders)} folders and run it again.",
            file=sys.stderr,
        )
        sys.exit(EXIT_NOT_CONVERGED)


def _unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the folders that no table needs any more, one to a line."""
    for folder in leftovers.removable_folders(
        warehouse, timedelta(hours=args.grace_hours), args.uncommitted
    ):
        print(folder)


def _warn_about_stale_folders(warehouse: Warehouse) -> None:
    if count := len(warehouse.leftovers()):
        print(
            f"{count} replaced folders are still on disk. Delete those that `unused` lists.",
            file=sys.stderr,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    parser.add_argument("warehouse", help="the warehouse's name")
    parser.add_argument(
        "--location", help="its folder; by default <name>.db in spark.sql.warehouse.dir"
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    load_commands = (_reset, _load, _merge, _stage, _sync, _star)
    read_commands = (_report, _profile, _reconcile)
    for command in (
        *load_commands,
        *read_commands,
        _compact,
        _withdraw,
        _readmit,
        _erase,
        _unused,
    ):
        parsers[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        parsers[command].set_defaults(command=command)
    for subparser in (parsers[_load], parsers[_merge], parsers[_stage], parsers[_sync]):
        subparser.add_argument(
            "--logs",
            required=True,
            help="folder of JSON-lines activity logs, read at any depth",
        )
        subparser.add_argument(
            "--log-paths",
            required=True,
            help='file of {"jsonpaths": [...]}, one per staging column',
        )
    for subparser in (parsers[_load], parsers[_merge], parsers[_stage]):
        subparser.add_argument(
            "--songs",
            required=True,
            help="folder of JSON catalogue files, read at any depth",
        )
    for subparser in (parsers[_load], parsers[_stage]):
        subparser.add_argument(
            "--append",
            action="store_true",
            help="add to the tables instead of replacing them",
        )
        subparser.add_argument(
            "--load-id",
            help="a name for the load, under which an append can be retried safely",
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad record instead of setting it aside",
        )
    parsers[_merge].add_argument(
        "--load-id", required=True, help="the delivery's name; it is applied only once"
    )
    parsers[_star].add_argument(
        "--run-id", help="a name for the run; given again, it skips the finished tables"
    )
    parsers[_compact].add_argument(
        "--rows-per-file", type=int, default=1_000_000, help="the most rows in a file"
    )
    parsers[_compact].add_argument(
        "--staging", action="store_true", help="the staged events in place of the fact"
    )
    for arg_name in ("first_day", "last_day"):
        for command in (_withdraw, _readmit):
            parsers[command].add_argument(
                arg_name, type=date.fromisoformat, help="as YYYY-MM-DD, included"
            )
    parsers[_reconcile].add_argument("newer", help="the other warehouse's name")
    parsers[_reconcile].add_argument("--newer-location", help="its folder")
    parsers[_reconcile].add_argument(
        "--output", help="a new folder for every differing key, as Parquet"
    )
    parsers[_unused].add_argument(
        "--grace-hours", type=float, default=0, help="only those retired so long ago"
    )
    parsers[_unused].add_argument(
        "--uncommitted",
        action="store_true",
        help="also those of failed or running writes",
    )
    parsers[_erase].add_argument(
        "--users", required=True, help="text file or folder with one user id per line"
    )
    return parser


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(append=args.append, load_id=args.load_id, strict=args.strict)


def _show_rejects(warehouse: Warehouse) -> None:
    _show(
        count_rejects(warehouse).orderBy(
            "table_name", F.desc("rejected"), "reason", "column_name"
        )
    )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


if __name__ == "__main__":
    main()
