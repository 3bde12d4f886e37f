"""Run a job, report or stream on the lake at a given root.

Object store credentials are read from AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY to keep them
out of process listings and scheduler logs.
"""

import logging
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from tarn.catalog import PUBLICATIONS, REPORTS, STREAMS
from tarn.model import HOUR_COLUMNS, Field, Hour
from tarn.plans import (
    audience,
    catch_up,
    chain,
    copies,
    current_users,
    erasure,
    estimates,
    history,
    housekeeping,
    marts,
    quarantine,
    refine,
    rollback,
    vault,
    vault_upkeep,
)
from tarn.session import start_session
from tarn.sources.hours import list_stored_hours
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table
from tarn.sources.store import ObjectStore
from tarn.streaming.runner import Pace
from tarn.users import (
    GENERAL_SATELLITE,
    HUB,
    PERSONAL_SATELLITE,
    RAW,
    SATELLITE,
    SILVER,
)

log = logging.getLogger(__name__)

# A command returns the process exit code, or None on success.
Command = Callable[[Lake, Namespace], int | None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarn").setLevel(logging.INFO)
    credentials = os.environ.get("AWS_ACCESS_KEY_ID"), os.environ.get(
        "AWS_SECRET_ACCESS_KEY"
    )
    store = ObjectStore(args.endpoint, *credentials, args.path_style, args.tls)
    spark = start_session(f"tarn {args.command}", args.spark_log_level)
    handler, _ = _COMMANDS[args.command]
    return handler(Lake(spark, args.lake, store), args) or 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tarn", description=__doc__)
    parser.add_argument(
        "--lake", required=True, metavar="URI", help="the root of the lake"
    )
    parser.add_argument(
        "--endpoint", metavar="URL", help="the address of an S3-compatible store"
    )
    parser.add_argument(
        "--path-style", action=BooleanOptionalAction, help="bucket in the URL path"
    )
    parser.add_argument(
        "--tls", action=BooleanOptionalAction, help="encrypt traffic to the store"
    )
    parser.add_argument(
        "--at", type=datetime.fromisoformat, help="the load time; by default now"
    )
    parser.add_argument(
        "--spark-log-level", default="WARN", help="how much Spark itself logs"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _option(flag: str, **kwargs: Any) -> Option:
    return flag, kwargs


_FIELDS = _option(
    "--fields",
    nargs="+",
    required=True,
    type=Field.parse,
    metavar="COLUMN=JSON.PATH",
    help="payload members that silver shall keep from now on",
)
_HOUR_ARG_SETTINGS = {"type": Hour.parse, "metavar": "YYYY-MM-DDTHH"}
_RAW_HOURS = _option(
    "--hours", nargs="+", help="by default all of raw", **_HOUR_ARG_SETTINGS
)
_BEFORE = _option("before", type=datetime.fromisoformat, help="a time in UTC")
_OUTPUT_OPTIONS = (
    _option(
        "--where",
        default="true",
        metavar="SQL",
        help="keep the rows that meet a condition",
    ),
    _option("--order-by", nargs="+", metavar="COLUMN", help="sort the rows"),
    _option("--rows", type=int, default=20, help="how many rows to show"),
    _option(
        "--output",
        metavar="URI",
        help="write all rows to this new Parquet folder instead",
    ),
)


@_command(
    "refine-hour",
    *(_option(f"--{column}", type=int, required=True) for column in HOUR_COLUMNS),
)
def _refine_hour(lake: Lake, args: Namespace) -> None:
    """Build or rebuild one hourly silver partition."""
    refine.refine_hour(lake, args.year, args.month, args.day, args.hour, args.at)


@_command("catch-up", _option("--max-hours", type=int, help="take only the oldest"))
def _catch_up(lake: Lake, args: Namespace) -> None:
    """Refine every raw partition that is missing from silver."""
    catch_up.catch_up(lake, args.at, args.max_hours)


@_command("catch-up-per-hour")
def _catch_up_per_hour(lake: Lake, args: Namespace) -> int:
    """Refine pending partitions, continuing on failure. Exit with 1 if any failed."""
    outcomes = catch_up.catch_up_per_hour(lake, args.at)
    return 0 if outcomes.where("outcome = 'failed'").isEmpty() else 1


@_command("refresh-late-hours")
def _refresh_late_hours(lake: Lake, args: Namespace) -> None:
    """Rebuild silver partitions that are missing messages from their raw partition."""
    catch_up.refresh_late_hours(lake, args.at)


@_command("backfill-new-fields", _FIELDS)
def _backfill(lake: Lake, args: Namespace) -> None:
    """Backfill new payload fields by rebuilding every silver partition still available in raw."""
    catch_up.backfill_fields(lake, args.fields, args.at)


@_command("refine-with-quarantine", _RAW_HOURS)
def _validate(lake: Lake, args: Namespace) -> None:
    """Refine raw partitions and quarantine invalid messages."""
    quarantine.refine_with_quarantine(lake, args.at, args.hours)


@_command("load-hub")
def _load_hub(lake: Lake, args: Namespace) -> None:
    """Insert new business keys from silver into the hub."""
    vault.load_hub(lake, lake.read(SILVER), args.at)


@_command("load-satellite")
def _load_satellite(lake: Lake, args: Namespace) -> None:
    """Insert new profiles from silver into the satellite."""
    vault.load_satellite(lake, lake.read(SILVER), args.at)


@_command("load-vault")
def _load_vault(lake: Lake, args: Namespace) -> None:
    """Load the hub, then the satellite, and show sample rows from both."""
    vault.load_vault(lake, args.at)


@_command("load-location-link")
def _load_locations(lake: Lake, args: Namespace) -> None:
    """Insert new locations into the location hub and link them to their users."""
    vault.load_locations(lake, lake.read(SILVER), args.at)


@_command("refresh-mart")
def _refresh_mart(lake: Lake, _: Namespace) -> None:
    """Rebuild the mart of user records by country and gender."""
    marts.refresh_mart(lake)


@_command("mart-incremental-merge", _option("hours", nargs="*", **_HOUR_ARG_SETTINGS))
def _update_mart(lake: Lake, args: Namespace) -> None:
    """Incrementally update the mart from new or rebuilt silver partitions."""
    marts.update_mart(lake, args.hours)


@_command("run-full-chain")
def _run(lake: Lake, args: Namespace) -> None:
    """Refine pending partitions, then load the vault and rebuild the mart from all of silver."""
    chain.run_pipeline(lake, args.at)


@_command("run-incremental-chain")
def _run_increment(lake: Lake, args: Namespace) -> None:
    """Refine pending partitions, then load only new and changed ones into the vault and mart."""
    chain.run_incremental_pipeline(lake, args.at)


@_command("merge-profile-history", _RAW_HOURS)
def _merge_history(lake: Lake, args: Namespace) -> None:
    """Merge raw messages into the published profile history."""
    history.merge_into_history(lake, _read_raw(lake, args.hours))


@_command("upsert-current-users", _RAW_HOURS)
def _merge_current_users(lake: Lake, args: Namespace) -> None:
    """Upsert raw messages into the published current users table."""
    current_users.upsert_day_by_day(lake, _read_raw(lake, args.hours))


@_command(
    "sketch",
    _option("--since", type=date.fromisoformat, default=date.min, help="a day"),
)
def _build_sketches(lake: Lake, args: Namespace) -> None:
    """Build the sketches and Bloom filter for approx-distinct-users and approx-new-key-screen."""
    silver = lake.table(SILVER)
    start_hour = Hour(args.since.year, args.since.month, args.since.day, 0)
    hours = [hour for hour in list_stored_hours(silver) if hour >= start_hour]
    estimates.build_daily_sketches(lake, silver.read_folders(hours))
    estimates.build_hub_bloom_filter(lake)


@_command("replay-vault-by-day")
def _replay_vault(lake: Lake, _: Namespace) -> None:
    """Replay the vault load as if it had run at the end of each landing day."""
    vault.replay_vault(lake)


@_command("repair-vault")
def _repair_vault(lake: Lake, _: Namespace) -> None:
    """Deduplicate the vault and restore missing hub rows."""
    vault_upkeep.repair_vault(lake)


@_command(
    "rollback-vault",
    _option("since", type=datetime.fromisoformat, help="a time in UTC"),
    *_OUTPUT_OPTIONS,
)
def _rollback_vault(lake: Lake, args: Namespace) -> None:
    """Move vault rows loaded since a cutoff to an archive and report which silver can restore."""
    rollback.rollback_vault(lake, args.since)
    _show_or_save(rollback.classify_rolled_back_rows(lake, args.since), args)


@_command("split-satellite")
def _split_satellite(lake: Lake, _: Namespace) -> None:
    """Load personal and non-personal attributes into separate satellites."""
    vault_upkeep.split_satellite(lake, [PERSONAL_SATELLITE, GENERAL_SATELLITE])


@_command("compact-vault")
def _compact_vault(lake: Lake, _: Namespace) -> None:
    """Compact small files in the hub and satellite, sorting by key."""
    housekeeping.compact_vault(lake)


@_command("compact-raw-hours", _BEFORE)
def _compact_raw(lake: Lake, args: Namespace) -> None:
    """Compact small files in raw partitions whose hour ended before a cutoff."""
    housekeeping.compact_hours(lake, args.before)


@_command("expire-raw-hours", _BEFORE)
def _list_expired_raw(lake: Lake, args: Namespace) -> None:
    """Print raw partitions before a cutoff that are fully loaded into silver and safe to delete."""
    housekeeping.expire_raw_hours(lake, args.before, remove=print)


@_command(
    "erase-users", _option("domain", help="the part of an email address after the @")
)
def _erase(lake: Lake, args: Namespace) -> int:
    """Erase an email domain's users. If stale files remain, print their paths and exit with 1."""
    try:
        erasure.erase_email_domain(lake, args.domain)
    except erasure.ErasureIncomplete as exc:
        log.error("the erasure is complete only once the printed paths are removed")
        print(*exc.copies, sep="\n")
        return 1
    return 0


@_command("finish-rewrites")
def _finish_rewrites(lake: Lake, _: Namespace) -> None:
    """Complete the file swap of an interrupted compaction, repair or erasure."""
    for spec in (RAW, SILVER, HUB, SATELLITE):
        recover_table(lake, spec)


@_command(
    "copy-silver", _option("source", metavar="URI", help="the root of another lake")
)
def _copy_silver(lake: Lake, args: Namespace) -> None:
    """Create or replace the silver table with a copy from another lake."""
    copies.copy_table(Lake(lake.spark, args.source), lake)


@_command("name-frequency", _option("country"), *_OUTPUT_OPTIONS)
def _rank_first_names(lake: Lake, args: Namespace) -> None:
    """Rank first names by frequency for one country."""
    _show_or_save(audience.name_frequency(lake.read(SILVER), args.country), args)


@_command("report", _option("name", choices=REPORTS), *_OUTPUT_OPTIONS)
def _report(lake: Lake, args: Namespace) -> None:
    """Show or save a report."""
    _show_or_save(REPORTS[args.name](lake), args)


@_command("publish", _option("name", choices=PUBLICATIONS))
def _publish(lake: Lake, args: Namespace) -> None:
    """Create or replace a derived table."""
    PUBLICATIONS[args.name](lake)


@_command(
    "stream",
    _option("name", choices=STREAMS),
    _option(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and pause this long",
    ),
    _option("--max-files", type=int, help="the most files in one batch"),
    _option(
        "--period",
        choices=HOUR_COLUMNS,
        default=Pace.period,
        help="the folders that retire as one",
    ),
    _option(
        "--sweep-every",
        type=int,
        default=Pace.sweep_every,
        metavar="TRIGGERS",
        help="how often retired periods are searched for late files; 0 for never",
    ),
)
def _stream(lake: Lake, args: Namespace) -> None:
    """Process new files as they arrive, resuming from the last checkpoint."""
    STREAMS[args.name](
        lake, Pace(args.every, args.max_files, args.period, args.sweep_every)
    )


def _read_raw(lake: Lake, hours: Sequence[Hour] | None) -> DataFrame:
    return lake.read(RAW) if hours is None else lake.table(RAW).read_folders(hours)


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    df = df.where(args.where)
    if args.order_by:
        df = df.orderBy(*args.order_by)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
