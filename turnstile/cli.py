"""Build, maintain and query the data lake of a ticket marketplace."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from turnstile.lake.catalog import DEFAULT_DATABASE, Lake, LakeError
from turnstile.lake.entries import recover_catalog
from turnstile.lake.inventory import list_tables, measure_storage, find_stale_folders
from turnstile.lake.tables import (
    GOLD_TABLES,
    LAYER_TABLE_PATTERN,
    applied_changes,
    raw,
    refined,
)
from turnstile.lake.writes import WRITE_MODES
from turnstile.maintenance import (
    addresses,
    compaction,
    deduplicate,
    drift,
    erasure,
    event_snapshots,
    incremental,
    sale_changes,
    user_changes,
)
from turnstile.plans.full_run import run_lake
from turnstile.plans.gold import build_missing_gold, refresh_gold
from turnstile.plans.loads import JOB_NAMES, run_load
from turnstile.plans.publish import REPORTS, publish_report
from turnstile.plans.release import DEFAULT_MAX_CHANGE, release_gold
from turnstile.plans.sql import RESULT_FORMATS, query, save_query
from turnstile.quality import declared, sales
from turnstile.reports.monthly import refresh_monthly_report
from turnstile.schemas import ENTITIES
from turnstile.scratch import scratch_scope
from turnstile.session import session_builder
from turnstile.sources import registry, uploads
from turnstile.sources.database import DatabaseSource
from turnstile.sources.extracts import FileSource
from turnstile.streaming import alerts, layers, quick_sales, sessions
from turnstile.streaming.runner import read_file_stream

_MAX_DISPLAY_ROWS = 100

# Maps each stream name to its job and the extracts that define its input schemas.
STREAMS = {
    "bronze_sales": (layers.land_sales, ["ticket_sales"]),
    "silver_sales_distinct": (layers.refine_distinct_sales, ["ticket_sales"]),
    "gold_sales": (layers.extend_gold, ["ticket_sales"]),
    "monthly_report": (layers.update_monthly_report, ["ticket_sales"]),
    "user_upsert": (layers.upsert_users, ["user_changes"]),
    "event_demand": (alerts.track_event_demand, ["ticket_sales"]),
    "oversold_listings": (alerts.track_oversold_listings, ["ticket_sales"]),
    "buyer_sessions": (sessions.track_buyer_sessions, ["ticket_sales"]),
    "quick_sales": (quick_sales.match_quick_sales, ["listings", "ticket_sales"]),
}

# Tables that accumulate small files from appends and streaming writes.
_COMPACTABLE_TABLES = {
    table.name: table
    for table in (
        *map(raw, ENTITIES),
        *map(refined, ENTITIES),
        *GOLD_TABLES,
        quick_sales.QUICK_SALES,
        quick_sales.QUICK_SALE_CANDIDATES,
        layers.SALES_PENDING_GOLD,
        *map(applied_changes, ("sales", "users")),
    )
}

Handler = Callable[[Lake, Namespace], DataFrame | None]
_COMMANDS: list[tuple[Handler, dict[str, dict], str]] = []

_SOURCE_ARGS = {
    "--extracts": {"metavar": "FOLDER", "help": "a folder of <table>.parquet extracts"},
    "--source": {
        "metavar": "NAME",
        "action": "append",
        "default": [],
        "help": "a database described by the settings spark.turnstile.source.NAME.*",
    },
}
_MODE_ARGS = {"--mode": {"choices": WRITE_MODES, "default": "append"}}
_CHANGE_LOG_ARGS = {"log": {"help": "path of the change log, as Parquet"}}


def command(
    arguments: dict[str, dict] | None = None, jobs: dict[str, Callable] | None = None
) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name. A returned DataFrame is displayed.

    ``jobs`` lists the jobs the command can run; each is summarized in its help text.
    """
    summaries = {
        name: (job.__doc__ or "").partition("\n")[0]
        for name, job in (jobs or {}).items()
    }
    epilog = "\n".join(
        f"{name}\n    {text.replace('``', '')}" for name, text in summaries.items()
    )

    def decorator(handler: Handler) -> Handler:
        _COMMANDS.append((handler, arguments or {}, epilog))
        return handler

    return decorator


def _resolve_sources(lake: Lake, args: Namespace) -> list[registry.Source]:
    sources = [DatabaseSource.from_settings(lake.spark, name) for name in args.source]
    if args.extracts:
        return [*sources, FileSource.in_folder(lake.spark, args.extracts)]
    if not sources:
        raise ValueError("name at least one of --extracts and --source")
    return sources


def _require_deletion(operation: str, folders: list[str]) -> None:
    if folders:
        print(*folders, sep="\n")
        raise LakeError(
            f"the {operation} is complete only once the folders listed are deleted"
        )


@command(
    {
        **_SOURCE_ARGS,
        "--resume": {"action": "store_true", "help": "finish a run that stopped"},
    }
)
def run(lake: Lake, args: Namespace) -> DataFrame:
    """Reset the lake, then build all layers and the monthly report."""
    return run_lake(
        lake.spark, _resolve_sources(lake, args), lake.root, lake.database, args.resume
    )


@command()
def update(lake: Lake, args: Namespace) -> DataFrame:
    """Incrementally load new source rows into all layers and publish the monthly report."""
    return incremental.update_lake(lake)


@command()
def reset(lake: Lake, args: Namespace) -> None:
    """Drop all tables. If folders from earlier processes remain, list them and fail."""
    _require_deletion("reset", lake.reset())


@command()
def recover(lake: Lake, args: Namespace) -> None:
    """Recover a lost catalog by re-registering the stored tables, and list them."""
    for name in recover_catalog(lake.spark, lake.root, lake.database):
        print(name)


@command(
    {
        **_SOURCE_ARGS,
        "--pattern": {
            "default": registry.build_entity_pattern(),
            "help": "like 'a*|b'",
        },
    }
)
def register(lake: Lake, args: Namespace) -> DataFrame:
    """Add, update or deprecate the catalog entries of source tables."""
    for source in _resolve_sources(lake, args):
        registry.register(lake, source, args.pattern)
    return registry.list_source_columns(lake)


@command({"jobs": {"nargs": "+", "choices": JOB_NAMES}, **_MODE_ARGS})
def load(lake: Lake, args: Namespace) -> None:
    """Run the named bronze or silver load jobs sequentially."""
    for job_name in args.jobs:
        run_load(lake.spark, job_name, lake.root, lake.database, args.mode)


@command({"--refresh": {"action": "store_true", "help": "rebuild tables that exist"}})
def gold(lake: Lake, args: Namespace) -> DataFrame:
    """Build missing gold tables and publish the monthly report."""
    if args.refresh:
        refresh_gold(lake)
    build_missing_gold(lake)
    return refresh_monthly_report(lake)


@command(
    {"--max-change": {"type": float, "default": DEFAULT_MAX_CHANGE, "metavar": "SHARE"}}
)
def release(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild gold and publish it only if each month's row change ratio is within the threshold."""
    checks = release_gold(lake, args.max_change).orderBy("month_start")
    if not (failed := checks.where("NOT passed")).isEmpty():
        failed.show(_MAX_DISPLAY_ROWS)
        raise LakeError(
            "gold was left as it is, because the months shown would change too much"
        )
    return checks


@command()
def repair_gold(lake: Lake, args: Namespace) -> None:
    """Rebuild the gold partitions that have drifted from silver."""
    for name, partition_count in drift.repair_gold(lake).items():
        print(f"{name}: {partition_count} partitions rebuilt")


@command(
    {
        "text": {"help": "a Spark SQL query on the lake's tables"},
        "--save-as": {
            "metavar": "NAME",
            "help": "store the whole result as result_NAME",
        },
        "--format": {"choices": RESULT_FORMATS, "default": "csv"},
    }
)
def sql(lake: Lake, args: Namespace) -> DataFrame:
    """Run an ad hoc SQL query and optionally save its result."""
    if args.save_as:
        return save_query(lake, args.save_as, args.text, args.format)
    return query(lake, args.text)


@command({"pattern": {"nargs": "?", "default": "*", "help": "such as 'raw_*|agg_*'"}})
def tables(lake: Lake, args: Namespace) -> DataFrame:
    """List tables and their layout."""
    return list_tables(lake, args.pattern)


@command(
    {
        "pattern": {
            "nargs": "?",
            "default": LAYER_TABLE_PATTERN,
            "help": "such as 'raw_*|agg_*'",
        }
    }
)
def storage(lake: Lake, args: Namespace) -> DataFrame:
    """Report the file count, size in bytes and row count of each table."""
    return measure_storage(lake, args.pattern).orderBy("table_name")


@command()
def stale(lake: Lake, args: Namespace) -> None:
    """List folders no longer referenced by any table, one per line."""
    for folder in find_stale_folders(lake):
        print(folder)


@command({"extracts": {"help": "a folder of <table>.parquet extracts"}})
def check_declarations(lake: Lake, args: Namespace) -> DataFrame:
    """Validate extracts against the source's not-null and length constraints."""
    paths = FileSource.in_folder(lake.spark, args.extracts).paths
    names = [name for name in declared.DECLARED_RULES if name in paths]
    if not names:
        raise ValueError(
            f"{args.extracts} holds none of {', '.join(declared.DECLARED_RULES)}"
        )
    extracts = {name: lake.spark.read.parquet(paths[name]) for name in names}
    return declared.validate_declared_rules(lake, extracts)


@command({"path": {"help": "a text file, or a folder of them"}})
def ingest_listings(lake: Lake, args: Namespace) -> DataFrame:
    """Load seller upload files into bronze and quarantine malformed lines."""
    lines = uploads.read_upload_files(lake.spark, args.path)
    return uploads.ingest_listings(lake, lines).groupBy("outcome").count()


@command()
def load_new_sales(lake: Lake, args: Namespace) -> None:
    """Append only new sales to bronze."""
    source = registry.read_source(lake, registry.get_source_entry(lake, "sales"))
    print("load_run", incremental.load_new_sales(lake, source))


@command(_MODE_ARGS)
def refine_valid_sales(lake: Lake, args: Namespace) -> None:
    """Load valid bronze sales into silver and quarantine invalid ones."""
    sales.validate_and_write_sales(lake, lake.read(raw("sales")), args.mode)


@command(_CHANGE_LOG_ARGS)
def merge_sale_changes(lake: Lake, args: Namespace) -> None:
    """Apply a change log to silver sales and the affected gold partitions."""
    sale_changes.merge_sale_changes(lake, lake.spark.read.parquet(args.log))


@command(_CHANGE_LOG_ARGS)
def merge_user_changes(lake: Lake, args: Namespace) -> None:
    """Apply a full or partial change log to silver users."""
    user_changes.merge_user_changes(lake, lake.spark.read.parquet(args.log))


@command({"extract": {"help": "path of a full extract of the events, as Parquet"}})
def merge_events(lake: Lake, args: Namespace) -> DataFrame:
    """Merge a full snapshot into silver events and record the changes."""
    changes = event_snapshots.merge_event_snapshot(
        lake, lake.spark.read.parquet(args.extract)
    )
    return changes.groupBy("change_kind").count()


@command()
def deduplicate_users(lake: Lake, args: Namespace) -> None:
    """Rebuild silver users from bronze with one row per user."""
    deduplicate.deduplicate_users(lake)


@command()
def deduplicate_sales(lake: Lake, args: Namespace) -> None:
    """Build the deduplicated gold table with exactly one row per sale."""
    deduplicate.build_deduplicated_sales(lake)


@command(_CHANGE_LOG_ARGS)
def address_history(lake: Lake, args: Namespace) -> None:
    """Build the user address history from bronze users and the full change log."""
    change_log = lake.spark.read.parquet(args.log)
    addresses.build_address_history(lake, lake.read(raw("users")), change_log)


@command(_CHANGE_LOG_ARGS)
def erase_closed_accounts(lake: Lake, args: Namespace) -> None:
    """Erase closed accounts from all tables. If stale folders hold any, list them and fail."""
    closed_accounts = erasure.find_closed_accounts(lake.spark.read.parquet(args.log))
    _require_deletion("erasure", erasure.erase_users(lake, closed_accounts))


@command(
    {
        "table": {
            "choices": list(_COMPACTABLE_TABLES),
            "metavar": "TABLE",
            "help": "one of %(choices)s",
        },
        "--file-bytes": {"type": int, "default": compaction.DEFAULT_FILE_BYTES},
        "--sort-by": {
            "metavar": "COLUMN",
            "help": "give each file one range of this column",
        },
    }
)
def compact(lake: Lake, args: Namespace) -> None:
    """Compact a table's small files into larger ones."""
    stats = compaction.compact(
        lake, _COMPACTABLE_TABLES[args.table], args.file_bytes, args.sort_by
    )
    print(
        "{table_name}: {files_before} files before, {files_after} after".format(**stats)
    )


@command(
    {
        "name": {
            "choices": list(REPORTS),
            "metavar": "NAME",
            "help": "one of those below",
        },
        "--log": {"help": "path of a change log, for reports that read one"},
        "--cutoff": {
            "type": date.fromisoformat,
            "help": "models learn from before this day",
        },
        "--year": {"type": int, "help": "for gold_one_month_report"},
        "--month": {"help": "for gold_one_month_report: JAN to DEC"},
    },
    jobs={name: entry.compute for name, entry in REPORTS.items()},
)
def report(lake: Lake, args: Namespace) -> DataFrame:
    """Run a report, audit or model on the lake, and store it as result_NAME."""
    change_log = args.log and lake.spark.read.parquet(args.log)
    options = {
        "log": change_log,
        "cutoff": args.cutoff,
        "year": args.year,
        "month": args.month,
    }
    provided_options = {
        name: value for name, value in options.items() if value is not None
    }
    return publish_report(lake, args.name, **provided_options)


@command(
    {
        "name": {
            "choices": list(STREAMS),
            "metavar": "NAME",
            "help": "one of those below",
        },
        "inboxes": {
            "nargs": "+",
            "help": "where files arrive; for quick_sales, listings first",
        },
        "--every": {
            "help": "keep running, with a batch every so often, such as '5 minutes'"
        },
    },
    jobs={name: job for name, (job, _) in STREAMS.items()},
)
def stream(lake: Lake, args: Namespace) -> None:
    """Process the Parquet files that have arrived since a stream last ran."""
    job, extracts = STREAMS[args.name]
    if len(args.inboxes) != len(extracts):
        raise ValueError(
            f"stream {args.name} needs one inbox for each of {', '.join(extracts)}"
        )
    inputs = [
        read_file_stream(lake.spark, *source) for source in zip(args.inboxes, extracts)
    ]
    job(lake, *inputs, every=args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="turnstile", description=__doc__)
    parser.add_argument(
        "--lake-root", required=True, help="the folder that holds the lake's data"
    )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="its name in the catalog"
    )
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler, arguments, epilog in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subcommand.set_defaults(handler=handler)
        for flag, options in arguments.items():
            subcommand.add_argument(flag, **options)
    return parser


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in the given Spark session and return its exit code."""
    try:
        result = args.handler(Lake.open(spark, args.lake_root, args.database), args)
    except (LakeError, ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"turnstile: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session, with the Hive metastore as the persistent catalog."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("turnstile").setLevel(logging.INFO)
    builder = session_builder(f"turnstile {args.handler.__name__}").enableHiveSupport()
    with builder.getOrCreate() as spark, scratch_scope():
        return execute(spark, args)
