"""Command-line interface: ``python -m bincard <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from bincard import catalog
from bincard.jobs import ledgers, snapshots
from bincard.jobs.current import refresh_current_stock
from bincard.jobs.launch import launch_selected_job
from bincard.jobs.outcome import Outcome
from bincard.run import Run
from bincard.scratch import discarding_scratch
from bincard.session import open_session
from bincard.settings import Settings, SettingsError
from bincard.sinks.keyed import unused_folders
from bincard.sinks.store import Store
from bincard.sources.tables import SourceError, Tables
from bincard.streaming import goods, parts

log = logging.getLogger("bincard")

# Exit codes for schedulers. argparse exits with 2 on invalid arguments.
DONE, FAILED, ROWS_REJECTED, NO_JOB = 0, 1, 3, 4

# Maps each stream name to its function and the Run fields passed to it as arguments.
STREAMS = {
    "current-stock": (parts.stream_current_stock, ["day"]),
    "warehouse-totals": (parts.stream_daily_warehouse_totals, []),
    "distinct-postings": (parts.stream_distinct_postings, []),
    "shortage-alerts": (parts.stream_shortage_alerts, ["day"]),
    "goods-inventory": (goods.stream_goods_inventory, ["day", "company", "sites"]),
    "overdue-deliveries": (goods.stream_overdue_deliveries, ["day", "company"]),
    "loading-sessions": (goods.stream_loading_sessions, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "reports":
        for name, report in catalog.reports().items():
            print(f"{name:32}{inspect.getdoc(report).splitlines()[0]}")
        return DONE
    overrides = [
        f"folders.{name}={path}"
        for name in ("source", "target")
        if (path := getattr(args, name))
    ]
    try:
        settings = Settings.load(args.settings, [*overrides, *args.set])
        return _execute(
            open_session(),
            args,
            settings,
            settings.run(args.at or datetime.now(), args.day),
        )
    except (SettingsError, SourceError) as error:
        log.error("%s", error)
        return FAILED


@discarding_scratch()
def _execute(
    spark: SparkSession, args: argparse.Namespace, settings: Settings, run: Run
) -> int:
    if args.command == "unused":
        for path in unused_folders(settings.store(spark).folder / args.table):
            print(path)
        return DONE
    tables = settings.tables(spark)
    if args.command == "report":
        report_df = catalog.reports()[args.name](spark, tables, run)
        if args.output:
            report_df.write.option("header", True).save(args.output, args.format)
        else:
            report_df.show(truncate=False)
        return DONE
    if args.command == "stream":
        start_stream, run_fields = STREAMS[args.name]
        stream_args = [getattr(run, name) for name in run_fields]
        start_stream(
            tables, settings.store(spark), *stream_args, every=args.every
        ).awaitTermination()
        return DONE
    outcome = _run_job(args, settings, tables, settings.store(spark), run)
    if outcome is None:
        return NO_JOB
    return ROWS_REJECTED if outcome.rejected else DONE


def _run_job(
    args: argparse.Namespace, settings: Settings, tables: Tables, store: Store, run: Run
) -> Outcome | None:
    match args.command:
        case "publish-parts":
            return snapshots.publish_part_snapshot(tables, store, run.day, run.at)
        case "publish-goods":
            return snapshots.publish_goods_snapshot(
                tables, store, run.day, run.at, run.company, run.sites
            )
        case "refresh-current":
            return refresh_current_stock(
                tables, store, run.day, run.at, args.include_zero
            )
        case "backfill-parts":
            return snapshots.backfill_part_snapshots(
                tables, store, args.first, args.last, run.at, args.days_per_step
            )
        case "backfill-goods":
            return snapshots.backfill_goods_snapshots(
                tables,
                store,
                args.first,
                args.last,
                run.at,
                run.company,
                run.sites,
                args.days_per_step,
            )
        case "restate-parts":
            return snapshots.restate_part_snapshots(
                tables, store, args.first, args.last, run.at
            )
        case "land":
            return ledgers.land_part_ledgers(tables, store, args.extract_id)
        case "advance-totals":
            return ledgers.advance_ledger_totals(
                tables, store, args.posted_before, run.at
            )
        case "close-month":
            return ledgers.close_month(tables, store, run.day)
    launched = launch_selected_job(settings.switches, tables, store, run)
    return launched and launched[1]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", metavar="FILE", help="INI file with switches, sources and targets"
    )
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="SECTION.OPTION=VALUE",
        help="override a setting",
    )
    common.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder that holds <table>.parquet for each source table",
    )
    common.add_argument(
        "--target", metavar="FOLDER", help="folder for the tables that jobs write"
    )
    common.add_argument(
        "--at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="the run's clock; by default now",
    )
    common.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the day to report on; by default the clock's",
    )

    parser = argparse.ArgumentParser(
        prog="bincard", description="Stock jobs and reports on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )

    add_command("launch", "run the first job that the settings switch on")
    add_command("publish-parts", "replace the day's part snapshot")
    add_command("publish-goods", "replace the day's finished-goods snapshot")
    refresh = add_command(
        "refresh-current", "upsert part balances into the current-stock table"
    )
    refresh.add_argument(
        "--include-zero", action="store_true", help="also write balances of 0"
    )
    for kind in ("parts", "goods"):
        backfill = add_command(
            f"backfill-{kind}", f"rebuild the {kind} snapshots of a range of days"
        )
        backfill.add_argument("first", type=date.fromisoformat)
        backfill.add_argument("last", type=date.fromisoformat)
        backfill.add_argument(
            "--days-per-step", type=int, default=snapshots.DAYS_PER_STEP
        )
    restate = add_command(
        "restate-parts",
        "publish anew the part snapshots that late postings have changed",
    )
    restate.add_argument("first", type=date.fromisoformat)
    restate.add_argument("last", type=date.fromisoformat)
    land = add_command(
        "land", "load a ledger extract by booking day, quarantining unusable rows"
    )
    land.add_argument(
        "--extract-id", help="a name for the extract; by default a checksum of its rows"
    )
    totals = add_command(
        "advance-totals", "merge newly posted movements into the monthly totals"
    )
    totals.add_argument("--posted-before", type=datetime.fromisoformat, metavar="TIME")
    add_command("close-month", "write the openings of the month after the day's")
    stream = add_command("stream", "keep a table current as files arrive")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; without it, catch up and end',
    )
    report = add_command("report", "show or save a report")
    report.add_argument("name", choices=catalog.reports(), metavar="NAME")
    report.add_argument(
        "--output", metavar="FOLDER", help="a new folder to save all rows in"
    )
    report.add_argument("--format", default="parquet")
    add_command("unused", "list the old folders of a keyed table").add_argument("table")
    subparsers.add_parser("reports", help="list the reports")
    return parser
