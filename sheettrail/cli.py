"""The command line: set up a store, sync it, maintain it and run reports."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sheettrail import schemas
from sheettrail.entities import ENTITIES, Entity
from sheettrail.functions.text import BLANK
from sheettrail.jobs import exports, repair, retention
from sheettrail.jobs.late import add_late_pulls, split_late
from sheettrail.jobs.preview import preview_sync
from sheettrail.jobs.setup import (
    adopt_tables,
    copy_tables,
    create_tables,
    declare_entity,
    import_dumps,
)
from sheettrail.jobs.sketches import update_key_sketches
from sheettrail.jobs.sync import (
    UNKNOWN_COLUMNS,
    SyncOutcome,
    SyncOptions,
    run_report,
    sync_entities,
)
from sheettrail.plans.catalog import PLANS, parameters
from sheettrail.session import build_session
from sheettrail.sources.dumps import write_dumps
from sheettrail.sources.landing import FORMATS, read_export
from sheettrail.sources.ledger import Ledger, get_tracked_entities
from sheettrail.sources.runs import get_latest_run
from sheettrail.sources.store import ConcurrentModificationError, Store
from sheettrail.sources.tables import (
    PULL_HEADERS,
    PULL_ROWS,
    StoreTables,
    Tables,
    open_tables,
)
from sheettrail.streaming.pulls import stream_pull_sync
from sheettrail.streaming.runner import read_parquet_stream

OK, FAILED, REFUSED = 0, 1, 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 on failure and 3 if an entity's latest pull was refused or held."""
    args = vars(_build_parser().parse_args(argv))
    handler = args.pop("action")
    output_path = args.pop("out", None)
    if handler is _list_plans:
        return _list_plans()
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or build_session()
    target = Store(spark, args.pop("store")) if "store" in args else spark
    if isinstance(target, Store) and target.is_new and handler is not _init:
        raise SystemExit(f"There is no store at {target.root}; create it with 'init'.")
    try:
        if isinstance(target, Store):
            args |= _get_selected_entities(args, get_tracked_entities(target.begin()))
        result = handler(target, **args)
    except (ValueError, AnalysisException, ConcurrentModificationError) as error:
        raise SystemExit(str(error)) from error
    if not isinstance(result, DataFrame):
        return result or OK
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
    return OK


def _get_selected_entities(args: dict, tracked: Sequence[Entity]) -> dict:
    """Resolve the entity names in a command's arguments against the store's tracked entities."""
    if "entity" in args:
        return {"entity": _entity(args["entity"], tracked)}
    if "entities" in args:
        return {
            "entities": (
                _parse_entities(args["entities"], tracked)
                if args["entities"]
                else tracked
            )
        }
    return {}


def _init(store: Store, tables: str | None, copy: bool, dumps: str | None) -> None:
    if dumps:
        import_dumps(store, dumps)
    if tables:
        existing_tables = open_tables(store.spark, tables)
        (copy_tables if copy else adopt_tables)(
            store, existing_tables, existing_tables.entities
        )
    create_tables(store)


def _declare(store: Store, declaration: str) -> None:
    declare_entity(
        store, Entity.from_declaration(json.loads(Path(declaration).read_text()))
    )


def _preview(store: Store, pulls: str, entities: Sequence[Entity]) -> DataFrame:
    pull_tables = Tables(store.spark, pulls)
    next_pulls = {}
    for entity in entities:
        latest_run = get_latest_run(Ledger(store.begin(), entity))
        if pending_pulls := [
            pull
            for pull in pull_tables.pulls(entity)
            if not latest_run or pull.pulled_at > latest_run.pulled_at
        ]:
            next_pulls[entity] = pending_pulls[0]
    return preview_sync(store, next_pulls)


def _add_late_pulls(
    store: Store, pulls: str, entities: Sequence[Entity], **options
) -> DataFrame:
    pull_tables = Tables(store.spark, pulls)
    late_pulls = {
        entity: split_late(pull_tables.pulls(entity))[1] for entity in entities
    }
    return add_late_pulls(store, late_pulls, SyncOptions(**options))


def _sync(store: Store, pulls: str, entities: Sequence[Entity], **options) -> int:
    pull_tables = Tables(store.spark, pulls)
    pulls_by_entity = {entity: pull_tables.pulls(entity) for entity in entities}
    return _print_outcomes(
        sync_entities(store, pulls_by_entity, SyncOptions(**options))
    )


def _load(
    store: Store,
    entity: Entity,
    export: str,
    at: datetime,
    file_format: str,
    blank_texts: Sequence[str],
    **options,
) -> int:
    pull = read_export(
        store.spark, export, entity.name, at, file_format, blank_texts=blank_texts
    )
    return _print_outcomes(
        sync_entities(store, {entity: [pull]}, SyncOptions(**options))
    )


def _follow(
    store: Store, pulls: str, entities: Sequence[Entity], every: str | None, **options
) -> None:
    pull_tables = Tables(store.spark, pulls)
    header_stream = read_parquet_stream(
        store.spark, pull_tables.path(PULL_HEADERS), schemas.PULLS
    )
    stream_pull_sync(
        header_stream,
        pull_tables.path(PULL_ROWS),
        store,
        entities,
        SyncOptions(**options),
        every,
    ).awaitTermination()


def _compact(store: Store) -> None:
    tables = StoreTables(store)
    retention.compact_archive(store, tables.archive)
    retention.compact_log(store, tables.log)


def _feed(store: Store) -> None:
    print(exports.export_feed(store, StoreTables(store).log))


def _export(store: Store, folder: str) -> DataFrame:
    return exports.export_entity_tables(StoreTables(store), folder)


def _dump(store: Store, folder: str) -> None:
    write_dumps(StoreTables(store), folder)


def _describe(spark: SparkSession, location: str) -> DataFrame:
    return exports.describe_tables(open_tables(spark, location))


def _deliver(store: Store, folder: str) -> None:
    print(f"Delivered {exports.deliver_log(StoreTables(store), folder)} runs")


def _list_retired_paths(store: Store) -> None:
    for path in store.retired_paths():
        print(path)


def _sql(spark: SparkSession, location: str, query: str) -> DataFrame:
    open_tables(spark, location).register_views()
    return spark.sql(query)


def _list_plans() -> int:
    for name, plan in PLANS.items():
        print(
            f"{name}({', '.join(parameters(plan))})\n    {plan.__doc__.splitlines()[0]}"
        )
    return OK


def _run_plan(
    spark: SparkSession, plan: str, location: str, settings: Sequence[str]
) -> DataFrame:
    defaults, overrides = parameters(PLANS[plan]), {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(f"{plan} takes {list(defaults)}, not {name!r}")
        overrides[name] = _parse_parameter(defaults[name], text)
    return PLANS[plan](spark, location, **overrides)


def _parse_parameter(default: object, text: str) -> object:
    """Parse a parameter value as the type of its default. Durations are given in days."""
    parsers = {
        Entity: _entity,
        tuple: _parse_entities,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
        timedelta: lambda days: timedelta(days=float(days)),
    }
    try:
        return parsers.get(type(default), type(default))(text)
    except ArgumentTypeError as error:
        raise ValueError(error) from None


def _entity(name: str, tracked: Sequence[Entity] = ENTITIES) -> Entity:
    by_name = {entity.name: entity for entity in tracked}
    if name not in by_name:
        raise ValueError(f"{name!r} is none of {', '.join(by_name)}")
    return by_name[name]


def _parse_entities(
    names: str, tracked: Sequence[Entity] = ENTITIES
) -> tuple[Entity, ...]:
    return tuple(_entity(name, tracked) for name in names.split(","))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ArgumentTypeError("times are stored without a zone; leave it out")
    return timestamp


def _print_outcomes(outcomes: Sequence[SyncOutcome]) -> int:
    for outcome in outcomes:
        for run in outcome.runs:
            print(run)
        if outcome.error:
            print(f"{outcome.entity.name}: failed with {type(outcome.error).__name__}")
    if any(outcome.error for outcome in outcomes):
        return FAILED
    return (
        REFUSED
        if any(outcome.runs and not outcome.runs[-1].accepted for outcome in outcomes)
        else OK
    )


def _argument(*names: str, **options) -> Callable[[ArgumentParser], object]:
    return lambda parser: parser.add_argument(*names, **options)


def _build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand's handler receives the store or session and the parsed arguments."""
    parser = ArgumentParser(prog="sheettrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        description: str,
        handler: Callable,
        *arguments: Callable[[ArgumentParser], object],
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        for add_argument in arguments:
            add_argument(subparser)

    def build_at_option(dest: str) -> Callable[[ArgumentParser], object]:
        return _argument(
            "--at",
            dest=dest,
            type=_parse_timestamp,
            default=datetime.now(),
            help="time to stamp; default: now",
        )

    store = _argument("store", help="the store's root folder")
    location = _argument("location", help="a store or a folder of tables")
    folder = _argument("folder", help="where to write")
    entity = _argument(
        "entity", help=f"{', '.join(e.name for e in ENTITIES)}, or a declared one"
    )
    entities = _argument("--entities", help="names separated by commas; default: all")
    out = _argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    pulls = _argument(
        "pulls", help=f"the folder with {PULL_HEADERS}.parquet and {PULL_ROWS}.parquet"
    )
    load_options = (
        _argument(
            "--log-returning-keys",
            action="store_true",
            help="log a uuid that comes back as new",
        ),
        _argument(
            "--blanks-as-nulls",
            dest="blank",
            action="store_const",
            default=BLANK,
            help=f"instead of {BLANK!r}",
        ),
        _argument(
            "--unknown-columns",
            choices=UNKNOWN_COLUMNS,
            default="refuse",
            help="what to do about them",
        ),
    )
    sync_options = (
        *load_options,
        _argument(
            "--max-deleted-share",
            type=float,
            help="hold back pulls that lack more of the uuids",
        ),
    )

    tables = _argument(
        "--tables",
        help="a folder of existing main tables, archive and log, to be read in place",
    )
    copy = _argument(
        "--copy", action="store_true", help="copy those tables into the store instead"
    )
    dumps = _argument(
        "--dumps", help="a folder with a database's tables as CSV dumps, to be imported"
    )
    add_command(
        "init",
        "create a store, empty or from existing tables",
        _init,
        store,
        tables,
        copy,
        dumps,
    )
    declaration = _argument(
        "declaration", help="a JSON file with the fields of an Entity"
    )
    add_command("declare", "track one more worksheet", _declare, store, declaration)
    add_command(
        "preview",
        "count what the next sync would log",
        _preview,
        store,
        pulls,
        entities,
        out,
    )
    add_command(
        "late",
        "fit pulls that came after newer ones into the history",
        _add_late_pulls,
        store,
        pulls,
        entities,
        out,
        *load_options,
    )
    add_command(
        "sync",
        "apply all waiting pulls in time order",
        _sync,
        store,
        pulls,
        entities,
        *sync_options,
    )
    export_args = (
        _argument("export", help="the export's file or folder"),
        _argument("--format", dest="file_format", choices=FORMATS, default="csv"),
        _argument(
            "--blank-text",
            dest="blank_texts",
            action="append",
            default=[],
            help="also blank; repeatable",
        ),
    )
    add_command(
        "load",
        "sync one entity with a worksheet export",
        _load,
        store,
        entity,
        *export_args,
        build_at_option("at"),
        *sync_options,
    )
    every = _argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    add_command(
        "follow",
        "sync pulls as they arrive",
        _follow,
        store,
        pulls,
        entities,
        every,
        *sync_options,
    )
    add_command(
        "runs", "show what became of each pull", run_report, store, entities, out
    )

    multi_entity_args = (store, entities, out)
    add_command(
        "snapshot",
        "archive the main tables as they are",
        retention.archive_mains,
        *multi_entity_args,
        build_at_option("snapshot_at"),
    )
    add_command(
        "finish",
        "log reloads that were never logged",
        repair.log_pending_changes,
        *multi_entity_args,
        build_at_option("changed_at"),
    )
    add_command(
        "backfill",
        "log the changes between snapshots that the log lacks",
        repair.backfill_log,
        *multi_entity_args,
    )
    keep = _argument(
        "--keep", type=int, required=True, help="snapshots to keep per entity"
    )
    add_command(
        "expire",
        "drop old snapshots but remember their uuids",
        retention.expire_snapshots,
        *multi_entity_args,
        keep,
    )

    single_entity_args = (store, entity, out)
    to = _argument(
        "--to", type=_parse_timestamp, required=True, help="the time to go back to"
    )
    add_command(
        "rollback",
        "put a main table back to a past state",
        repair.roll_back,
        *single_entity_args,
        to,
        build_at_option("now"),
    )
    run_at = _argument(
        "--run-at", type=_parse_timestamp, help="the run's time; default: the newest"
    )
    add_command(
        "undo",
        "take back the cell edits of one run",
        repair.undo_run,
        *single_entity_args,
        run_at,
        build_at_option("now"),
    )
    add_command(
        "restore",
        "recover the last content of deleted rows",
        repair.restore_deleted,
        *single_entity_args,
    )
    add_command(
        "versions",
        "bring the table of row versions up to date",
        retention.update_row_versions,
        *single_entity_args,
    )
    seen_before = _argument(
        "--seen-before",
        type=_parse_timestamp,
        required=True,
        help="erase uuids last seen before this time",
    )
    add_command(
        "purge",
        "erase long-deleted rows from archive and log",
        retention.purge_departed,
        *single_entity_args,
        seen_before,
    )

    add_command("compact", "store compacted copies of archive and log", _compact, store)
    add_command(
        "sketch",
        "add the log's new rows to the monthly key sketches",
        update_key_sketches,
        store,
        entities,
    )
    add_command(
        "retired",
        "list the folders that the store no longer reads",
        _list_retired_paths,
        store,
    )
    add_command(
        "feed", "export the log as JSON messages and print their folder", _feed, store
    )
    add_command(
        "export", "write three plain tables per entity", _export, store, folder, out
    )
    add_command("dump", "write three CSV dumps per entity", _dump, store, folder)
    add_command(
        "deliver",
        "add the log's new rows to a folder that streams follow",
        _deliver,
        store,
        folder,
    )

    add_command(
        "describe",
        "count the rows, nulls, values and bytes of every column",
        _describe,
        location,
        out,
    )
    add_command(
        "sql",
        "query the tables with Spark SQL",
        _sql,
        location,
        _argument("query"),
        out,
    )
    add_command("plans", "list the ready-made reports and trial jobs", _list_plans)
    plan = _argument("plan", choices=PLANS, metavar="plan")
    settings = _argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="repeatable",
    )
    add_command(
        "run",
        "run a plan, which leaves its input unchanged",
        _run_plan,
        plan,
        location,
        settings,
        out,
    )
    return parser
