"""The command line: keep a target in sync, or run any single job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from reelsync import learning, plans, streaming
from reelsync.definition import load_configured_mapping
from reelsync.mapping import MOVIES_MAPPING
from reelsync.operators.documents import (
    CANONICAL_RULES,
    FIRST_LOAD_RULES,
    REFRESH_RULES,
)
from reelsync.plans.delivery import replay_dead_letters
from reelsync.retry import Backoff
from reelsync.service import SyncService
from reelsync.session import build_session
from reelsync.settings import load_settings
from reelsync.sinks.bulk_endpoint import EndpointSettings
from reelsync.sinks.cursors import CursorStore
from reelsync.sinks.journal import Journal
from reelsync.sinks.targets import Target, configured_target
from reelsync.sources.database import Database, DatabaseSettings
from reelsync.sources.polled import TableSource
from reelsync.sources.streams import read_log_stream
from reelsync.sources.tables import read_catalog
from reelsync.streaming.sync import StreamingSync
from reelsync.workspace import session_settings

_RULES_BY_NAME = {
    "canonical": CANONICAL_RULES,
    "first-load": FIRST_LOAD_RULES,
    "refresh": REFRESH_RULES,
}
_INDEX_OPTIONS = {
    "index": "spark.reelsync.index.name",
    "definition": "spark.reelsync.index.definition",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose first parameters are ``(spark, data_dir)``."""
    jobs_by_name = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_local_public and _get_parameter_names(function)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelsync").setLevel(logging.INFO)
    overrides = {
        key: getattr(options, name, None) for name, key in _INDEX_OPTIONS.items()
    }
    overrides = {key: value for key, value in overrides.items() if value}
    with (
        session_settings(_create_session(options), overrides)
        if overrides
        else nullcontext()
    ):
        options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsync", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    definition = commands.add_parser(
        "definition", help="print the built-in index definition"
    )
    definition.set_defaults(
        command=lambda _: print(json.dumps(MOVIES_MAPPING.definition(), indent=2))
    )

    unused = commands.add_parser(
        "unused", help="list a table's or export's superseded folders"
    )
    unused.set_defaults(command=_list_unused)
    unused.add_argument("table", help="its folder")

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of Parquet tables")
    run.add_argument(
        "--work", help="folder in which the job keeps its tables and progress"
    )
    run.add_argument(
        "--moment", type=_moment, help="ISO time, for the jobs that take one"
    )
    run.add_argument(
        "--output", help="new Parquet folder for the result; without it, a preview"
    )

    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--work", required=True, help="folder for the target and the progress"
    )
    target.add_argument(
        "--index", help=f"name of the target; by default {MOVIES_MAPPING.index}"
    )
    target.add_argument(
        "--definition", help="JSON file with the index's settings and mappings"
    )

    replay = commands.add_parser(
        "replay", parents=[target], help="send dead letters again"
    )
    replay.set_defaults(command=_replay)
    replay.add_argument(
        "--data", help="folder of delivery logs; without it, the sync's letters"
    )

    follow = commands.add_parser(
        "follow", parents=[target], help="load, then stream both logs"
    )
    follow.set_defaults(command=_follow_logs)
    follow.add_argument(
        "--data", required=True, help="folder of Parquet tables and logs"
    )

    sync = commands.add_parser(
        "sync", parents=[target], help="load, then poll for changes"
    )
    sync.set_defaults(command=_run_service)
    sync.add_argument(
        "--data", help="folder of Parquet tables; without it, the database"
    )
    sync.add_argument(
        "--interval", type=float, help="seconds between polls; without it, one poll"
    )
    sync.add_argument(
        "--lookback", type=float, default=0, help="seconds to read behind a cursor"
    )
    sync.add_argument("--load-rules", choices=_RULES_BY_NAME, default="canonical")
    sync.add_argument("--refresh-rules", choices=_RULES_BY_NAME, default="canonical")
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()
    }
    print("\n".join(f"{name:26}{summary}" for name, summary in summaries.items()))


def _list_unused(options: argparse.Namespace) -> None:
    for folder in Journal(_create_session(options), options.table).unused_folders():
        print(folder)


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_kwargs = {"work_dir": options.work, "moment": options.moment}
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - _get_parameter_names(job):
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    result = job(_create_session(options), options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run_service(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    if options.data:
        source = TableSource(lambda: read_catalog(spark, options.data))
    else:
        source = Database(spark, load_settings(spark, "database", DatabaseSettings))
    service = SyncService(
        spark,
        source,
        _build_target(spark, options),
        CursorStore(spark, f"{options.work}/cursors"),
        load_rules=_RULES_BY_NAME[options.load_rules],
        refresh_rules=_RULES_BY_NAME[options.refresh_rules],
        lookback=timedelta(seconds=options.lookback),
        backoff=load_settings(spark, "retry", Backoff),
    )
    if options.interval is None:
        service.run_once()
    else:
        service.start(timedelta(seconds=options.interval)).awaitTermination()


def _follow_logs(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    catalog = read_catalog(spark, options.data)
    sync = StreamingSync(
        spark, catalog, _build_target(spark, options), f"{options.work}/sync"
    )
    sync.run(
        read_log_stream(spark, options.data, "row_changes", options.work),
        read_log_stream(spark, options.data, "silent_edits", options.work),
    )


def _replay(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    # A stub endpoint would mark dead letters as resolved without delivering them to any server.
    if not load_settings(spark, "endpoint", EndpointSettings).url:
        raise SystemExit("replay needs spark.reelsync.endpoint.url")
    if options.data:
        replayed_df = replay_dead_letters(spark, options.data, options.work)
        outcomes = replayed_df.groupBy("outcome", "status")
    else:
        outcomes = _build_target(spark, options).replay_dead_letters().groupBy("status")
    outcomes.count().show()


def _build_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    return configured_target(spark, options.work, load_configured_mapping(spark))


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(setting.split("=", 1) for setting in options.conf))


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
