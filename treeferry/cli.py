"""CLI: ``sync`` runs a configured sync, ``export-state`` exports its state, and ``query`` runs a built-in job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from functools import partial

from treeferry.config import load_config
from treeferry.operators.state_documents import export_state, read_state_document
from treeferry.options import InvalidOptions
from treeferry.plans.sync import SyncFailed, Workspace, run_sync
from treeferry.queries import all_queries
from treeferry.session import build_session
from treeferry.sinks.client import Write
from treeferry.sinks.folder import FolderStore
from treeferry.sinks.s3 import s3_store
from treeferry.sources.directory import directory_source
from treeferry.sources.drive import drive_source, open_service
from treeferry.storage import exists

EXIT_STOPPED = 1
EXIT_INVALID = 2


def _handle_sync(args: argparse.Namespace) -> int:
    try:
        config = load_config(args.config)
        if not args.source_dir:
            config.require_credentials()
    except (InvalidOptions, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return EXIT_INVALID
    logging.basicConfig()
    logging.getLogger("treeferry").setLevel(config.log_level)
    spark, options = build_session(), config.options
    if args.source_dir:
        source = directory_source(spark, args.source_dir)
    else:
        source = drive_source(
            partial(open_service, config.credentials_file, config.scopes)
        )
    destination = FolderStore(spark, args.dest_dir) if args.dest_dir else s3_store()
    if args.max_tasks:
        source.max_tasks = destination.max_tasks = args.max_tasks
    destination.throttled = not args.unthrottled
    workspace = Workspace(spark, args.workspace)
    if (
        config.state_document
        and not workspace.state.layout()
        and exists(spark, config.state_document)
    ):
        workspace = Workspace(
            spark, args.workspace, read_state_document(spark, config.state_document)
        )
    try:
        report, exit_code = (
            run_sync(options, source, destination, workspace, args.resume),
            0,
        )
    except SyncFailed as error:
        report, exit_code = error.report, EXIT_STOPPED
    print(json.dumps({"run": report.run, **report.counts}))
    return exit_code


def _handle_export_state(args: argparse.Namespace) -> int:
    spark = build_session()
    state = Workspace(spark, args.workspace).state
    if not state.layout():
        print(f"no state has been published under {args.workspace}", file=sys.stderr)
        return EXIT_INVALID
    store = FolderStore(spark, args.dest_dir) if args.dest_dir else s3_store()
    write_result = export_state(state.read(), store, Write(args.bucket, args.key))
    print(json.dumps({"bytes": write_result.size, "etag": write_result.etag}))
    return 0


def _handle_query(args: argparse.Namespace) -> int:
    result_df = all_queries()[args.name](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0


def _handle_list(_: argparse.Namespace) -> int:
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {inspect.getdoc(query)}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="treeferry", description="Sync a folder tree into an object store."
    )
    subparsers = parser.add_subparsers(required=True)

    sync_parser = subparsers.add_parser(
        "sync", help="run one sync and print its counts as JSON"
    )
    sync_parser.add_argument(
        "--config", required=True, help="a YAML or JSON settings file"
    )
    sync_parser.add_argument(
        "--workspace",
        required=True,
        help="a shared folder for the state, results and audit log",
    )
    sync_parser.add_argument(
        "--source-dir", help="read this directory, as folder 'root', instead of Drive"
    )
    sync_parser.add_argument(
        "--dest-dir", help="write under this directory instead of to S3"
    )
    sync_parser.add_argument(
        "--max-tasks",
        type=int,
        help="a cap on all requests in flight, probes and listings included",
    )
    sync_parser.add_argument(
        "--unthrottled",
        action="store_true",
        help="copy with the whole cluster, whatever 'concurrency'",
    )
    sync_parser.add_argument(
        "--resume", metavar="RUN", help="finish the interrupted run of this name"
    )
    sync_parser.set_defaults(command=_handle_sync)

    export_parser = subparsers.add_parser(
        "export-state", help="save a workspace's state as one JSON document"
    )
    export_parser.add_argument(
        "--workspace", required=True, help="the workspace of the sync"
    )
    export_parser.add_argument("--bucket", required=True, help="the bucket to write to")
    export_parser.add_argument(
        "--key", required=True, help="the document's key; an earlier one is replaced"
    )
    export_parser.add_argument(
        "--dest-dir", help="write under this directory instead of to S3"
    )
    export_parser.set_defaults(command=_handle_export_state)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made job over a folder of tables"
    )
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    query_parser.set_defaults(command=_handle_query)

    subparsers.add_parser(
        "list", help="name and describe the ready-made jobs"
    ).set_defaults(command=_handle_list)

    args = parser.parse_args(argv)
    return args.command(args)
