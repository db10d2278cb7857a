"""Command-line interface. See `python -m airtally --help`."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airtally.jobs import queries as job_queries
from airtally.jobs.ingest import load_deliveries
from airtally.jobs.refresh import get_chart_table, build_dashboard_from_extract
from airtally.learning import queries as learning_queries
from airtally.markets import MARKETS
from airtally.quality import queries as quality_queries
from airtally.quality.suite import check_warehouse
from airtally.reports import charts
from airtally.reports import queries as report_queries
from airtally.reports.dashboard import View
from airtally.session import cluster_session, local_session
from airtally.sources.drop_folder import read_drop_folder
from airtally.sources.warehouse import Warehouse
from airtally.streaming import queries as streaming_queries
from airtally.streaming.ingest import watch_folder

# Non-zero exit codes.
EXIT_CHECKS_FAILED = 1
EXIT_INVALID_REQUEST = 2

_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")

# Error messages for options that a query doesn't accept.
_UNSUPPORTED_OPTION_MESSAGES = {
    "every": "is not a stream",
    "view": "takes no filters",
    "factors": "takes no factor",
    "known_spend": "takes no known spend",
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (
            job_queries,
            report_queries,
            quality_queries,
            streaming_queries,
            learning_queries,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (FileNotFoundError, argparse.ArgumentTypeError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERROR_CLASSES
        ):
            raise
        parser.exit(EXIT_INVALID_REQUEST, f"{parser.prog}: {error}\n")


def _list(args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    query = discover_queries().get(args.query)
    if query is None:
        raise argparse.ArgumentTypeError(
            f"there is no query {args.query!r}; `list` shows them all"
        )
    options = {
        "target": args.warehouse,
        "every": args.every,
        "view": _build_view(args),
        "factors": dict(args.factor),
        "known_spend": dict(args.known_spend),
    }
    options = {name: value for name, value in options.items() if value}
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise argparse.ArgumentTypeError(
            f"{args.query} {_UNSUPPORTED_OPTION_MESSAGES[name]}"
        )
    _write_or_show(query(_get_spark_session(args), args.data, **options), args)


def _ingest(args: argparse.Namespace) -> None:
    warehouse = Warehouse.open(_get_spark_session(args), args.warehouse)
    if args.every:
        watch_folder(args.folder, warehouse, args.every).awaitTermination()
        return
    for market, loaded_df in load_deliveries(
        read_drop_folder(warehouse.spark, args.folder), warehouse
    ).items():
        print(f"{market.name}: {loaded_df.count()} new rows")


def _check(args: argparse.Namespace) -> int:
    report = check_warehouse(Warehouse.open(_get_spark_session(args), args.warehouse))
    print(
        "\n".join(f"FAILED {check}" for check in report.failed) or "All checks passed"
    )
    return 0 if report.passed else EXIT_CHECKS_FAILED


def _dashboard(args: argparse.Namespace) -> None:
    warehouse = Warehouse.open(_get_spark_session(args), args.warehouse)
    view = _build_view(args) or View()
    if args.panel:
        _write_or_show(
            charts.select_chart(get_chart_table(warehouse).read(), args.panel, view),
            args,
        )
    else:
        _write_or_show(build_dashboard_from_extract(warehouse, view), args)


def _superseded(args: argparse.Namespace) -> None:
    for folder in Warehouse.open(
        _get_spark_session(args), args.warehouse
    ).superseded_folders():
        print(folder)


def _build_view(args: argparse.Namespace) -> View | None:
    filters = {
        field.name: value
        for field in dataclasses.fields(View)
        if (value := getattr(args, field.name))
    }
    return View(**filters) if filters else None


def _market_figure(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    if name not in (market.name for market in MARKETS):
        raise argparse.ArgumentTypeError(f"there is no market {name!r}")
    return name, float(value)


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or (
        local_session(args.cores) if args.cores else cluster_session()
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airtally", description="Reconcile, publish and analyse broadcast spots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of spark-submit's master",
    )
    warehouse_options = argparse.ArgumentParser(
        add_help=False, parents=[session_options]
    )
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    output_options.add_argument(
        "--rows", type=int, default=20, help="without --output, how many rows to show"
    )

    view_options = argparse.ArgumentParser(add_help=False)
    for field in dataclasses.fields(View):
        view_options.add_argument(
            f"--{field.name.replace('_', '-')}",
            choices=View.CLOSED_LISTS.get(field.name),
        )

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=list(parents)
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list, "list the queries")

    run_parser = add_command(
        "run",
        _run,
        "run a query or job by name",
        session_options,
        output_options,
        view_options,
    )
    run_parser.add_argument("query")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--warehouse", help="the folder of stored tables; by default a new one"
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, and look for new files this often",
    )
    per_market_kwargs = {
        "action": "append",
        "default": [],
        "type": _market_figure,
        "metavar": "MARKET=NUMBER",
    }
    run_parser.add_argument(
        "--factor",
        help="a market's price factor, instead of one fitted to bills",
        **per_market_kwargs,
    )
    run_parser.add_argument(
        "--known-spend",
        help="a market's total spend, to fit its price factor to",
        **per_market_kwargs,
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "load the provider's CSV files that aren't loaded yet",
        warehouse_options,
    )
    ingest_parser.add_argument(
        "folder", help="the folder that the files are delivered to"
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for new files this often",
    )

    add_command(
        "check",
        _check,
        "run the data checks on the stored models; exit with 1 if any fails",
        warehouse_options,
    )

    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        "compute the dashboard's figures from the extract",
        warehouse_options,
        output_options,
        view_options,
    )
    dashboard_parser.add_argument(
        "--panel",
        choices=charts.CHARTS,
        help="look up one of the stored charts instead",
    )

    add_command(
        "superseded",
        _superseded,
        "list the data folders that no table uses any more",
        warehouse_options,
    )
    return parser
