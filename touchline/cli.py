"""The command line: load feeds into a store, look after it, and ask it questions."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from touchline import commands
from touchline.plans.loading.dimensions import Labels
from touchline.plans.maintenance.exports import SHEET_SLUGS
from touchline.plans.reports.publish import REPORT_METRICS, ReportOptions
from touchline.queries import all_queries
from touchline.session import build_session
from touchline.sources.scratch import scratch_scope


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument("--memory", default="4g", help="the JVM's heap with --cores")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add(run: Callable, *positional: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for argument in positional:
            choices = all_queries() if argument == "name" else None
            sub.add_argument(argument, metavar=argument.upper(), choices=choices)
        return sub

    load = add(commands.load, "store", "team_csv", "player_csv")
    load_deliveries = add(commands.load_deliveries, "store", "folder")
    stream = add(commands.stream, "store", "team_inbox", "player_inbox")
    add(commands.clone, "store", "source")
    import_db = add(commands.import_db, "store", "url")
    backfill = add(commands.backfill, "store", "player_csv")
    correct = add(commands.correct, "store", "team_csv")
    replace_matches = add(commands.replace_matches, "store", "player_csv")
    add(commands.delete, "store", "requests")
    add(commands.audit, "store")
    repair = add(commands.repair, "store")
    merge = add(commands.merge, "store")
    maintain = add(commands.maintain, "store", "requests", "team_csv", "player_csv")
    add(commands.cluster, "store")
    add(commands.unused, "store")
    reports = add(commands.reports, "store", "target")
    sql = add(commands.sql, "store", "statement")
    query = add(commands.query, "name", "source")
    export_sheet = add(commands.export_sheet, "store", "target")
    export_dump = add(commands.export_dump, "store", "target")
    export_leagues = add(commands.export_leagues, "store", "target")
    export_db = add(commands.export_db, "store", "url")

    stream.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    reports.add_argument(
        "--player", required=True, help="the id of the player to sum up"
    )
    reports.add_argument(
        "-k", type=int, default=ReportOptions.k, help="rows per leaderboard"
    )
    for figure in REPORT_METRICS:
        slug = getattr(ReportOptions, figure)
        reports.add_argument(
            f"--{figure}", default=slug, metavar="SLUG", help=f"instead of {slug}"
        )
    query.add_argument(
        "settings", nargs="*", metavar="PARAMETER=VALUE", help="such as slug=fouls"
    )
    load.add_argument("--show", type=int, default=20, help="how many faults to print")
    export_sheet.add_argument(
        "--metrics", nargs="+", default=SHEET_SLUGS, metavar="SLUG"
    )
    for sub in (load, load_deliveries, stream, maintain):
        sub.add_argument(
            "--league-name", default=Labels.league_name, help="of new leagues"
        )
        sub.add_argument("--country", default=Labels.country, help="of new leagues")
        sub.add_argument(
            "--match-status", default=Labels.match_status, help="of new matches"
        )
    for sub in (load, backfill, correct, replace_matches, maintain):
        sub.add_argument(
            "--multiline", action="store_true", help="accept unbalanced quotes"
        )
    for sub in (import_db, export_db):
        sub.add_argument(
            "--properties", help="a JSON file with user, password and other options"
        )
    changes = (backfill, correct, replace_matches, repair, merge, maintain)
    for sub in (*changes, sql, query, export_dump, export_leagues, export_db):
        sub.add_argument("--show", type=int, default=50, help="how many rows to print")
        sub.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    return parser


def _parse_query_parameters(query: Callable, settings: Sequence[str]) -> dict:
    """`name=value` texts as a query's arguments, typed like its defaults. Commas make a list."""
    accepted = list(inspect.signature(query).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in accepted}
    chosen = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has the parameters {list(defaults)}, not {name}"
            )
        if isinstance(defaults[name], tuple):
            chosen[name] = tuple(text.split(","))
        else:
            chosen[name] = (
                text if defaults[name] is None else type(defaults[name])(text)
            )
    return chosen


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, remove its scratch data, and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query":
        try:
            args.parameters = _parse_query_parameters(
                all_queries()[args.name], args.settings
            )
        except ValueError as error:
            parser.error(str(error))
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    local = {"spark.driver.memory": args.memory} if args.cores else {}
    spark = SparkSession.getActiveSession() or build_session(args.cores, local)
    with scratch_scope(spark):
        return args.run(spark, args) or 0
