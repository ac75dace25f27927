"""The command line: one subcommand per job. Locations are anything that Spark can read."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from tastemill.models.als import AlsSettings
from tastemill.operators.statistics import CHART_LENGTH
from tastemill.plans import exchange, load, merge, offline, refresh, statistics, update
from tastemill.queries.index import REPORTS, takes_date
from tastemill.recommenders.lists import LIST_LENGTH
from tastemill.schemas import SchemaError
from tastemill.scratch import CHECKPOINT_SETTING, SharedFolderNotConfiguredError
from tastemill.session import build_session
from tastemill.sources.delivery import Delivery, read_lines
from tastemill.sources.external import DocumentDatabase, DocumentFolder, SearchIndex
from tastemill.sources.store import TableNotFoundError, Replace, Store
from tastemill.sources.tables import Tables
from tastemill.streaming.jobs import STREAMS, start_stream
from tastemill.vectors.similarity import SIMILARITY_THRESHOLD


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' isn't NAME=VALUE")
    return key, value


_PAIRS = dict(type=_parse_key_value, action="append", default=[], metavar="NAME=VALUE")
_OPTIONS = {
    "--scratch": dict(
        help=f"a folder that all executors share, if {CHECKPOINT_SETTING} isn't set"
    ),
    "--items": dict(required=True, help="the item file"),
    "--ratings": dict(required=True, help="the rating file"),
    "--tags": dict(required=True, help="the tag file"),
    "--source": dict(required=True, help="the folder of the input tables"),
    "--output": dict(required=True, help="the folder in which tables are published"),
    "--strict": dict(action="store_true", help="store nothing if a line is malformed"),
    "--run-id": dict(
        required=True, help="give the same id again to resume a stopped run"
    ),
    "--genres": dict(help="a folder whose 'genres' table names the charts"),
    "--chart-length": dict(type=int, default=CHART_LENGTH, help="items per genre"),
    "--scores-only": dict(
        action="store_true", help="leave the -1 mark out of the means"
    ),
    "--factors": dict(type=int, default=AlsSettings.factors, help="numbers per vector"),
    "--iterations": dict(
        type=int, default=AlsSettings.iterations, help="passes over both sides"
    ),
    "--reg": dict(type=float, default=AlsSettings.reg, help="penalty per rating"),
    "--seed": dict(
        type=int, default=AlsSettings.seed, help="decides the starting vectors"
    ),
    "--list-length": dict(type=int, default=LIST_LENGTH, help="items per user"),
    "--catalogue-only": dict(
        action="store_true", help="recommend catalogue items only"
    ),
    "--unseen-only": dict(
        action="store_true", help="leave out what a user has watched or rated"
    ),
    "--threshold": dict(
        type=float, default=SIMILARITY_THRESHOLD, help="cosine to exceed"
    ),
    "--neighbours-above": dict(
        type=float, help="also publish the items above this cosine"
    ),
    "--approximate": dict(
        action="store_true", help="use an index that misses a few results"
    ),
    "--start-from": dict(
        help="the folder of the tables that the output doesn't hold yet"
    ),
    "--format": dict(default="json", help="the file format of the collections"),
    "--option": dict(
        _PAIRS, help="an option for every write of a collection, such as a timeout"
    ),
    "--search-option": dict(_PAIRS, help="an option for the search connector"),
    "--batch": dict(required=True, help="the file's name; a name is added only once"),
    "--database-uri": dict(
        required=True, help="the connection string of the document store"
    ),
    "--database": dict(required=True, help="the database in it"),
    "--search-nodes": dict(
        required=True, help="host:port of the search cluster, comma-separated"
    ),
    "--search-index": dict(required=True, help="the index to rebuild"),
    "--inbox": dict(required=True, help="the folder below which Parquet files arrive"),
    "--static": dict(help="the folder of the stream's static tables"),
    "--every": dict(help="keep running, at an interval such as '1 minute'"),
    "--files-per-batch": dict(type=int, help="the most files that one batch takes"),
    "--date": dict(
        type=date.fromisoformat, help="a report's reporting date or cutoff, in UTC"
    ),
    "--publish-to": dict(
        help="publish the result there instead of printing its first rows"
    ),
    "--id": dict(
        type=int, help="only the rows of this id, from a table laid out for lookups"
    ),
    "stream": dict(choices=STREAMS),
    "report": dict(choices=REPORTS, metavar="REPORT", help="see the 'reports' command"),
    "table": dict(nargs="?", help="leave out to list the tables"),
}
_DELIVERY = ("--items", "--ratings", "--tags", "--output")
_TABLES = ("--source", "--output")
_MODEL = ("--factors", "--iterations", "--reg", "--seed")
_SEARCHES = ("--neighbours-above", "--approximate")
_DATABASE = ("--database-uri", "--database")
_SEARCH_CLUSTER = ("--search-nodes", "--search-index", "--search-option")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _delivery_from_args(args: Namespace) -> Delivery:
    return Delivery(args.items, args.ratings, args.tags)


def _als_settings_from_args(args: Namespace) -> AlsSettings:
    return AlsSettings(
        **{field.name: getattr(args, field.name) for field in fields(AlsSettings)}
    )


@_register_command("load", *_DELIVERY, "--strict")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load three text files into typed tables and a search copy."""
    load.run_load(spark, _delivery_from_args(args), args.output, args.strict)


@_register_command("quarantine", *_DELIVERY)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish only the malformed lines of three text files, each with its reason."""
    load.run_quarantine(spark, _delivery_from_args(args), args.output)


@_register_command("rebuild-search", "--items", "--tags", "--output")
def _rebuild_search(spark: SparkSession, args: Namespace) -> None:
    """Publish only the search copy, from an item file and a tag file."""
    load.run_search_rebuild(spark, args.items, args.tags, args.output)


@_register_command(
    "statistics", *_TABLES, "--genres", "--chart-length", "--scores-only"
)
def _statistics(spark: SparkSession, args: Namespace) -> None:
    """Publish popularity, mean ratings and the best items of each genre."""
    genres = Tables(spark, args.genres).genres if args.genres else None
    statistics.run_statistics(
        spark, args.source, args.output, genres, args.chart_length, args.scores_only
    )


@_register_command(
    "offline", *_TABLES, *_MODEL, "--list-length", "--catalogue-only", *_SEARCHES
)
def _offline(spark: SparkSession, args: Namespace) -> None:
    """Train a factor model once, and publish it with each user's best items."""
    list_args = (
        args.list_length,
        args.catalogue_only,
        args.neighbours_above,
        args.approximate,
    )
    offline.run_offline(
        spark, args.source, args.output, _als_settings_from_args(args), *list_args
    )


@_register_command("similar-items", *_TABLES, *_MODEL, "--threshold", "--approximate")
def _similar_items(spark: SparkSession, args: Namespace) -> None:
    """Train a factor model and publish each item's neighbours."""
    offline.run_similar_items(
        spark,
        args.source,
        args.output,
        _als_settings_from_args(args),
        args.threshold,
        args.approximate,
    )


@_register_command("train", *_TABLES, *_MODEL)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a factor model and publish its vectors."""
    offline.run_training(spark, args.source, args.output, _als_settings_from_args(args))


@_register_command("retrain", *_TABLES, "--iterations", "--reg")
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Continue training from the stored item vectors."""
    offline.run_retraining(spark, args.source, args.output, args.iterations, args.reg)


@_register_command("recommend", *_TABLES, "--list-length", "--unseen-only")
def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Publish each user's best items by the stored vectors."""
    offline.run_recommendation(
        spark, args.source, args.output, args.list_length, args.unseen_only
    )


@_register_command("neighbours", *_TABLES, "--threshold", "--approximate")
def _neighbours(spark: SparkSession, args: Namespace) -> None:
    """Publish each item's neighbours by the stored vectors."""
    offline.run_neighbours(
        spark, args.source, args.output, args.threshold, args.approximate
    )


@_register_command("refresh", *_DELIVERY, "--run-id", "--genres", *_MODEL, *_SEARCHES)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run load, statistics and offline in order, skipping stages that this run has finished."""
    genres = Tables(spark, args.genres).genres if args.genres else None
    search_kwargs = dict(threshold=args.neighbours_above, approximate=args.approximate)
    refresh.run_refresh(
        spark,
        _delivery_from_args(args),
        args.output,
        args.run_id,
        genres,
        _als_settings_from_args(args),
        **search_kwargs,
    )


@_register_command("update", *_DELIVERY, "--start-from")
def _update(spark: SparkSession, args: Namespace) -> None:
    """Merge three text files in, and update search copy, statistics and lists without training."""
    update.run_update(spark, _delivery_from_args(args), args.output, args.start_from)


@_register_command("merge-items", "--items", *_TABLES)
def _merge_items(spark: SparkSession, args: Namespace) -> None:
    """Merge an item file into the keyed catalogue, which starts from the source's catalogue."""
    store = Store(spark, args.output)
    if merge.KEYED_CATALOGUE not in store.tables():
        merge.seed_catalogue(store, Tables(spark, args.source).catalogue)
    merge.merge_items(store, read_lines(spark, args.items)).groupBy(
        "action"
    ).count().show()


@_register_command("merge-ratings", "--ratings", *_TABLES)
def _merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Merge a rating file into the current ratings, which start from the source's ratings."""
    store = Store(spark, args.output)
    if merge.CURRENT_RATINGS not in store.tables():
        merge.seed_current_ratings(store, Tables(spark, args.source).ratings)
    merge.merge_ratings(store, read_lines(spark, args.ratings))


@_register_command("add-ratings", "--ratings", "--batch", *_TABLES)
def _add_ratings(spark: SparkSession, args: Namespace) -> None:
    """Add a rating file to the monthly totals, which start from the source's ratings."""
    store = Store(spark, args.output)
    if merge.MONTHLY_TOTALS not in store.tables():
        merge.seed_monthly_totals(store, Tables(spark, args.source).ratings)
    if not merge.add_rating_batch(store, read_lines(spark, args.ratings), args.batch):
        print(f"batch '{args.batch}' was added before")


@_register_command("export", "--source", *_DATABASE, "--option", *_SEARCH_CLUSTER)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy loaded tables and results to a document store, and rebuild a search index."""
    database = DocumentDatabase(
        args.database_uri, args.database, options=dict(args.option)
    )
    search = SearchIndex(
        args.search_nodes, args.search_index, options=dict(args.search_option)
    )
    exchange.run_export(spark, args.source, database, search)


@_register_command("export-results", *_TABLES, "--format", "--option")
def _export_results(spark: SparkSession, args: Namespace) -> None:
    """Replace the statistics, user lists and similar items in a folder of document collections."""
    target = DocumentFolder(args.output, args.format, dict(args.option))
    print(*exchange.run_result_export(spark, args.source, target), sep="\n")


@_register_command("import", *_DATABASE, "--output")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Publish a snapshot of a document store's collections."""
    exchange.run_import(
        spark, DocumentDatabase(args.database_uri, args.database), args.output
    )


@_register_command(
    "stream",
    "stream",
    "--inbox",
    "--output",
    "--static",
    "--every",
    "--files-per-batch",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as files arrive."""
    start_stream(
        spark,
        args.stream,
        args.inbox,
        args.output,
        args.static,
        args.every,
        args.files_per_batch,
    ).awaitTermination()


@_register_command("report", "report", "--source", "--date", "--publish-to")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made report."""
    date_args = [args.date] if args.date else []
    result = REPORTS[args.report](spark, args.source, *date_args)
    if args.publish_to:
        Store(spark, args.publish_to).commit({args.report: Replace(result)})
    else:
        result.show()


@_register_command("show", "table", "--source", "--id")
def _show(spark: SparkSession, args: Namespace) -> None:
    """List the published tables, or print the first rows of one."""
    store = Store(spark, args.source)
    if args.table is None:
        print(*store.tables(), sep="\n")
    elif args.id is None:
        store.read(args.table).show()
    else:
        store.lookup(args.table, args.id).show()


@_register_command("superseded", "--source")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no published table uses any more, for a retention policy to remove."""
    print(*Store(spark, args.source).superseded(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--scratch"):
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("reports", help="List the ready-made reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the input was rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "report" and args.date and not takes_date(args.report):
        parser.error(f"report {args.report} takes no date")
    if args.command == "reports":
        for name, report in REPORTS.items():
            print(f"{name:28}{report.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    spark = build_session(f"tastemill {args.command}")
    if args.scratch:
        spark.sparkContext.setCheckpointDir(args.scratch)
    try:
        handler(spark, args)
    except (
        TableNotFoundError,
        SharedFolderNotConfiguredError,
        SchemaError,
        load.MalformedDelivery,
    ) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
