"""Analyze the sentiment of social-media posts by subject and location."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from postpulse.catalog import discover_jobs
from postpulse.functions.times import ARCHIVE_ZONE
from postpulse.models.sentiment import CURRENT, Scorer
from postpulse.operators.messages import SHARED_TOPIC
from postpulse.plans.fetching import fetch_locations, fetch_scrapes
from postpulse.plans.history import backfill
from postpulse.plans.ingest import IncrementalLoad, LoadSettings
from postpulse.plans.landing import (
    land_downloads,
    land_item_lines,
    land_listings,
    land_pages,
    stage_landed_items,
)
from postpulse.plans.maintenance import import_from_database
from postpulse.plans.model_fitting import store_model
from postpulse.schemas import TABLE_SCHEMAS
from postpulse.session import build_session
from postpulse.sources.database import Database
from postpulse.sources.imports import read_exported_model, read_wordnet_lexicon
from postpulse.sources.topics import KafkaTopics, Topics
from postpulse.sources.warehouse import POST_TOPICS, SCORE_TOPIC, Warehouse
from postpulse.sources.web import Service
from postpulse.streaming.dashboards import DASHBOARDS
from postpulse.streaming.end_to_end import run_end_to_end
from postpulse.streaming.ingestion import start_loading
from postpulse.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER
from postpulse.streaming.scoring import CONSOLE_ROWS, SCORING_QUERY, ScoringJob

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    args.command(args)


def list_jobs(_: Arguments) -> None:
    """List the jobs and reports available to `run`."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30} {_docstring_summary(job)}")


def run_job(args: Arguments) -> None:
    """Run a job or report by name. Without --out, this is a dry run that modifies no tables."""
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {"out_dir": args.out} if "out_dir" in parameters else {}
    if args.kafka:
        if "topics" not in parameters:
            raise SystemExit(f"{args.job} cannot publish to Kafka")
        if not args.out:
            raise SystemExit("a trial run does not publish to Kafka; give --out")
        options["topics"] = _build_topics(args, _build_warehouse(args), POST_TOPICS)
    for name, raw_value in args.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{args.job} has no option {name!r}")
        expects_string = isinstance(parameters[name].default, str | None)
        options[name] = raw_value if expects_string else json.loads(raw_value)
    result_df = job(build_session(args.master), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def ask_scraper(args: Arguments) -> None:
    """List the scraper's runs and download any missing datasets."""
    services = (
        _build_service(args, url) for url in (args.listing_url, args.dataset_url)
    )
    fetch_scrapes(_build_warehouse(args), dict(args.job), *services)


def ask_geocoder(args: Arguments) -> None:
    """Geocode author locations that have no cached result."""
    fetch_locations(
        _build_warehouse(args), _build_service(args, args.url), args.max_requests
    )


def land(args: Arguments) -> None:
    """Load the scraper's files into the warehouse tables."""
    warehouse = _build_warehouse(args)
    if args.stage:
        stage_landed_items(warehouse, args.stage)
    if args.items:
        land_item_lines(warehouse, args.items)
    if args.downloads:
        land_downloads(warehouse, args.downloads)
    if args.pages:
        land_pages(warehouse)
    if args.listings:
        land_listings(warehouse, args.listings)


def ingest(args: Arguments) -> None:
    """Archive the posts of all pending datasets and publish those from a US state."""
    warehouse = _build_warehouse(args)
    settings = LoadSettings(args.zone, args.apply_offset)
    loader = IncrementalLoad(
        warehouse, _build_topics(args, warehouse, POST_TOPICS), settings
    )
    listings = warehouse.table("run_listings")
    loader.run(listings.read())
    if args.follow:
        checkpoint = args.checkpoint or warehouse.checkpoint("load_posts")
        start_loading(
            listings.read_stream(), loader, checkpoint, args.trigger
        ).awaitTermination()


def backfill_exports(args: Arguments) -> None:
    """Read historical CSV exports and publish the posts from a US state."""
    warehouse = _build_warehouse(args)
    backfill(
        warehouse.spark, dict(args.export), _build_topics(args, warehouse, POST_TOPICS)
    )


def score(args: Arguments) -> None:
    """Score the input topics as a stream and publish to the sentiment topic."""
    warehouse = _build_warehouse(args)
    job = ScoringJob(
        Scorer.load(warehouse, args.model),
        _build_topics(args, warehouse, SCORE_TOPIC),
        warehouse.table("rejected_messages"),
        args.console_rows,
        args.key,
    )
    checkpoint = args.checkpoint or warehouse.checkpoint(SCORING_QUERY)
    input_topics = _build_topics(args, warehouse, POST_TOPICS)
    messages = input_topics.subscribe(checkpoint, args.start, args.max_per_batch)
    job.start(messages, checkpoint, args.trigger).awaitTermination()


def keep_dashboard(args: Arguments) -> None:
    """Stream updates from the topics into a dashboard table."""
    warehouse = _build_warehouse(args)
    dashboard = DASHBOARDS[args.table]
    checkpoint = args.checkpoint or warehouse.checkpoint(args.table)
    messages = _build_topics(args, warehouse, dashboard.source).subscribe(
        checkpoint, "earliest"
    )
    table = warehouse.output(args.table, dashboard.schema, dashboard.layout)
    dashboard.start(messages, table, checkpoint, args.trigger).awaitTermination()


def end_to_end(args: Arguments) -> None:
    """Load, backfill and score once, and show the sentiment per subject and state."""
    totals_df = run_end_to_end(_build_warehouse(args), dict(args.export), args.model)
    totals_df.orderBy("name", "state").show(args.rows, truncate=False)


def import_lexicon(args: Arguments) -> None:
    """Overwrite the lexicon with the nouns from a WordNet dictionary."""
    warehouse = _build_warehouse(args)
    lexicon_df = read_wordnet_lexicon(warehouse.spark, args.wordnet, args.stop_words)
    warehouse.table("lexicon").replace(lexicon_df)


def import_model(args: Arguments) -> None:
    """Import a vectorizer and boosted trees from CSV exports."""
    warehouse = _build_warehouse(args)
    store_model(
        warehouse,
        read_exported_model(warehouse.spark, args.model, args.terms, args.trees),
    )


def import_database(args: Arguments) -> None:
    """Import one subject's dataset ledger and post archive from a relational database."""
    warehouse = _build_warehouse(args)
    database = Database(warehouse.spark, args.url, dict(args.property))
    import_from_database(warehouse, database, args.subject, args.ledger, args.archive)


def list_superseded(args: Arguments) -> None:
    """List a table's superseded directories, needed only by readers of older snapshots."""
    warehouse = _build_warehouse(args)
    dashboard = DASHBOARDS.get(args.table)
    if dashboard:
        table = warehouse.output(args.table, dashboard.schema, dashboard.layout)
    else:
        table = warehouse.table(args.table)
    for directory in table.superseded():
        print(directory)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(6)]
    tables, kafka, stream, model, display, http = parent_parsers
    tables.add_argument("--data", required=True, help="folder of tables")
    tables.add_argument("--out", help="folder that takes the changes instead of --data")
    tables.add_argument("--master", help="Spark master, unless spark-submit sets it")
    kafka.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka topics instead of folders"
    )
    _add_key_value_option(
        kafka, "--topic", "SUBJECT=TOPIC", "a subject's Kafka input topic"
    )
    kafka.add_argument(
        "--output-topic", default=SHARED_TOPIC, help="the Kafka sentiment topic"
    )
    _add_key_value_option(
        kafka, "--kafka-option", "NAME=VALUE", "an option of Spark's Kafka connector"
    )
    stream.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"interval or {AVAILABLE_NOW}"
    )
    stream.add_argument("--checkpoint", help="this query's own checkpoint folder")
    model.add_argument("--model", default=CURRENT, help="name in sentiment_models")
    display.add_argument("--rows", type=int, default=100, help="rows to show")
    _add_key_value_option(http, "--header", "NAME=VALUE", "a header for every request")
    http.add_argument("--connections", type=int, default=1, help="requests at a time")
    http.add_argument(
        "--rate", type=float, default=1.0, help="requests per second in all"
    )

    parser = argparse.ArgumentParser(
        prog="postpulse",
        description=__doc__,
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        summary = _docstring_summary(handler)
        command_parser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", list_jobs)

    subparser = add_command("run", run_job, tables, kafka, display)
    subparser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet"
    )
    _add_key_value_option(
        subparser, "--set", "OPTION=VALUE", "a keyword argument of the job"
    )

    subparser = add_command("fetch-scrapes", ask_scraper, tables, http)
    _add_key_value_option(
        subparser, "--job", "SUBJECT=KEY", "a subject's scraper job", required=True
    )
    subparser.add_argument(
        "--listing-url", required=True, help="a job's runs, with {} for its key"
    )
    subparser.add_argument(
        "--dataset-url", required=True, help="a dataset, with {} for its id"
    )

    subparser = add_command("fetch-places", ask_geocoder, tables, http)
    subparser.add_argument(
        "--url", required=True, help="a search, with {} for the location"
    )
    subparser.add_argument(
        "--max-requests", type=int, help="leave the less wanted for a later run"
    )

    subparser = add_command("land", land, tables)
    subparser.add_argument(
        "--downloads", help="folder of subject=*/dataset_id=*/ JSON arrays"
    )
    subparser.add_argument(
        "--pages", action="store_true", help="take the table raw_downloads"
    )
    subparser.add_argument(
        "--listings", help="folder of subject=*/listing_id=*/ run listings"
    )
    subparser.add_argument(
        "--items", help="folder of dataset_id=*/ JSON Lines, for bulk scrapes"
    )
    subparser.add_argument(
        "--stage", help="like --items, but only flatten them into staged_posts"
    )

    subparser = add_command("ingest", ingest, tables, kafka, stream)
    subparser.add_argument(
        "--follow", action="store_true", help="load again as listings are landed"
    )
    subparser.add_argument(
        "--zone", default=ARCHIVE_ZONE, help="time zone of the archive"
    )
    subparser.add_argument(
        "--apply-offset", action="store_true", help="honour scraped UTC offsets"
    )

    subparser = add_command("backfill", backfill_exports, tables, kafka)
    _add_key_value_option(
        subparser, "--export", "SUBJECT=CSV", "a subject's export", required=True
    )

    subparser = add_command("score", score, tables, kafka, stream, model)
    subparser.add_argument("--start", choices=["latest", "earliest"], default="latest")
    subparser.add_argument(
        "--max-per-batch", type=int, help="Kafka messages, or files of a folder"
    )
    subparser.add_argument(
        "--console-rows", type=int, default=CONSOLE_ROWS, help="0 prints nothing"
    )
    subparser.add_argument(
        "--key", choices=["name", "state", "message_id"], default="name"
    )

    subparser = add_command("dashboard", keep_dashboard, tables, kafka, stream)
    subparser.add_argument("table", choices=DASHBOARDS)

    subparser = add_command("end-to-end", end_to_end, tables, model, display)
    _add_key_value_option(subparser, "--export", "SUBJECT=CSV", "a subject's export")

    subparser = add_command("import-lexicon", import_lexicon, tables)
    subparser.add_argument(
        "--wordnet", required=True, help="folder with index.noun and noun.exc"
    )
    subparser.add_argument("--stop-words", help="text file with one word per line")

    subparser = add_command("import-model", import_model, tables, model)
    subparser.add_argument(
        "--terms", required=True, help="CSV of feature, term and idf"
    )
    subparser.add_argument("--trees", required=True, help="CSV of the tree nodes")

    subparser = add_command("import-database", import_database, tables)
    subparser.add_argument("--url", required=True, help="JDBC URL")
    _add_key_value_option(
        subparser, "--property", "NAME=VALUE", "a connection property, such as user"
    )
    subparser.add_argument("--subject", required=True, help="whom its posts are about")
    subparser.add_argument("--ledger", required=True, help="its table of datasets")
    subparser.add_argument("--archive", required=True, help="its table of posts")

    subparser = add_command("superseded", list_superseded, tables)
    subparser.add_argument(
        "table", choices=[*TABLE_SCHEMAS, *DASHBOARDS], metavar="TABLE"
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser,
    option: str,
    metavar: str,
    help_text: str,
    required: bool = False,
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise argparse.ArgumentTypeError(f"expected {metavar}, got {text!r}")
        return key, value

    parser.add_argument(
        option,
        type=parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
        required=required,
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(args.master), args.data, args.out or args.data)


def _build_service(args: Arguments, url: str) -> Service:
    return Service(url, dict(args.header), args.connections, args.rate)


def _build_topics(args: Arguments, warehouse: Warehouse, topic_group: str) -> Topics:
    if not args.kafka:
        return warehouse.topics(topic_group)
    topic_names = (
        dict(args.topic)
        if topic_group == POST_TOPICS
        else {SHARED_TOPIC: args.output_topic}
    )
    if not topic_names:
        raise SystemExit("--kafka needs a --topic SUBJECT=TOPIC for each subject")
    return KafkaTopics(
        warehouse.spark, args.kafka, topic_names, dict(args.kafka_option)
    )
