"""Predict which offers customers will click, and rank them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from clickloom.incremental.catalog import merge_edits
from clickloom.incremental.customers import merge_transactions
from clickloom.incremental.offer_days import merge_events
from clickloom.incremental.store import BUCKETS_CONFIG_KEY, Store
from clickloom.jobs import JOBS, JOBS_BY_TOPIC
from clickloom.modeling.boosting import TreeSettings
from clickloom.plans.end_to_end import (
    STAGE_NAMES,
    StageError,
    list_outputs,
    run_stages,
    stages_named,
)
from clickloom.plans.run import Run
from clickloom.plans.scoring import load_scorer
from clickloom.serving.ranking import rank_candidates, write_ranking
from clickloom.serving.submission import write_submission
from clickloom.serving.summaries import write_summary
from clickloom.session import build_session
from clickloom.sources.csv_files import read_csv
from clickloom.sources.forms import (
    LAYOUT_SETTING,
    conform_to_schema,
    read_normalized_parquet,
)
from clickloom.sources.inputs import (
    ALL_TABLES,
    CATALOG_SCHEMA,
    EVENT_SCHEMA,
    TRANSACTION_SCHEMA,
    InputError,
)
from clickloom.sources.workspace import materialize
from clickloom.streaming.hourly import follow_hours
from clickloom.streaming.labels import follow_labels
from clickloom.streaming.live_features import (
    follow_customer_profiles,
    follow_offer_totals,
)
from clickloom.streaming.sessions import follow_sessions
from clickloom.streaming.top_offers import follow_best_offers

logger = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_BAD_INPUT = 2

STREAMS = {
    "offer-totals": follow_offer_totals,
    "customer-profiles": follow_customer_profiles,
    "hours": follow_hours,
    "sessions": follow_sessions,
    "labels": follow_labels,
    "best-offers": follow_best_offers,
}
MERGES = {
    "events": (merge_events, EVENT_SCHEMA),
    "transactions": (merge_transactions, TRANSACTION_SCHEMA),
    "catalog": (merge_edits, CATALOG_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except InputError as error:
        logger.error("%s", error)
        return EXIT_BAD_INPUT
    except StageError as error:
        logger.exception(
            "stage '%s' failed; run the same command again to resume", error.stage
        )
        return EXIT_FAILED
    return 0


def _list(_: argparse.Namespace) -> None:
    """List the jobs."""
    width = max(map(len, JOBS))
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(f"\n{topic}")
        for job in jobs:
            print(f"  {job.__name__:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run the pipeline from raw tables to ranked offers, skipping up-to-date stages."""
    options = {
        "as_of": args.as_of,
        "strict": args.strict,
        "settings": TreeSettings(args.max_trees),
    }
    run = Run.start(_create_session(args), args.data_dir, args.output_dir, **options)
    if not args.only:
        run.inputs.require(ALL_TABLES)
    run_stages(run, stages_named(args.only or STAGE_NAMES))
    list_outputs(run).show(truncate=False)


def _job(args: argparse.Namespace) -> None:
    """Run a single job, and show or save its result."""
    job = JOBS[args.name]
    options = _validate_options(job, args, ["output_dir", "as_of", "score_column"])
    result = job(_create_session(args), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _rank(args: argparse.Namespace) -> None:
    """Rank new raw candidates with the features, preprocessing and model of a finished run."""
    spark = _create_session(args)
    candidates = read_normalized_parquet(spark, args.candidates)
    scored = materialize(load_scorer(spark, args.run_dir).score(candidates))
    template = (
        read_csv(spark, args.template, infer_types=False)
        if args.template
        else scored.limit(0)
    )
    write_ranking(rank_candidates(scored), args.output_dir)
    write_submission(scored, template, args.output_dir)
    write_summary(scored, args.output_dir)


def _merge(args: argparse.Namespace) -> None:
    """Merge a Parquet batch into a store, skipping it if already applied."""
    spark = _create_session(args)
    merge, schema = MERGES[args.kind]
    batch = conform_to_schema(read_normalized_parquet(spark, args.batch), schema)
    batch_id = args.batch_id or args.batch
    applied = Store(spark, args.store_dir).apply(batch_id, batch, merge)
    logger.info(
        "batch %s %s", batch_id, "applied" if applied else "had been applied before"
    )


def _follow(args: argparse.Namespace) -> None:
    """Run a streaming query that updates a store from incoming Parquet files."""
    start_stream = STREAMS[args.name]
    source_dirs = _validate_options(
        start_stream, args, ["events_dir", "transactions_dir", "candidates_dir"]
    )
    start_stream(
        _create_session(args), store_dir=args.store_dir, every=args.every, **source_dirs
    ).awaitTermination()


def _create_session(args: argparse.Namespace) -> SparkSession:
    config = {LAYOUT_SETTING: args.time_layout, BUCKETS_CONFIG_KEY: args.buckets}
    return build_session(
        args.master, {key: str(value) for key, value in config.items() if value}
    )


def _validate_options(
    function: Callable, args: argparse.Namespace, names: Sequence[str]
) -> dict:
    """Validate the named options against the signature of ``function``; return those provided."""
    parameters = inspect.signature(function).parameters
    accepted = {*parameters, *(["as_of"] if "options" in parameters else [])}
    provided = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    for name in names:
        option = "--" + name.replace("_", "-")
        if name in provided and name not in accepted:
            raise InputError(f"{args.name} takes no {option}")
        is_required = (
            name in parameters and parameters[name].default is inspect.Parameter.empty
        )
        if is_required and name not in provided:
            raise InputError(f"{args.name} needs {option}")
    return provided


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--time-layout", help="of times that are not ISO: 'dd/MM/yyyy HH:mm'"
    )
    parser.add_argument(
        "--buckets", type=int, help="hash buckets of the tables in a new store"
    )
    commands = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    as_of_kwargs = {
        "type": datetime.fromisoformat,
        "help": "the moment that recency is measured to",
    }
    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("data_dir")
    run.add_argument("output_dir")
    run.add_argument("--as-of", required=True, **as_of_kwargs)
    run.add_argument("--strict", action="store_true", help="fail on unreadable keys")
    run.add_argument("--max-trees", type=int, default=TreeSettings.max_trees)
    run.add_argument(
        "--only", nargs="+", choices=STAGE_NAMES, help="run just these stages"
    )

    job = add_command("job", _job)
    job.add_argument(
        "name", choices=JOBS, metavar="name", help="one of those that 'list' shows"
    )
    job.add_argument("data_dir")
    job.add_argument(
        "--output-dir", help="keep the tables, models and reports that the job writes"
    )
    job.add_argument("--as-of", **as_of_kwargs)
    job.add_argument("--score-column", help="the candidate column to take as the score")
    job.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    job.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    rank = add_command("rank", _rank)
    for name in ("run_dir", "candidates", "output_dir"):
        rank.add_argument(name)
    rank.add_argument(
        "--template", help="a CSV file whose id1 column names the rows to submit"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("kind", choices=MERGES)
    merge.add_argument("batch")
    merge.add_argument("store_dir")
    merge.add_argument("--batch-id", help="what identifies the batch, if not its path")

    follow = add_command("follow", _follow)
    follow.add_argument("name", choices=STREAMS)
    follow.add_argument("store_dir")
    for name in ("--events-dir", "--transactions-dir", "--candidates-dir"):
        follow.add_argument(name)
    follow.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    return parser
