"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import market
from hireloom.operators.candidates import MIN_SCORE
from hireloom.operators.encoders import TokenMeanEncoder, TransformerEncoder
from hireloom.operators.examples import TrainingSettings
from hireloom.operators.inference import with_predictions
from hireloom.operators.matching import Matcher, SimilarityWeights
from hireloom.plans import (
    deliveries,
    exports,
    ingest,
    model,
    recommend,
    reports,
    workflows,
)
from hireloom.queries.catalog import discover_queries
from hireloom.schemas import TABLE_SCHEMAS
from hireloom.sources.csv_exports import read_csv_export
from hireloom.sources.files import read_landed_files
from hireloom.sources.output import OutputTable
from hireloom.sources.pages import PageSource, make_live_source, make_replay_source
from hireloom.sources.tables import (
    read_postings,
    read_resumes,
    open_table,
    stream_files,
)
from hireloom.streaming import matches, postings
from hireloom.streaming.reports import publish_reports

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_OPTIONS = {
    "name": {
        "help": "the query to run",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "data": {"help": "folder of the standard tables"},
    "locations": {"help": "table of search locations"},
    "pages": {"help": "table of recorded search pages to replay"},
    "fetch": {
        "help": "module:function that calls the search service, in place of --pages"
    },
    "hand-off": {"help": "folder of the crawl's JSON hand-off"},
    "table": {"help": "folder of the table that the job maintains"},
    "start-from": {"help": "postings to fill a new posting table with"},
    "files": {"help": "file, folder or pattern of input files"},
    "kind": {"help": "which export the CSV is", "choices": list(exports.EXPORTS)},
    "postings": {
        "help": "table of postings, a crawl's hand-off, or .json files of either"
    },
    "resumes": {
        "help": "table of nested résumés, the output of convert, or .json files of résumés"
    },
    "work": {"help": "folder that keeps the outputs of the steps"},
    "out": {"help": "folder for the result"},
    "region-name": {
        "help": "text that a location may contain",
        "default": market.REGION_NAME,
    },
    "region-code": {
        "help": "text that a location may equal",
        "default": market.REGION_CODE,
    },
    "as-of": {
        "help": "ISO time that recent postings count back from; now by default",
        "type": datetime.fromisoformat,
    },
    "token-vectors": {"help": "table of token vectors to encode texts with"},
    "transformer": {
        "help": "a model in place of --token-vectors",
        "nargs": 2,
        "metavar": ("ONNX", "TOKENIZER"),
    },
    "min-score": {
        "help": "label that a candidate must exceed",
        "type": float,
        "default": MIN_SCORE,
    },
    "weights": {
        "help": "weights of the three similarities",
        "type": float,
        "nargs": 3,
        "default": SimilarityWeights(),
    },
    "list-length": {
        "help": "postings per candidate",
        "type": int,
        "default": Matcher.list_length,
    },
    "model": {"help": "folder of a saved match model"},
    "epochs": {
        "help": "passes over the training rows",
        "type": int,
        "default": TrainingSettings.epochs,
    },
    "learning-rate": {
        "help": "RMSprop step size",
        "type": float,
        "default": TrainingSettings.learning_rate,
    },
    "batch-rows": {
        "help": "examples per step",
        "type": int,
        "default": TrainingSettings.batch_rows,
    },
    "shards": {
        "help": "fewest shards that train side by side",
        "type": int,
        "default": TrainingSettings.shards,
    },
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "files-per-batch": {
        "help": "most files to take in one micro-batch; all waiting ones by default",
        "type": int,
    },
    "every": {
        "help": "polling interval such as '5 minutes'; without it the stream ends when it has caught up"
    },
}
_SOURCE_OPTIONS = "pages fetch"
_STREAM_OPTIONS = "every files-per-batch"
_MATCHING_OPTIONS = "token-vectors transformer min-score weights list-length"
_TRAINING_OPTIONS = "epochs learning-rate batch-rows shards"

_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


def _build_page_source(
    spark: SparkSession, args: Arguments, output_dir: str
) -> PageSource:
    """Build a replay source. With --fetch, first record the live crawl and its request log under ``output_dir``."""
    if bool(args.pages) == bool(args.fetch):
        raise SystemExit("Give either --pages or --fetch.")
    if args.pages:
        return make_replay_source(open_table(spark, args.pages))
    live_source = make_live_source(
        pkgutil.resolve_name(args.fetch), crawl_id=int(datetime.now().timestamp())
    )
    return make_replay_source(
        ingest.crawl_and_log_requests(
            live_source, open_table(spark, args.locations), output_dir
        )[0]
    )


def _build_training_settings(args: Arguments) -> TrainingSettings:
    return TrainingSettings(
        epochs=args.epochs,
        learning_rate=args.learning_rate,
        batch_rows=args.batch_rows,
        shards=args.shards,
    )


def _open_posting_table(spark: SparkSession, args: Arguments) -> OutputTable:
    table = ingest.open_posting_table(spark, args.table)
    if args.start_from and not table.current_paths():
        table.replace(open_table(spark, args.start_from))
    return table


def _build_matcher(spark: SparkSession, args: Arguments) -> Matcher:
    if bool(args.token_vectors) == bool(args.transformer):
        raise SystemExit("Give either --token-vectors or --transformer.")
    if args.transformer:
        encoder = TransformerEncoder(spark, *args.transformer)
    else:
        encoder = TokenMeanEncoder(open_table(spark, args.token_vectors))
    return Matcher(encoder, SimilarityWeights(*args.weights), args.list_length)


def _read_stream(spark: SparkSession, args: Arguments, table_name: str) -> DataFrame:
    return stream_files(
        spark, args.files, TABLE_SCHEMAS[table_name], args.files_per_batch
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.out:
        OutputTable(df.sparkSession, args.out).replace(df)
    else:
        df.show(truncate=60)


@_register_command("crawl", "locations hand-off", _SOURCE_OPTIONS)
def _crawl(spark: SparkSession, args: Arguments) -> None:
    """Page through the posting search and save the hits as JSON."""
    locations = open_table(spark, args.locations)
    hits_table = ingest.hand_off(spark, args.hand_off)
    ingest.crawl(_build_page_source(spark, args, args.hand_off), locations, hits_table)


@_register_command("load", "hand-off table", "start-from")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Insert new postings from a crawl's hand-off."""
    ingest.load_hits(
        ingest.hand_off(spark, args.hand_off).read(), _open_posting_table(spark, args)
    )


@_register_command(
    "ingest", "locations hand-off table", f"{_SOURCE_OPTIONS} start-from"
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Crawl the posting search, then insert the new postings."""
    locations = open_table(spark, args.locations)
    hits_table = ingest.hand_off(spark, args.hand_off)
    ingest.ingest(
        _build_page_source(spark, args, args.hand_off),
        locations,
        hits_table,
        _open_posting_table(spark, args),
    )


@_register_command("load-posting-files", "files table", "start-from")
def _load_posting_files(spark: SparkSession, args: Arguments) -> None:
    """Insert new postings from files that each contain a JSON array."""
    deliveries.load_posting_files(
        read_landed_files(spark, args.files, "postings_json"),
        _open_posting_table(spark, args),
    )


@_register_command("load-resume-files", "files table")
def _load_resume_files(spark: SparkSession, args: Arguments) -> None:
    """Load files that each contain a JSON array of nested résumés into the résumé table."""
    deliveries.load_resume_files(
        read_landed_files(spark, args.files, "resumes_json"), args.table
    )


@_register_command("load-resume-csv", "files table")
def _load_resume_csv(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the résumé table with the converted records of a CSV export."""
    exports.store_resumes(read_csv_export(spark, args.files), args.table)


@_register_command("convert", "kind files out")
def _convert(spark: SparkSession, args: Arguments) -> None:
    """Convert one CSV export of any size to JSON records; résumés keep their record number."""
    exports.convert_csv(
        spark, args.kind, args.files, args.out, numbered=args.kind == "resumes_csv"
    )


@_register_command("convert-delivery", "files out")
def _convert_delivery(spark: SparkSession, args: Arguments) -> None:
    """Convert a folder with one subfolder of CSV files per export kind, and write a per-file audit table."""
    files_by_kind = [
        read_landed_files(spark, f"{args.files}/{kind}", kind)
        for kind in exports.EXPORTS
    ]
    audit_df = deliveries.convert_export_files(
        reduce(DataFrame.union, files_by_kind), args.out
    )
    OutputTable(spark, f"{args.out}/accounts").replace(audit_df)


@_register_command("resume-report", "resumes out")
def _publish_resume_reports(spark: SparkSession, args: Arguments) -> None:
    """Publish the five daily résumé reports."""
    reports.publish_resume_reports(read_resumes(spark, args.resumes), args.out)


@_register_command(
    "market-report", "postings table", "region-name region-code as-of out"
)
def _publish_market_report(spark: SparkSession, args: Arguments) -> None:
    """Store a region's postings and report on its job market."""
    region = (args.region_name, args.region_code)
    as_of = args.as_of or datetime.now(timezone.utc)
    _write_or_show(
        reports.build_regional_market_report(
            read_postings(spark, args.postings), args.table, as_of, *region
        ),
        args,
    )


@_register_command("recommend", "postings resumes", f"{_MATCHING_OPTIONS} out")
def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Recommend postings to every candidate above the minimum score."""
    hits = read_postings(spark, args.postings)
    resumes = read_resumes(spark, args.resumes)
    _write_or_show(
        recommend.recommend(hits, resumes, _build_matcher(spark, args), args.min_score),
        args,
    )


@_register_command(
    "crawl-and-recommend",
    "locations files work",
    f"{_SOURCE_OPTIONS} {_MATCHING_OPTIONS} out",
)
def _crawl_and_recommend(spark: SparkSession, args: Arguments) -> None:
    """Crawl postings, convert a résumé CSV, and generate recommendations from both."""
    matcher = _build_matcher(spark, args)
    raw_resumes = read_csv_export(spark, args.files, numbered=True)
    crawl_inputs = _build_page_source(spark, args, args.work), open_table(
        spark, args.locations
    )
    _write_or_show(
        workflows.crawl_and_recommend(
            *crawl_inputs, raw_resumes, matcher, args.work, args.min_score
        ),
        args,
    )


@_register_command("convert-and-train", "files work", f"{_TRAINING_OPTIONS} out")
def _convert_and_train(spark: SparkSession, args: Arguments) -> None:
    """Convert a résumé CSV, then train and save the match model."""
    raw_resumes = read_csv_export(spark, args.files, numbered=True)
    _write_or_show(
        workflows.convert_and_train(
            raw_resumes, args.work, _build_training_settings(args)
        ),
        args,
    )


@_register_command("train", "resumes model", f"{_TRAINING_OPTIONS} out")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save the match model, resuming from the last completed epoch."""
    _write_or_show(
        model.train(
            read_resumes(spark, args.resumes),
            args.model,
            _build_training_settings(args),
        ),
        args,
    )


@_register_command("predict", "resumes model", "out")
def _predict(spark: SparkSession, args: Arguments) -> None:
    """Score résumés with a saved match model."""
    scored_df = with_predictions(
        read_resumes(spark, args.resumes), open_table(spark, f"{args.model}/weights")
    )
    _write_or_show(scored_df.select("candidate_id", "prediction"), args)


@_register_command(
    "stream-pages", "files table checkpoint", f"start-from {_STREAM_OPTIONS}"
)
def _stream_pages(spark: SparkSession, args: Arguments) -> None:
    """Stream search pages into the posting table. Each file must contain a complete crawl."""
    postings.ingest_page_stream(
        _read_stream(spark, args, "api_pages"),
        _open_posting_table(spark, args),
        args.checkpoint,
        args.every,
    )


@_register_command("stream-hit-counts", "files table checkpoint", _STREAM_OPTIONS)
def _stream_hit_counts(spark: SparkSession, args: Arguments) -> None:
    """Count hits per day and location as they arrive."""
    postings.monitor_hits(
        _read_stream(spark, args, "posting_hits"),
        args.table,
        args.checkpoint,
        args.every,
    )


@_register_command("stream-reports", "files out checkpoint", _STREAM_OPTIONS)
def _stream_reports(spark: SparkSession, args: Arguments) -> None:
    """Update the résumé reports as résumés arrive."""
    publish_reports(
        _read_stream(spark, args, "resumes"), args.out, args.checkpoint, args.every
    )


@_register_command(
    "stream-recommend",
    "files postings table checkpoint",
    f"{_MATCHING_OPTIONS} {_STREAM_OPTIONS}",
)
def _stream_recommend(spark: SparkSession, args: Arguments) -> None:
    """Recommend postings for résumés as they arrive."""
    inputs = (
        _read_stream(spark, args, "resumes"),
        read_postings(spark, args.postings),
        _build_matcher(spark, args),
    )
    matches.stream_recommendations(
        *inputs, args.table, args.checkpoint, args.min_score, args.every
    )


@_register_command(
    "stream-matches",
    "files resumes table checkpoint",
    f"{_MATCHING_OPTIONS} {_STREAM_OPTIONS}",
)
def _stream_matches(spark: SparkSession, args: Arguments) -> None:
    """Update each candidate's top matches as hits arrive."""
    inputs = (
        _read_stream(spark, args, "posting_hits"),
        read_resumes(spark, args.resumes),
        _build_matcher(spark, args),
    )
    matches.stream_best_matches(
        *inputs, args.table, args.checkpoint, args.min_score, args.every
    )


@_register_command("query", "name data", "out")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of the standard tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one with the submitted configuration."""
    parser = argparse.ArgumentParser(
        prog="hireloom", description="Résumé and job-posting analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hireloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"hireloom {args.command}").config(
        "spark.ui.enabled", "false"
    )
    # Streaming jobs checkpoint every micro-batch and would fill the shared directory without cleanup.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
