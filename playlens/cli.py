"""The ``playlens`` command. It takes master, memory and shared folder from Spark's own settings."""

import argparse
import pkgutil
import re
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import playlens
from playlens.errors import BadInputError
from playlens.functions import transforms
from playlens.jobs import catalog, classification, play_log, retraining
from playlens.operators import catalog_audit, words
from playlens.operators.splits import SEED
from playlens.recommender import serving
from playlens.recommender.model import FactorModel, Settings, filter_complete_ratings
from playlens.recommender.training import fit_recommender
from playlens.session import session_builder
from playlens.sources.tables import SCHEMAS, read_table_at
from playlens.sources.text import open_text
from playlens.storage.scratch import scratch_path, write_table
from playlens.streaming import ingest, play_feed

_MAX_DISPLAY_ROWS = 100
_FEED_JOBS = {
    "song-counts": play_feed.SongPlayCounts,
    "top-rater": play_feed.RaterTotals,
    "daily-chart": play_feed.DailyChart,
    "latest-ratings": play_feed.LatestRatings,
}


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer every question about a play log in one table."""
    report = play_log.write_report(spark, args.log, args.output, args.strict, args.seed)
    return report.orderBy(report["place"].isNotNull(), "metric", "subject_id", "place")


def _load_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn a play log into a typed table of plays."""
    return play_log.write_plays(spark, args.log, args.output)


def _rating_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse a log's rating lines and quarantine the invalid ones."""
    return play_log.write_rating_lines(spark, args.log, args.output)


def _words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the words of text files."""
    counts = words.count_words_with_prefix(open_text(spark, args.text), args.prefix)
    return write_table(counts, args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the recommender on a table of plays and save it."""
    ratings = filter_complete_ratings(read_table_at(spark, args.plays, "plays"))
    settings = Settings(args.rank, args.max_iter, args.reg_param, seed=args.seed)
    model = fit_recommender(ratings, settings)
    model.save(args.output)
    return model.factors()


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain a saved model with a feed of new plays, and replace it if the new one is no worse."""
    history = read_table_at(spark, args.plays, "plays")
    feed = read_table_at(spark, args.feed, "play_feed")
    return write_table(retraining.retrain(args.model, history, feed), args.output)


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the best songs for every user of a saved model."""
    heard = read_table_at(spark, args.heard, "plays") if args.heard else None
    lists = serving.recommend(
        FactorModel.load(spark, args.model), k=args.songs, heard=heard
    )
    return write_table(lists, args.output)


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn a folder of catalog CSV files into one typed table."""
    return catalog.write_catalog(spark, args.catalog, args.output)


def _decode_images(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn a folder of .jpg files into a table of RGB images."""
    return catalog.write_images(spark, args.images, args.output)


def _store_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a catalog and its images as the tables that the queries read, and show their faults."""
    tables = catalog.write_stored_tables(spark, args.catalog, args.images, args.output)
    return catalog_audit.audit_images(*tables)


def _datasets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pair each catalog record with its image and target, by dataset."""
    return catalog.write_datasets(
        spark, args.catalog, args.images, args.output, args.transform, args.strict
    )


def _dataset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pair each record of one CSV file with its image and the field under any heading."""
    return catalog.write_dataset(
        spark,
        args.csv,
        args.images,
        args.output,
        args.heading,
        args.transform,
        args.strict,
    )


def _labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the dictionary from class id to class name."""
    return write_table(
        catalog.read_label_dictionary(spark, args.catalog, args.strict), args.output
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Draw a few training records with their images and captions."""
    drawn = catalog.preview_samples(spark, args.catalog, args.images, seed=args.seed)
    return write_table(drawn, args.output)


def _classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify the test images of stored catalog and bitmap tables, and report the accuracy."""
    records = read_table_at(spark, args.catalog, "catalog_rows")
    bitmaps = read_table_at(spark, args.bitmaps, "image_bitmaps")
    return classification.write_classification(records, bitmaps, args.output).accuracy


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from files that arrive in a folder; resumes on the same --output."""

    def arriving(table: str) -> DataFrame:
        files = spark.readStream.option("maxFilesPerTrigger", args.files_per_batch)
        return files.schema(SCHEMAS[table]).parquet(args.source)

    if args.job == "log-ingest":
        job = ingest.LogIngest(spark, args.output)
        stream = ingest.read_line_stream(spark, args.source, args.files_per_batch)
    elif args.job == "image-samples":
        records = read_table_at(spark, _require_option(args, "catalog"), "catalog_rows")
        job = ingest.SampleIngest(spark, args.output, records)
        stream = arriving("image_bitmaps")
    elif args.job == "prediction-error":
        model = FactorModel.load(spark, _require_option(args, "model"))
        job = play_feed.PredictionError(spark, args.output, model)
        stream = arriving("play_feed")
    else:
        job = _FEED_JOBS[args.job](spark, args.output)
        stream = arriving("play_feed")
    job.start(stream, args.interval).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query of playlens.plans, such as plays.song_chart, over a folder of tables."""
    return write_table(args.name(spark, args.data_dir), args.output)


def _require_option(args: argparse.Namespace, option: str) -> str:
    return getattr(args, option) or sys.exit(
        f"playlens: the {args.job} job needs --{option}"
    )


def _resolve_function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _transform(text: str) -> transforms.Transform:
    if size := re.fullmatch(r"(\d+)x(\d+)", text):
        return transforms.resize(int(size[1]), int(size[2]))
    return _resolve_function(text if ":" in text else f"{transforms.__name__}:{text}")


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        self.exit(1, f"{self.format_usage()}{self.prog}: error: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="playlens", description=playlens.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *inputs: str, strict: bool = False, seeded: bool = False
    ):
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for path in inputs:
            options.add_argument(path)
        options.add_argument(
            "--output", help="where to keep the result; else it is only shown"
        )
        if strict:
            options.add_argument(
                "--strict", action="store_true", help="fail on bad input"
            )
        if seeded:
            options.add_argument("--seed", type=int, default=SEED)
        return options.add_argument

    command(_report, "log", strict=True, seeded=True)
    command(_load_log, "log")
    command(_rating_lines, "log")
    option = command(_words, "text")
    option("--prefix", default="", help="count only the words that begin with this")

    option = command(_train, "plays", seeded=True)
    option("--rank", type=int, default=Settings.rank)
    option("--max-iter", type=int, default=Settings.max_iter)
    option("--reg-param", type=float, default=Settings.reg_param)
    command(_retrain, "model", "plays", "feed")
    option = command(_recommend, "model")
    option(
        "--songs",
        type=int,
        default=serving.NUM_RECOMMENDATIONS,
        help="the length of each list",
    )
    option(
        "--heard",
        help="a table of plays whose songs are not recommended to their users",
    )

    command(_load_catalog, "catalog")
    command(_decode_images, "images")
    command(_store_catalog, "catalog", "images")
    for option in (
        command(_datasets, "catalog", "images", strict=True),
        command(_dataset, "csv", "images", "heading", strict=True),
    ):
        option(
            "--transform",
            type=_transform,
            action="append",
            default=[],
            help="centre_square, HEIGHTxWIDTH, to_tensor or module:function; repeat to chain",
        )
    command(_labels, "catalog", strict=True)
    command(_preview, "catalog", "images", seeded=True)
    command(_classify, "catalog", "bitmaps")

    option = command(_stream)
    option(
        "job", choices=["log-ingest", "image-samples", "prediction-error", *_FEED_JOBS]
    )
    option("source")
    option(
        "--interval",
        help="such as '1 minute'; else stop once the folder is caught up with",
    )
    option("--files-per-batch", type=int, default=1000)
    option("--model", help="a saved model, for prediction-error")
    option("--catalog", help="a table of catalog rows, for image-samples")

    option = command(_query)
    option("name", type=lambda name: _resolve_function(f"playlens.plans.{name}"))
    option("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the start of its result. Bad usage or input exits with status 1."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.output = args.output or scratch_path(spark, "output")
    try:
        result = args.run(spark, args)
    except (BadInputError, AnalysisException) as error:
        sys.exit(f"playlens: {error}")
    result.drop("rgb", "tensor").show(_MAX_DISPLAY_ROWS, truncate=60)
