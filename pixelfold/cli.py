"""Command-line interface. Run with ``python -m pixelfold <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields

from pyspark.sql import SparkSession

from pixelfold.operators.changes import UPLOADS_SCHEMA
from pixelfold.operators.inference import BATCH_SIZE
from pixelfold.plans.image_pca import run_image_pca
from pixelfold.plans.reduction import audit_export, project_stored_features
from pixelfold.plans.refresh import refresh_compacted_table
from pixelfold.plans.resumable import FILES_PER_CHUNK, embed_collection
from pixelfold.plans.settings import Settings
from pixelfold.queries.catalogue import get_all_queries
from pixelfold.sources.network import load_network
from pixelfold.sources.tables import scan_with_schema_check
from pixelfold.sources.tree import IMAGE_GLOB, stream_files
from pixelfold.streaming import sinks
from pixelfold.streaming.images import compact_image_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Settings are validated before a Spark session is started."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command is _run:
        raw_settings = {
            setting.name: getattr(options, setting.name) for setting in fields(Settings)
        }
        try:
            options.settings = Settings.from_text(raw_settings)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(
        stream=sys.stdout, format="%(asctime)s %(levelname)-7s %(message)s"
    )
    logging.getLogger(__package__).setLevel(options.log_level)
    spark = SparkSession.builder.appName(__package__).getOrCreate()
    try:
        options.command(spark, options)
    except (FileNotFoundError, ValueError) as error:
        log.debug("The command failed", exc_info=True)
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build an audited table of component scores from a directory tree of images."""
    run_image_pca(spark, options.settings)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append image files to a compacted table as they arrive in a directory tree."""
    files = stream_files(spark, options.source, options.glob, options.relative_to)
    writer = compact_image_stream(files, options.compacted, options.checkpoint)
    if options.every is None:
        sinks.run_available_now(spark, writer)
    else:
        sinks.start(
            spark, writer.trigger(processingTime=options.every)
        ).awaitTermination()


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a table of change events into a compacted table."""
    refresh_compacted_table(
        options.compacted,
        scan_with_schema_check(spark, options.uploads, UPLOADS_SCHEMA),
    )


def _embed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync a feature table with a compacted table, computing only missing embeddings."""
    embed_collection(
        spark,
        options.compacted,
        options.output,
        load_network(spark, options.network),
        options.batch_size,
        options.files_per_chunk,
        options.max_chunks,
    )


def _project(spark: SparkSession, options: argparse.Namespace) -> None:
    """Project a complete feature table with a saved model and export the scores."""
    project_stored_features(
        spark, options.features, options.model, options.output, options.target_files
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the row, NaN and zero-vector counts and the file sizes of an export."""
    audit_export(spark, options.output).show(truncate=False, vertical=True)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result = get_all_queries()[options.name](spark, options.data)
    if options.output is None:
        result.show()
    else:
        result.write.parquet(options.output)


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be a positive integer, not {text!r}")
    return int(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__)
    levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
    parser.add_argument("--log-level", type=str.upper, choices=levels, default="INFO")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        return subparser

    run = add_command("run", _run)
    for setting in fields(Settings):
        default_hint = (
            ""
            if setting.default in (MISSING, None)
            else f" (default: {setting.default})"
        )
        run.add_argument(
            "--" + setting.name.replace("_", "-"),
            required=setting.default is MISSING,
            help=setting.metadata["help"] + default_hint,
        )

    watch = add_command("watch", _watch, "source", "compacted", "checkpoint")
    watch.add_argument(
        "--glob", default=IMAGE_GLOB, help="pattern for the names of image files"
    )
    watch.add_argument(
        "--relative-to", help="store paths relative to this folder, not as URIs"
    )
    watch.add_argument(
        "--every", help="go on at this interval, such as '5 minutes', and never end"
    )

    add_command("refresh", _refresh, "compacted", "uploads")

    embed = add_command("embed", _embed, "compacted", "network", "output")
    embed.add_argument("--batch-size", type=_positive_int, default=BATCH_SIZE)
    embed.add_argument("--files-per-chunk", type=_positive_int, default=FILES_PER_CHUNK)
    embed.add_argument(
        "--max-chunks", type=_positive_int, help="stop after this many chunks"
    )

    project = add_command("project", _project, "features", "model", "output")
    project.add_argument(
        "--target-files", help="most data files of the output, or 'auto'"
    )

    add_command("audit", _audit, "output")

    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of the jobs below"
    )
    query.add_argument(
        "--output", metavar="LOCATION", help="a new folder to store the result in"
    )
    query.epilog = "\n".join(
        f"  {name:27}{job.__doc__}" for name, job in get_all_queries().items()
    )
    return parser
