"""End-to-end pipeline from an image directory tree to an audited table of PCA scores."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull

from pixelfold.operators.inference import embed_images, choose_inference_partitions
from pixelfold.operators.pca import FIT_METHODS, PCAModel
from pixelfold.operators.quality import invalid_summary, random_preview, worst_labels
from pixelfold.operators.sampling import (
    dataset_summary,
    smallest_label,
    stratified_sample,
)
from pixelfold.operators.scaling import InsufficientDataError, get_feature_dim
from pixelfold.plans.reduction import audit_export, build_score_table
from pixelfold.plans.resumable import init_feature_table, with_lineage_columns
from pixelfold.plans.settings import Settings
from pixelfold.runtime.frames import cached, combine_summaries, create_local_df
from pixelfold.runtime.session import task_slots
from pixelfold.runtime.storage import list_child_names, require_disjoint_locations
from pixelfold.sources.compaction import IMAGE_COLUMNS, LoadedImages, load_or_compact
from pixelfold.sources.export import write_features
from pixelfold.sources.network import load_network
from pixelfold.sources.tables import DATA_FILE, scan_parquet

log = logging.getLogger(__name__)

_COMPONENTS_LOGGED = 5
_INPUT_LOCATIONS = ("source", "network", "inventory")
_OUTPUT_LOCATIONS = ("compacted", "output", "model", "quarantine", "features")


@dataclass(frozen=True)
class RunReport:
    """Results of a pipeline run. Each is also logged as soon as it is available.

    Attributes:
        route: ``source`` if the image files were read, ``compacted`` if only the compacted
            table was.
        census: ``smallest_label, smallest_count`` for the collection, and ``total_images,
            category_count`` for the sample.
        invalid: Number of sampled images that could not be decoded.
        worst_labels: The five labels with the highest invalid rate; empty if all images are valid.
        model: The fitted scaler and principal components, with the effective ``k``.
        audit: Row, NaN and zero-vector counts and file sizes, read back from the output.
        preview: Three random output rows, formatted as strings.
    """

    route: str
    census: Row
    invalid: int
    worst_labels: list[Row]
    model: PCAModel
    audit: Row
    preview: list[Row]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the key metrics as a single-row DataFrame to append to a run history."""
        metrics = {
            "smallest_label string": self.census.smallest_label,
            "smallest_count bigint": self.census.smallest_count,
            "total_images bigint": self.census.total_images,
            "category_count bigint": self.census.category_count,
            "invalid bigint": self.invalid,
            "rows_written bigint": self.audit.row_count,
            "k int": self.model.k,
            "total_nans bigint": self.audit.total_nans,
            "zero_vector_rows bigint": self.audit.zero_vector_rows,
            "variance_explained double": self.model.ratios.sum(),
            "files bigint": self.audit.files,
            "total_mib double": self.audit.total_mib,
        }
        return create_local_df(
            spark, ", ".join(metrics), *([value] for value in metrics.values())
        )


def run_image_pca(spark: SparkSession, settings: Settings) -> RunReport:
    """Load, sample, embed, reduce, export and audit a collection of images.

    Only the features are cached, because inference is by far the most expensive step and
    several downstream steps reuse its output. Each sampled image is embedded exactly once.
    """
    outputs = {name: getattr(settings, name) for name in _OUTPUT_LOCATIONS}
    inputs = {name: getattr(settings, name) for name in _INPUT_LOCATIONS}
    _log_header(spark, settings, inputs | outputs)
    require_disjoint_locations(spark, outputs, inputs)
    network = load_network(spark, settings.network)
    loaded = load_or_compact(
        spark,
        settings.source,
        settings.compacted,
        glob=settings.glob,
        relative_to=settings.relative_to,
        inventory=settings.inventory,
        refresh=settings.refresh,
    )
    summary = _summarize_dataset(loaded, settings.per_label)
    sample = stratified_sample(loaded.rows, settings.per_label)
    should_init_table = _can_init_feature_table(loaded, settings.features)
    sample = (
        with_lineage_columns(sample)
        if should_init_table
        else sample.select(*IMAGE_COLUMNS)
    )
    num_tasks = settings.partitions or choose_inference_partitions(
        spark, summary.total_images
    )
    log.info("Embedding the sample in %d tasks", num_tasks)
    use_quarantine = settings.quarantine is not None
    with cached(
        embed_images(sample, network, settings.batch_size, num_tasks, use_quarantine)
    ) as features:
        invalid_count, top_invalid_labels = _report_invalid(features)
        if use_quarantine:
            skipped = features.filter(isnotnull("reason")).select(
                "path", "label", "reason"
            )
            skipped.hint("rebalance").write.mode("overwrite").parquet(
                settings.quarantine
            )
        model = FIT_METHODS[settings.method](
            features, settings.k, get_feature_dim(features)
        )
        write_features(
            build_score_table(features, model), settings.output, settings.target_files
        )
        if should_init_table:
            init_feature_table(features.drop("reason"), loaded.rows, settings.features)
    if settings.model is not None:
        model.save(spark, settings.model)
    _log_variance(model)
    audit, preview = _inspect_output(spark, settings.output)
    return RunReport(
        loaded.route, summary, invalid_count, top_invalid_labels, model, audit, preview
    )


def _log_header(
    spark: SparkSession, settings: Settings, locations: dict[str, str | None]
) -> None:
    cores = spark.sparkContext.defaultParallelism
    num_tasks = settings.partitions or task_slots(spark)
    log.info(
        "Spark %s with parallelism %d, planning for %d tasks",
        spark.version,
        cores,
        num_tasks,
    )
    for name, location in locations.items():
        if location is not None:
            log.info("Location of %s: %s", name, location)
    log.info(
        "%(per_label)d images per label, batch size %(batch_size)d, %(k)d components (%(method)s)",
        vars(settings),
    )


def _can_init_feature_table(loaded: LoadedImages, location: str | None) -> bool:
    """Return whether a new feature table can be created at ``location``.

    A feature table references a compacted table's data files and is never overwritten.
    """
    if location is None:
        return False
    if DATA_FILE not in loaded.rows.columns or list_child_names(
        loaded.rows.sparkSession, location
    ):
        log.warning(
            "No features are stored: %s is in use, or there is no compacted copy",
            location,
        )
        return False
    return True


def _summarize_dataset(loaded: LoadedImages, per_label: int) -> Row:
    smallest = smallest_label(loaded.images).toDF("smallest_label", "smallest_count")
    summary = combine_summaries(
        smallest, dataset_summary(loaded.images, per_label)
    ).first()
    if summary.total_images == 0:
        hint = (
            "; refresh rebuilds the compacted copy"
            if loaded.route == "compacted"
            else ""
        )
        raise InsufficientDataError(f"The collection holds no images{hint}")
    log.info(
        "Smallest label: %r with %d images",
        summary.smallest_label,
        summary.smallest_count,
    )
    log.info(
        "Sample: %d images of %d labels", summary.total_images, summary.category_count
    )
    return summary


def _report_invalid(features: DataFrame) -> tuple[int, list[Row]]:
    """Log and return the invalid image count and the labels with the highest invalid rate."""
    total_count, invalid_count, invalid_rate = invalid_summary(features).first()
    log.info(
        "Invalid images: %d of %d (%.2f%%)",
        invalid_count,
        total_count,
        100 * invalid_rate,
    )
    if invalid_count == 0:
        return 0, []
    top_invalid_labels = worst_labels(features).collect()
    details = ", ".join(
        f"{row.label!r} ({row.invalid} of {row.total})" for row in top_invalid_labels
    )
    log.warning("Labels with the highest share of invalid images: %s", details)
    return invalid_count, top_invalid_labels


def _log_variance(model: PCAModel) -> None:
    top_ratios = ", ".join(
        f"{ratio:.4f}" for ratio in model.ratios[:_COMPONENTS_LOGGED]
    )
    log.info(
        "%d components explain %.4f; the first: %s",
        model.k,
        model.ratios.sum(),
        top_ratios,
    )


def _inspect_output(spark: SparkSession, output: str) -> tuple[Row, list[Row]]:
    audit = audit_export(spark, output).first()
    log.info(
        "Read back %(row_count)d rows with %(total_nans)d NaNs and %(zero_vector_rows)d zero"
        " vectors from %(files)d files of %(total_mib).2f MiB"
        " (average %(avg_mib).2f, from %(min_mib).2f to %(max_mib).2f)",
        audit.asDict(),
    )
    if audit.nan_counts:
        log.warning("NaNs by column: %s", audit.nan_counts)
    preview = random_preview(scan_parquet(spark, output)).collect()
    for row in preview:
        log.info("Preview: %s", " | ".join(map(str, row)))
    return audit, preview
