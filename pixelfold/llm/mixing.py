"""Mix sources to target weights by systematic sampling, with built-in functions only.

Every document of a source is expected equally often. These expectations are laid end to end, one
random offset per source is added, and a document is emitted once for each whole number that its
stretch crosses. It thus gets its expectation rounded up or down, never more or less.

Documents are laid out by size, which stratifies the sample: the words taken from a source miss its
target by no more than its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from pixelfold.llm.frames import join_lookup, null_to_empty, with_exclusive_prefix_sum
from pixelfold.runtime.scratch import materialize_to_parquet

# Adds ``weight`` to a table of ``source, source_size``.
SourceWeighter = Callable[[DataFrame], DataFrame]

# Expected copies are summed as whole multiples of 1 / 2 ** 24, so no sum depends on rounding.
_FRACTION_BITS = 24


def word_count(text: Column | str) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeighter:
    """Weigh sources by name. All others, the null source included, weigh ``default``."""

    def weigh(sources: DataFrame) -> DataFrame:
        pairs = [
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
        weight = try_element_at(create_map(*pairs), col("source"))
        return sources.withColumn("weight", coalesce(weight, lit(default)))

    return weigh


def round_robin_weights(cycle: Sequence[float]) -> SourceWeighter:
    """Deal the weights of ``cycle`` out in turn to the sources by code point, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        counted = sources.withColumn("one", lit(1))
        ranked = with_exclusive_prefix_sum(
            counted, "one", "rank", [asc_nulls_last("source")]
        )
        weight = lit([float(weight) for weight in cycle])[col("rank") % len(cycle)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def plan_mix(
    docs: DataFrame,
    weigh: SourceWeighter,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document is taken.

    The sources' targets add up to ``share`` of all words, in proportion to their weights. No
    target exceeds ``max_epochs`` times its source; the others share the excess.

    Gives ``doc_id, size, source_size, target, taken, source, copies, text_hash`` for every row. The
    same input and ``seed`` give the same plan, however the input is partitioned. A null source is a
    source of its own, and a null or empty text has size 0. Each row is a document, even if its id
    is null or it repeats another. Other columns are ignored, and no rows give an empty plan.
    """
    # The serial number only lets a flood of equal rows be cut into ranges like any others.
    traits = word_count("text"), xxhash64("text"), monotonically_increasing_id()
    sizes = docs.select("source", "doc_id", *traits)
    sizes = materialize_to_parquet(
        sizes.toDF("source", "doc_id", "size", "text_hash", "serial"), "sizes"
    )
    sources = materialize_to_parquet(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = _with_targets(
        materialize_to_parquet(weigh(sources), "weights"), share, max_epochs
    )

    # Nulls inside a struct compare as equal.
    by_source = {"key": struct("source")}
    targets = targets.withColumns(by_source).drop("source")
    rows = join_lookup(sizes.withColumns(by_source), targets, "key")
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    rows = rows.withColumn(
        "expected", F.round(epochs * (1 << _FRACTION_BITS)).cast("long")
    )
    layout = ["size", "doc_id", "text_hash", "serial"]
    rows = with_exclusive_prefix_sum(
        rows.drop("key"), "expected", "before", layout, ["source"]
    )

    start = col("before") + pmod(xxhash64("source", lit(seed)), 1 << _FRACTION_BITS)
    end = start + col("expected")
    copies = shiftright(end, _FRACTION_BITS) - shiftright(start, _FRACTION_BITS)
    return rows.withColumns({"copies": copies, "taken": copies * col("size")}).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, as often as ``plan`` takes it.

    Rows that are equal in source, id and text share their copies out evenly.
    """
    taken = plan.groupBy(struct("source", "doc_id", "text_hash").alias("key"))
    taken = taken.agg(F.sum("copies").alias("copies"), count("*").alias("equals"))
    taken = materialize_to_parquet(taken.filter(col("copies") > 0), "mix")
    key = struct("source", "doc_id", xxhash64("text").alias("text_hash"))
    whole = docs.select(key.alias("key"), struct("*").alias("row"))

    is_single = col("equals") == 1
    rows = join_lookup(whole, taken.filter(is_single).drop("equals"), "key").select(
        "row", "copies"
    )
    if not (repeated := taken.filter(~is_single)).isEmpty():
        rows = rows.union(_distribute_copies(join_lookup(whole, repeated, "key")))
    return rows.select(inline(array_repeat("row", col("copies").cast("int"))))


def _distribute_copies(rows: DataFrame) -> DataFrame:
    """Give ``row, copies``, dividing the ``copies`` of each ``key`` among its ``equals`` rows."""
    rows = rows.withColumns({"serial": monotonically_increasing_id(), "one": lit(1)})
    ranked = with_exclusive_prefix_sum(
        materialize_to_parquet(rows, "equal-rows"), "one", "rank", ["serial"], ["key"]
    )
    return ranked.selectExpr("row", "(copies + rank) DIV equals AS copies")


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Raise the words per unit of weight until the sources below their ceilings fill the budget."""
    weight = col("weight")
    ceiling = col("source_size") * float(max_epochs)
    level, settled = 0.0, None
    while True:
        is_full = weight * level >= ceiling
        budget = F.sum("source_size") * share - F.sum(
            when(is_full, ceiling).otherwise(0.0)
        )
        raised = try_divide(budget, F.sum(when(~is_full, weight)))
        full, raised = sources.agg(count_if(is_full), raised).first()
        if raised is None or full == settled:
            return sources.withColumn("target", least(weight * level, ceiling)).drop(
                "weight"
            )
        level, settled = max(level, raised), full
