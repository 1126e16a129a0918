"""Allow or block pages by host and path rules, using only built-in Spark functions.

A rule's shape is its number of host labels and its path length. A URL yields one lookup key per
shape: the host suffix followed by the path prefix. Two Bloom filter cascades determine exactly
which keys match a rule and which rules block. Pages are therefore evaluated without a join, so
hot hosts cause no skew.

Falls back to a join only when the rule list's filter is too large to broadcast.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from pixelfold.llm.bloom import FilterTooLarge, build_cascade
from pixelfold.llm.frames import ascii_lower, join_lookup, null_to_empty
from pixelfold.runtime.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small table of ``(verdict, host, path)`` rules; read large lists from storage."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(0, 1, 1, 1).select(explode(rules_array).alias("rule"))
    return rules_df.select(*[col("rule")[i] for i in range(3)]).toDF(
        "verdict", "host", "path"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every page, replacing any columns with these names.

    ``rules`` has ``verdict, host, path``, where a path is empty or starts with a slash. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match wins, with ties broken by the longer host, and a rule listed with both verdicts blocks.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Rules
    missing a host or verdict are ignored, and a null path is treated as empty. Duplicate pages get
    the same verdict, and either DataFrame may be empty.
    """
    rules = materialize_to_parquet(_build_rule_keys(rules), "url-rules")
    shapes = sorted(
        map(list, rules.select("labels", "path_length").distinct().collect())
    )
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    try:
        result_df = _apply_rules_by_cascades(parsed_pages, rules, shapes)
    except FilterTooLarge as exc:
        log.warning("%s, so the rules are joined to the pages", exc)
        result_df = _apply_rules_by_join(parsed_pages, rules, shapes)
    return result_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _apply_rules_by_cascades(
    pages: DataFrame, rules: DataFrame, shapes: list[list[int]]
) -> DataFrame:
    keys = _build_lookup_keys(shapes)
    candidate_keys = pages.select(explode(keys).alias("key"))
    rule_filter = build_cascade(
        rules.select("key"), candidate_keys, pages.count() * len(shapes)
    )
    block_keys = rules.filter(col("verdict") == BLOCK).select("key")
    block_filter = build_cascade(block_keys, rules.select("key"), rules.count())

    def pick_longer(acc: Column, key: Column) -> Column:
        return when(length(acc) > length(key), acc).otherwise(key)

    rule = aggregate(
        F.filter(keys, rule_filter.contains), lit(None).cast("string"), pick_longer
    )
    rule_verdict = when(block_filter.contains(col("rule")), BLOCK).otherwise(ALLOW)
    verdict = when(col("rule").isNotNull(), rule_verdict)
    return pages.withColumn("rule", rule).withColumn("verdict", verdict)


def _apply_rules_by_join(
    pages: DataFrame, rules: DataFrame, shapes: list[list[int]]
) -> DataFrame:
    """Find the best rule for each distinct host and path, then left join it to the pages."""
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    verdicts = materialize_to_parquet(
        rules.groupBy("key", "labels").agg(verdict.alias("verdict")), "url-verdicts"
    )
    join_key = struct("host", "path").alias("place")
    distinct_urls = pages.select("host", "path").distinct()
    matches = join_lookup(
        distinct_urls.select(
            join_key, explode(_build_lookup_keys(shapes)).alias("key")
        ),
        verdicts,
        "key",
    )
    best_match = F.max(
        struct(length("key").alias("length"), "labels", "key", "verdict")
    )
    matched_urls = materialize_to_parquet(
        matches.groupBy("place").agg(best_match.alias("best")), "ruled-urls"
    )
    joined_df = join_lookup(
        pages.select(join_key, struct("*").alias("page")), matched_urls, "place", "left"
    )
    page = col("page").withField("rule", col("best.key"))
    page = page.withField("verdict", col("best.verdict"))
    return joined_df.select(page.alias("page")).select("page.*")


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = ascii_lower("host")
    path = null_to_empty("path")
    verdict = col("verdict")
    is_valid_path = (path == "") | path.startswith("/")
    is_valid_rule = verdict.isin(ALLOW, BLOCK) & ~host.contains("/") & is_valid_path
    error = raise_error(concat_ws(" ", lit("Malformed rule:"), verdict, host, path))
    return rules.filter((host != "") & verdict.isNotNull()).select(
        verdict,
        when(is_valid_rule, concat(host, path)).otherwise(error).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )


def _build_lookup_keys(shapes: list[list[int]]) -> Column:
    """Build one lookup key for each rule shape that ``host`` and ``path`` are long enough for."""
    host, dot = col("host"), lit(".")
    num_labels = octet_length(host) - octet_length(replace(host, dot)) + 1

    def is_applicable(shape: Column) -> Column:
        return (shape[1] <= octet_length("path")) & (shape[0] <= num_labels)

    def build_key(shape: Column) -> Column:
        suffix = call_function("substring_index", host, dot, -shape[0])
        return concat(suffix, left("path", shape[1]))

    return transform(
        F.filter(lit(shapes).cast("array<array<int>>"), is_applicable), build_key
    )
