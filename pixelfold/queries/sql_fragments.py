"""Definitions shared by the DuckDB statements that restate the queries."""

from pixelfold.sources.tables import FEATURE_DIM, SCORE_DIM

COMPONENT_COLUMNS = [f"pca_{i}" for i in range(SCORE_DIM)]
SCORE_LIST = f"[{', '.join(COMPONENT_COLUMNS)}]"
SUM_ABS = " + ".join(f"abs({name})" for name in COMPONENT_COLUMNS)
IS_ZERO = f"coalesce({SUM_ABS} <= 1e-12, false)"

LABEL = "string_split(path, '/')[-2]"
IS_IMAGE_FILE = "(ends_with(path, '.jpg') AND NOT regexp_matches(path, '(^|/)[._]'))"

VALID_FEATURES = f"""(
    SELECT path, label, features::DOUBLE[] AS features FROM image_features
    WHERE len(features) = {FEATURE_DIM}
      AND len(list_filter(features, lambda x: isfinite(x))) = {FEATURE_DIM}
)"""

FEATURE_VALUES = f"""(
    SELECT (generate_subscripts(features, 1) - 1)::INT AS dim, unnest(features) AS x
    FROM {VALID_FEATURES}
)"""

STD = "CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END"

POINTS = f"""(
    SELECT * FROM (SELECT path, label, {SCORE_LIST} AS vector FROM image_scores)
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = {SCORE_DIM}
)"""

PROBES = f"""(
    SELECT * FROM search_probes
    WHERE len(scores) = {SCORE_DIM}
      AND len(list_filter(scores, lambda x: isfinite(x))) = {SCORE_DIM}
)"""
