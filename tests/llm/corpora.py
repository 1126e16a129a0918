"""Small synthetic corpora and pure Python reference implementations of tokenizing and shingling."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from pixelfold.llm.tables import TABLES
from pixelfold.runtime.frames import create_local_df
from pixelfold.sources.tables import get_table_location
from tests.support.compare import assert_rows_equal, to_tuples

FUNCTION_WORDS = "the of and to in a is it".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size target taken copies weight key row count digest length first line lines removed pivot"
    " bucket class_id quality kept lot grade verdict overlap part offset start end _piece"
).split()

# Null, empty, blank and punctuation-only texts, non-ASCII scripts, and whitespace-like characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "\n\nword\n\n",
    "Ünï çode 漢字 🙂 ÀB",
    "a\u00a0b \u2003c\x1cd\x00e\x85 f",
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate random sentences of synthetic words."""
    rng, words = random.Random(seed), []
    while len(words) < num_words:
        sentence = [
            (
                rng.choice(FUNCTION_WORDS)
                if rng.random() < 0.3
                else word(rng.randrange(vocabulary))
            )
            for _ in range(min(rng.randint(6, 16), num_words - len(words)))
        ]
        words += (" ".join(sentence).capitalize() + ".").split()
    return " ".join(words)


def word(number):
    return "".join(
        "ba ke di fo gu la me ni po ru".split()[int(digit)] for digit in str(number)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = word(rng.randrange(10**6))
    return " ".join(words)


def make_df(spark, schema, rows):
    columns = list(zip(*rows)) or [[]] * (schema.count(",") + 1)
    return create_local_df(spark, schema, *columns)


def make_documents(spark, rows):
    """Build a documents DataFrame from texts or ``(doc_id, text[, source])`` tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_rows(data_dir, table, *columns):
    return to_tuples(
        pq.read_table(get_table_location(data_dir, table), columns=list(columns))
    )


def assert_matches_sql(result, query, data_dir):
    """Assert that ``result`` matches a DuckDB query on the columns that the query returns."""
    with duckdb.connect() as connection:
        for name in TABLES:
            location = get_table_location(data_dir, name)
            files = f"{location}/*.parquet" if os.path.isdir(location) else location
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        expected = connection.sql(query).to_arrow_table()
    assert_rows_equal(result.select(expected.column_names), to_tuples(expected))


def tokenize_words(text):
    tokens = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    return [token.encode().lower() for token in tokens]


def shingle_weights(text):
    words = tokenize_words(text)
    shingles = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
    return {
        key: 1 + math.log(n)
        for key, n in Counter(shingles if words else [text or ""]).items()
    }


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )
