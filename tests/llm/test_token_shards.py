"""Round-trip tests that compare token shards with the tokenizer's output on whole texts."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixelfold.llm import grammar, queries, token_shards, tokenizing
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, read_rows
from tests.support.compare import assert_rows_equal

FRAGMENTS = [
    *" \n\t\r.,'!<aZ7é漢🙂\u00a0\u2003\u3000\x85\x1c\x00",
    "'s",
    "the",
    "<|endoftext|>",
]


def expected_rows(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, start, len(ids), ids
        start += len(ids)


def test_sample_corpus_round_trips(spark, sample_dir, tokenizer_file):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    encoded = expected_rows(tokenizer_file, rows)
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in encoded]
    assert_rows_equal(queries.token_stream(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_by_document_and_range(
    spark, no_broadcasts, tokenizer_file, tmp_path
):
    rows = [
        (-5, generate_text(0, 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "a"),
        (9, "a"),
        (9, "b"),
    ]
    rows += [*[(i, generate_text(i, 30)) for i in range(10, 400)], (None, "no id")]
    location = str(tmp_path / "tokens")
    token_shards.write_token_shards(
        make_documents(spark, rows[::-1]), location, tokenizer_file
    )
    expected = list(expected_rows(tokenizer_file, rows))
    assert_rows_equal(token_shards.read_documents(spark, location), expected)

    stream = [token_id for row in expected for token_id in row[3]]
    for start, stop in [
        (0, 1),
        (70_001, 70_050),
        (len(stream) - 9000, 10**12),
        (10**9, 10**10),
    ]:
        chunks = sorted(token_shards.read_range(spark, location, start, stop).collect())
        assert [token_id for chunk in chunks for token_id in chunk.ids] == stream[
            start:stop
        ]


def test_empty_corpus_produces_empty_stream(spark):
    assert queries.write_and_check_tokens(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(
    tokenizer_file, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    vocabulary = tokenizing.Vocabulary(Path(tokenizer_file).with_name(name).read_text())
    assert (vocabulary.word_starts is None) == name.startswith("word")
    encoder = tokenizing.Encoder(vocabulary)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = vocabulary.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]

    assert_encodings_match()


@pytest.mark.parametrize(
    "ids, most_symbols",
    [
        (np.array([3]), 1),
        (np.zeros(100_001, int), 30),
        (np.tile(np.arange(70_000, 70_050), 2000), 30),
        (np.random.default_rng(0).zipf(1.5, 300_000) % 61_440, 150_000),
        (np.arange(5000), 5000),
    ],
)
def test_grammar_is_compact_and_decodes_any_range(ids, most_symbols):
    restored = grammar.Grammar.from_row(grammar.compress(ids).to_row())
    assert len(restored.symbols) <= most_symbols
    assert np.array_equal(restored.decode(0, len(ids)), ids)
    for start, stop in np.sort(
        np.random.default_rng(1).integers(0, len(ids) + 1, (30, 2))
    ):
        assert np.array_equal(restored.decode(start, stop), ids[start:stop])
