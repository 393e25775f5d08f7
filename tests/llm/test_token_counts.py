import base64
import os
import random
from pathlib import Path

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from orgweave.llm import token_counts
from orgweave.session import create_local_df
from orgweave.sources.scratch import stage
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    with_extra_columns,
    documents,
    make_edge_case_rows,
    generate_prose,
)

EDITED_DOCS_SCHEMA = "doc_id long, text string, edits array<struct<start: long, length: int, replacement: string>>"
PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_RANKS)
        .read_bytes()
        .strip()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def plain_count(ranks):
    encoding = tiktoken.Encoding(
        "published", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_handles_edge_case_rows(spark, plain_count):
    docs_df = with_extra_columns(
        documents(spark, make_edge_case_rows()), "n_tokens tree"
    )
    counts_df = token_counts.count_tokens(docs_df)
    assert counts_df.columns == docs_df.columns
    expected = [
        (doc_id, text, plain_count(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert [(*row[:2], row.n_tokens) for row in counts_df.collect()] == expected
    assert token_counts.apply_edits(
        token_counts.count_tokens(create_local_df(spark, [], EDITED_DOCS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("segment_chars", [0, 3, 128])
def test_incremental_counts_from_stored_trees_match_full_recount(
    spark, plain_count, segment_chars
):
    # Fuzz the boundaries with synthetic strings of everything the pre-tokenizer treats specially.
    rng = random.Random(segment_chars)
    fragments = [*"  \n\t'sa1.!é漢。 \x1c𝄞_", "re", "ll", "'t", "the", "2024", "\r\n"]

    def generate_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    rows, expected = [], []
    for doc_id in range(600):
        text = generate_text(rng.choice([0, 10, 300]))
        starts = rng.choices(range(len(text) + 1), k=3)
        edits = [
            (start, rng.choice([0, 1, 2, 90]), generate_text(rng.choice([0, 2, 200])))
            for start in starts
        ]
        rows.append((doc_id, text, edits))
        for start, length, replacement in edits * 2:
            text = text[:start] + replacement + text[start + length :]
        expected.append((doc_id, text, plain_count(text)))
    counts_df = token_counts.count_tokens(
        create_local_df(spark, rows, EDITED_DOCS_SCHEMA), segment_chars=segment_chars
    )
    for _ in range(2):
        counts_df = token_counts.apply_edits(
            stage(counts_df), segment_chars=segment_chars
        )
    assert collect_sorted_tuples(
        counts_df.select("doc_id", "text", "n_tokens")
    ) == sorted(expected, key=repr)


def test_edit_in_long_text_reencodes_only_nearby_characters(spark, plain_count):
    docs_df = create_local_df(
        spark,
        [(1, generate_prose(random.Random(7), 100_000), [(250_000, 5, "changed")])],
        EDITED_DOCS_SCHEMA,
    )
    row = token_counts.apply_edits(token_counts.count_tokens(docs_df)).first()
    assert row.n_tokens == plain_count(row.text) and row.reencoded_chars < 400


def test_handles_edge_case_edits_and_invalid_trees(spark, plain_count):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 1, "x"), (3, None, None)], "one two"),
        ("one two", [(-2, 3, "O"), (99, 5, "!"), (3, -1, ",")], "One, two!"),
        (None, [(0, 0, "b"), (0, 0, "a")], "ab"),
        ("gone", [(0, 4, None)], ""),
    ]
    counts_df = token_counts.count_tokens(
        create_local_df(
            spark, [(None, *case[:2]) for case in cases], EDITED_DOCS_SCHEMA
        )
    )
    for tree in (
        F.col("tree"),
        F.lit(None),
        F.expr("struct(array(0, 99), array(0, 5))"),
    ):
        rows = token_counts.apply_edits(
            counts_df.withColumn("tree", tree.cast(token_counts.TREE_SCHEMA))
        ).collect()
        assert [(row.text, row.n_tokens) for row in rows] == [
            (text, plain_count(text)) for *_, text in cases
        ]


def test_counts_whitespace_runs_of_any_length(spark, ranks):
    # tiktoken fails on the longest runs with the published pattern, so pre-tokenize with the regex module instead.
    no_split_encoding = tiktoken.Encoding(
        "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    lengths = [4095, 4096, 4097, 4098, 8192, 8193]
    texts = [
        f"a{space * length}{suffix}"
        for length in lengths
        for space in " \n\u3000"
        for suffix in ("", "word")
    ]
    texts += [" " * 1_100_000 + "word", "word" + "\n" * 1_100_000]
    rows = (
        token_counts.count_tokens(documents(spark, enumerate(texts)))
        .select("n_tokens")
        .collect()
    )
    expected = [
        sum(
            len(no_split_encoding.encode(pretoken))
            for pretoken in regex.findall(PUBLISHED_PATTERN, text)
        )
        for text in texts
    ]
    assert [row.n_tokens for row in rows] == expected
