"""Synthetic long texts that repeat one character, word or passage, to expose quadratic runtime and deep recursion."""

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from orgweave.llm import jobs, pieces
from tests.llm.corpora import (
    split_alphanumeric,
    write_data_folder,
    digest,
    split_on_whitespace,
)

PASSAGE = "which of these twelve made up words stands right before the last"
TEXTS = [
    " " * 1_100_000,
    "x" * 1_100_000,
    "漢字" * 200_000,
    "la " * 300_000,
    f"{PASSAGE} and then " * 10_000,
    "MIT license. " * 50_000,
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("monotonous"),
        documents=[
            {"doc_id": doc_id, "text": text, "lang": "aa"}
            for doc_id, text in enumerate(TEXTS)
        ],
        benchmark=[
            {"item_id": 1, "text": PASSAGE},
            {"item_id": 2, "text": "la " * 50_000},
        ],
    )
    return lambda job: sorted(job(spark, data_dir).collect())


def test_flags_every_repeated_benchmark_passage(run):
    rows = run(jobs.benchmark_contamination)
    assert [row.n_words for row in rows] == [
        len(split_alphanumeric(text)) for text in TEXTS
    ]
    assert [row.n_hit for row in rows] == [0, 0, 0, 300_000, 120_000, 0]


def test_counts_every_repeated_license_mention(run):
    assert [row.n_base for row in run(jobs.license_labels)] == [0, 0, 0, 0, 0, 50_000]


def test_token_ids_match_sentencepiece(run):
    processor = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL))
    )
    assert [row.ids_sha256 for row in run(jobs.piece_round_trips)] == list(
        map(digest, processor.encode(TEXTS))
    )


def test_every_token_is_scored(run):
    rows = run(jobs.language_model_scores)
    assert [row.n_tokens for row in rows] == [
        len(split_on_whitespace(text)) + 1 for text in TEXTS
    ]
    assert all(1 < row.perplexity < float("inf") for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores,
        jobs.predicted_languages,
        jobs.simhash_components,
        jobs.shard_assignments,
    ],
    ids=lambda job: job.__name__,
)
def test_returns_one_row_per_document(run, job):
    assert [row.doc_id for row in run(job)] == list(range(len(TEXTS)))
