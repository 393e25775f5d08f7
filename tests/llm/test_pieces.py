import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from orgweave.llm import jobs, pieces
from orgweave.llm.varints import pack
from orgweave.session import create_local_df
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    digest,
    documents,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


def field(number, content):
    return (
        bytes([number << 3 | 2])
        + pack(pa.array([len(content)]).to_numpy())[0].as_py()
        + content
    )


def with_normalization_rules(model, rule_name, **options):
    """Replace the model's normalizer with a precompiled SentencePiece character map, keeping the vocabulary."""
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **options
    )
    other_fields = [
        raw_field
        for number, _, raw_field in pieces.iter_protobuf_fields(model)
        if number != pieces.NORMALIZER
    ]
    return b"".join(other_fields) + field(
        pieces.NORMALIZER, normalizer.serialized_normalizer_spec()
    )


def assert_matches_library(model):
    # Fuzz the character map with synthetic strings of ligatures, full-width letters, accents and spaces.
    rng = random.Random(4)
    fragments = [
        *"aB ▁\t\nﬁ½Ａ①㈱…é𝄞漢 　¨",
        "é",
        "ｶﾞ",
        "  ",
        "the",
        "ＡＢ",
        "각",
        "a\x01",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)),
    ]
    processor = SentencePieceProcessor(model_proto=model)
    ids, offsets = pieces.Encoder(model)(pa.array([text.encode() for text in texts]))
    for text, actual_ids, bounds in zip(
        texts, ids.to_pylist(), offsets.to_pylist(), strict=True
    ):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert (actual_ids, list(zip(bounds, bounds[1:]))) == (
            expected["ids"],
            expected["offsets"],
        ), text


def test_ids_and_spans_match_sentencepiece(model):
    assert_matches_library(model)


@pytest.mark.parametrize("rule_name, prefix", [("nmt_nfkc", True), ("nfkc_cf", False)])
@pytest.mark.parametrize("squeeze", [True, False])
def test_spans_match_with_precompiled_character_map(model, rule_name, prefix, squeeze):
    assert_matches_library(
        with_normalization_rules(
            model, rule_name, add_dummy_prefix=prefix, remove_extra_whitespaces=squeeze
        )
    )


def test_handles_unknown_characters_and_user_defined_symbols(model):
    def serialize_piece(text, piece_type):
        return field(
            pieces.PIECE,
            field(pieces.SPELLING, text.encode())
            + bytes([pieces.KIND << 3, piece_type]),
        )

    normal_pieces = [
        serialize_piece(text, 1)
        for text in ("▁", "a", "t", "h", "e", "th", "the", "a▁", "a▁a")
    ]
    bpe_trainer_spec = field(pieces.TRAINER, bytes([3 << 3, 2]))
    small_model = b"".join(
        [
            serialize_piece("<unk>", 2),
            serialize_piece("ＡＢ", pieces.USER_DEFINED),
            *normal_pieces,
            bpe_trainer_spec,
        ]
    )
    assert_matches_library(
        with_normalization_rules(
            small_model, "nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
        )
    )


def test_edge_case_rows_round_trip_and_spans_cover_text(spark, model):
    processor = SentencePieceProcessor(model_proto=model)
    docs_df = with_extra_columns(documents(spark, make_edge_case_rows()), "ids decoded")
    rows = pieces.decode(pieces.encode(docs_df)).collect()
    assert [row[:2] for row in rows] == make_edge_case_rows()
    for row in rows:
        text = row.text or ""
        assert row.ids == processor.encode(text)
        assert row.decoded == text.replace("▁", " ")
        assert (
            row.offsets == sorted(row.offsets) and len(row.offsets) == len(row.ids) + 1
        )
        assert (row.offsets[0], row.offsets[-1]) == (0, len(text.encode()))
    assert pieces.decode(pieces.encode(docs_df.limit(0))).isEmpty()


def test_encodes_batch_of_empty_texts(model):
    ids, offsets = pieces.Encoder(model)(pa.array([b"", b""]))
    assert (ids.to_pylist(), offsets.to_pylist()) == ([[], []], [[0], [0]])


def test_invalid_ids_decode_to_null(spark):
    ids_df = create_local_df(
        spark,
        [(None,), ([],), ([264, None],), ([-1],), ([32_000],), ([1, 264, 2],)],
        "ids array<int>",
    )
    assert [row.decoded for row in pieces.decode(ids_df).collect()] == [
        None,
        "",
        None,
        None,
        None,
        "a",
    ]


def test_job_digests_match_sentencepiece(spark, tiny_dir, model):
    processor = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc in read_table(tiny_dir, "documents"):
        ids = processor.encode(doc["text"])
        decoded_digest = hashlib.sha256(processor.decode(ids).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                digest(ids),
                decoded_digest,
                len(doc["text"].encode()),
            )
        )
    assert collect_sorted_tuples(jobs.piece_round_trips(spark, tiny_dir)) == sorted(
        expected, key=repr
    )
