import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from orgweave.llm import jobs, language_id
from orgweave.session import create_local_df
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpora import (
    FOREIGN_TEXTS,
    LANGUAGES,
    with_extra_columns,
    documents,
    make_edge_case_rows,
    generate_prose,
)


def create_labelled_df(spark, rows):
    return create_local_df(spark, rows, "text string, lang string")


def count_char_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(padded) - size + 1)
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(8)
    return [(generate_prose(rng, 12, lang), lang) for lang in [*LANGUAGES, "aa"] * 2]


def test_posteriors_match_reference_naive_bayes(spark, training):
    model = language_id.fit(
        create_labelled_df(
            spark, [*training, ("1 2", "dd"), (None, "dd"), ("the", None)]
        ),
        bucket_bits=22,
    )
    counts_by_lang = {
        lang: sum(
            (count_char_ngrams(text) for text, label in training if label == lang),
            Counter(),
        )
        for lang in LANGUAGES
    }
    for row in language_id.identify_language(
        documents(spark, enumerate(["u", "I", "de", "un", "the le"])), model
    ).collect():
        joint = {
            lang: sum(label == lang for _, label in training)
            * math.prod(
                ((counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**22)) ** n
                for ngram, n in count_char_ngrams(row.text).items()
            )
            for lang, counts in counts_by_lang.items()
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.lang_score == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )


def test_counts_each_ngram_once_in_long_text():
    texts = ["ab", generate_prose(random.Random(9), 200_000), ""]
    totals = np.zeros(3)
    for offsets, _, counts in language_id.ngram_counts(texts, 4, 18):
        totals += [counts[start:end].sum() for start, end in zip(offsets, offsets[1:])]
    assert totals.tolist() == [10, 4 * len(texts[1]) + 2, 3]


def test_handles_edge_case_rows(spark, training):
    docs_df = with_extra_columns(
        documents(spark, make_edge_case_rows()), "lang lang_pred lang_known"
    )
    rows = language_id.identify_language(
        docs_df, language_id.fit(create_labelled_df(spark, training))
    ).collect()
    assert [row[:2] for row in rows] == make_edge_case_rows()
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letters else ["und"])
        assert 1 / 3 <= row.lang_score <= 1 if has_letters else row.lang_score == 0
        assert has_letters or row.lang_known is False
    assert rows[14].lang_pred == "aa" and rows[14].lang_known


@pytest.mark.parametrize("words", [300, 100_000])
def test_unseen_script_is_unknown_regardless_of_training_size(spark, words):
    rng = random.Random(words)
    model = language_id.fit(
        create_labelled_df(
            spark, [(generate_prose(rng, words, lang), lang) for lang in LANGUAGES]
        )
    )
    known_lang_texts = [
        generate_prose(rng, length, lang)
        for lang in LANGUAGES
        for length in (1, 2, 5, 500)
    ]
    rows = language_id.identify_language(
        documents(spark, enumerate([*known_lang_texts, *FOREIGN_TEXTS.values()])), model
    ).collect()
    assert [row.text for row in rows if row.lang_known] == known_lang_texts


def test_handles_ties_and_empty_tables(spark):
    docs_df = documents(spark, [(1, "same")])
    tied_model, empty_model = (
        language_id.fit(create_labelled_df(spark, rows))
        for rows in ([("same", "zz"), ("same", "yy")], [])
    )
    assert collect_sorted_tuples(
        language_id.identify_language(docs_df, tied_model)
    ) == [(1, "same", "yy", 0.5, True)]
    assert collect_sorted_tuples(
        language_id.identify_language(docs_df, empty_model)
    ) == [(1, "same", "und", 0, False)]
    assert language_id.identify_language(docs_df.limit(0), tied_model).isEmpty()


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="256 languages"):
        language_id.fit(
            spark.range(257).selectExpr("'a' AS text", "string(id) AS lang")
        )


def test_held_out_accuracy(spark, sample_dir):
    lang_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_table(sample_dir, "documents")
    }
    rows = jobs.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in lang_by_id
    }
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert all(row.lang_known for row in rows)
