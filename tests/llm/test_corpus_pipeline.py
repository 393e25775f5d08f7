import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orgweave.session import create_local_df
from orgweave.sources.scratch import stage
from tests.llm.corpora import (
    FOREIGN_TEXTS,
    LANGUAGES,
    with_extra_columns,
    write_data_folder,
    documents,
    generate_junk,
    make_edge_case_rows,
    generate_prose,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_drops_bad_documents_and_encodes_clean_ones(spark, tmp_path):
    rng = random.Random(11)
    benchmark_text = generate_prose(rng, 30)
    langs = list(LANGUAGES) * 30
    clean_texts = [
        generate_prose(rng, rng.randint(5, 300) if doc_id else 3_000, lang)
        for doc_id, lang in enumerate(langs)
    ]
    bad_texts = [
        *(generate_junk(rng, variant) for variant in range(16)),
        None,
        "",
        "1999. 2000.",
        clean_texts[3],
        clean_texts[0] + " Thing.",
    ]
    bad_texts.append(
        f"{generate_prose(rng, 80)} {benchmark_text} {generate_prose(rng, 80)}"
    )
    rows = zip(clean_texts + bad_texts, langs + ["aa"] * len(bad_texts))
    data_dir = write_data_folder(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "lang": lang}
            for doc_id, (text, lang) in enumerate(rows)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in encoded) == list(range(len(clean_texts)))
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in encoded)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("benchmark"), benchmark=[{"item_id": 1, "text": "text"}]
    )


@pytest.fixture(scope="module")
def odd_documents(spark):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, "aa")
    )
    return stage(
        with_extra_columns(
            docs, "accepted quality_score lang_score lang_known fingerprint n_hit ids"
        )
    )


@pytest.mark.parametrize(
    "name, gone, staying",
    [
        ("quality", [1000, 1001, 1002, 1003], [1014]),
        (
            "language",
            [1000, 1001, 1002, 1003, 1006, 1009],
            [1004, 1007, 1007, 1014, None],
        ),
        ("near_duplicates", [1001, 1002, 1003], [1000, 1005, 1005, 1007, 1014, None]),
        ("decontamination", [], [1000, 1001, 1005, 1007, 1007, 1014, None]),
    ],
)
def test_filter_stage_preserves_schema_and_retained_rows(
    spark, odd_documents, folder, name, gone, staying
):
    filtered_df = stage(STAGES[name](spark, odd_documents, folder))
    assert filtered_df.dtypes == odd_documents.dtypes
    rows = filtered_df.collect()
    assert Counter(rows) < Counter(odd_documents.collect())
    assert Counter(
        row.doc_id for row in rows if row.doc_id in gone + staying
    ) == Counter(staying)


def test_language_filter_keeps_only_scripts_seen_in_labelled_documents(spark, folder):
    rng = random.Random(12)
    labelled_rows = [(generate_prose(rng, 2_000, lang), lang) for lang in LANGUAGES] + [
        (FOREIGN_TEXTS["ru"] * 50, "ru")
    ]
    known_script_rows = [*labelled_rows, *[("Утром корабль вышел.", None)] * 2]
    unknown_script_rows = [(FOREIGN_TEXTS["el"], None), (FOREIGN_TEXTS["ja"], None)]
    filtered_df = STAGES["language"](
        spark,
        create_local_df(
            spark, known_script_rows + unknown_script_rows, "text string, lang string"
        ),
        folder,
    )
    assert Counter(filtered_df.collect()) == Counter(known_script_rows)


def test_language_filter_keeps_all_texts_with_letters_when_unlabelled(
    spark, odd_documents, folder
):
    unlabelled_df = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert (
        STAGES["language"](spark, unlabelled_df, folder).count()
        == len(make_edge_case_rows()) - 6
    )


def test_encodes_all_edge_case_rows(spark, odd_documents, folder):
    rows = STAGES["encoding"](spark, odd_documents, folder).collect()
    assert Counter((row.doc_id, row.n_tokens > 0) for row in rows) == Counter(
        (doc_id, bool(text)) for doc_id, text in make_edge_case_rows()
    )
    assert [row.doc_id for row in rows if not row.round_trip] == [1010]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, odd_documents, folder, name):
    assert stage(STAGES[name](spark, stage(odd_documents.limit(0)), folder)).isEmpty()
