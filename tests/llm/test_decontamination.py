import random
from fractions import Fraction

import pytest

from orgweave.llm import decontamination, jobs
from orgweave.session import create_local_df
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpora import (
    split_alphanumeric,
    with_extra_columns,
    write_data_folder,
    digest,
    documents,
    make_edge_case_rows,
    generate_prose,
)


def items(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def word_ngrams(words, length):
    length = min(length, len(words))
    return [
        tuple(words[start : start + length])
        for start in range(len(words) - length + 1)
        if words
    ]


def reference_report(docs, benchmark):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        for ngram in word_ngrams(split_alphanumeric(text), 10):
            item_ids_by_ngram.setdefault(ngram, set()).update(
                () if item_id is None else [str(item_id)]
            )
    report = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split_alphanumeric(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest(sorted(matched_ids)),
                bool(matched_positions),
            )
        )
    return sorted(report, key=repr)


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs, benchmark = (
        [tuple(row.values())[:2] for row in read_table(sample_dir, name)]
        for name in ("documents", "benchmark")
    )
    report = collect_sorted_tuples(jobs.benchmark_contamination(spark, sample_dir))
    assert report == reference_report(docs, benchmark)
    assert any(row[-1] for row in report)


def test_edge_case_documents_and_items_match_reference(spark, tmp_path):
    rng, docs = random.Random(2), make_edge_case_rows()
    long_item = generate_prose(rng, 400)
    item = generate_prose(rng, 14)
    benchmark = [
        *((9, item), (10, item), (10, item), (11, long_item), (12, docs[14][1][-200:])),
        *(
            (1, "TWO"),
            (2, "two-spaces; three"),
            (3, None),
            (4, "?!"),
            (5, "ha " * 12),
            (6, "été istanbul"),
        ),
        *((None, "a text without"), (7, "a b a b a b a b a b")),
    ]
    words = item.split()
    docs += enumerate(
        [
            *(
                long_item,
                f"{item} {long_item} and {item.upper()}",
                "\n".join(words[2:12]),
                " ".join(words[:9]),
            ),
            *(
                " ".join(words[:7]),
                " ".join(words[7:]),
                "ha " * 9,
                "ha " * 300,
                "b a b a b a b a b a",
            ),
        ]
    )
    data_dir = write_data_folder(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "n_words": "extra", "spans": 1}
            for doc_id, text in docs
        ],
        benchmark=[
            {"item_id": item_id, "text": text, "words": "extra"}
            for item_id, text in benchmark
        ],
    )
    assert collect_sorted_tuples(
        jobs.benchmark_contamination(spark, data_dir)
    ) == reference_report(docs, benchmark)


@pytest.mark.parametrize(
    "threshold, filter_bits",
    [("0.8", (14, 22)), ("0.4", (0, 0))],
    ids=["plain", "full filter"],
)
def test_detects_modified_items_by_containment_in_item_sized_windows(
    spark, monkeypatch, threshold, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_SIZE_BITS", filter_bits)
    rng = random.Random(3)
    benchmark = [
        (
            item_id,
            "read and answer the question below " + generate_prose(rng, 6 * item_id),
        )
        for item_id in range(12)
    ]
    docs = []
    for doc_id in range(60):
        words = rng.choice(benchmark)[1].split()
        for _ in range(doc_id % 4):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["filler"] * rng.choice(
                [0, 1, 30]
            )
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_prose(rng, doc_id * 3),
                        *words,
                        generate_prose(rng, doc_id % 7),
                    ]
                ),
            )
        )

    expected = []
    for doc_id, text in docs:
        words = split_alphanumeric(text)
        containment_by_item = {}
        for item_id, item in benchmark:
            item_ngrams = set(word_ngrams(split_alphanumeric(item), 5))
            windows = word_ngrams(words, len(split_alphanumeric(item)))
            containment = max(
                Fraction(
                    len(item_ngrams.intersection(word_ngrams(window, 5))),
                    len(item_ngrams),
                )
                for window in windows
            )
            if containment >= Fraction(threshold):
                containment_by_item[item_id] = float(containment)
        expected.append(
            (
                doc_id,
                sorted(containment_by_item),
                max(containment_by_item.values(), default=0.0),
            )
        )
    result_df = decontamination.find_contamination(
        documents(spark, docs), items(spark, benchmark), threshold=float(threshold)
    )
    assert collect_sorted_tuples(
        result_df.select("doc_id", "item_ids", "containment")
    ) == sorted(expected, key=repr)


def test_handles_empty_inputs(spark):
    docs = with_extra_columns(documents(spark, [(1, "a b")]), "excerpts")
    benchmark = items(spark, [(1, "a")])
    assert collect_sorted_tuples(
        decontamination.find_contamination(docs, benchmark.limit(0))
    ) == [(1, 2, [], 0, [], 0.0)]
    assert decontamination.find_contamination(docs.limit(0), benchmark).isEmpty()
