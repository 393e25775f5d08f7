import random
import re

import pytest

from orgweave.llm import jobs, licenses
from orgweave.llm.license_templates import MENTIONS, TEMPLATES
from tests.helpers import read_table, collect_sorted_tuples
from tests.llm.corpora import (
    split_alphanumeric,
    with_extra_columns,
    write_data_folder,
    documents,
    make_edge_case_rows,
)

LICENSES_WITH_HOLDERS = ["mit-text", "bsd-2-clause", "bsd-3-clause", "isc"]


def render_template(label, include_optional):
    """Render a license template with a fictional copyright holder."""
    text = re.sub(
        r'<<var;[^>]*match="\.\{(\d)[^>]*>>',
        lambda m: "Acme Co" if m[1] == "1" else "1.",
        TEMPLATES[label],
    )
    text = re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r"\1", text)
    while "<<" in text:
        text = re.sub(
            r"<<beginOptional>>([^<]*)<<endOptional>>",
            r" \1 " if include_optional else " ",
            text,
        )
    return text


@pytest.mark.parametrize("label", TEMPLATES)
def test_template_requires_only_mandatory_text(label):
    automaton = licenses.TemplateAutomaton(TEMPLATES[label])
    for include_optional in (True, False):
        words = split_alphanumeric(
            "// "
            + render_template(label, include_optional).swapcase().replace("\n", "\n * ")
        )
        assert automaton.matches([b"before", *words, b"after"]) == [(1, len(words) + 1)]
    for index in (0, len(words) - 1):
        assert automaton.matches([*words[:index], b"not", *words[index + 1 :]]) == []


def test_automaton_matches_equivalent_regex():
    template = """a <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>>
        <<var;name="gap";match=".{1,2}">> <<var;name="choice";match="c a|b">> c"""
    automaton = licenses.TemplateAutomaton(template)
    pattern = re.compile("a(bc?b)?.{1,2}(ca|b)c")
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices("abc", k=12))
        matches = automaton.matches([letter.encode() for letter in text])
        regex_spans = [
            (start, end)
            for end in range(13)
            for start in range(end)
            if pattern.fullmatch(text, start, end)
        ]
        assert set(matches) <= set(regex_spans)
        assert all(
            any(low <= start and end <= high for low, high in matches)
            for start, end in regex_spans
        )


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        'a <<var;match=".+">>',
    ],
)
def test_rejects_invalid_markup(template):
    with pytest.raises(ValueError):
        licenses.TemplateAutomaton(template)


@pytest.mark.parametrize("label", LICENSES_WITH_HOLDERS)
@pytest.mark.parametrize("length", [1, 13, 5_000])
def test_matches_holder_name_of_any_length(label, length):
    # The copyright holder is fictional.
    words = split_alphanumeric(
        render_template(label, False).replace("Acme Co", "Acme " * length)
    )
    matches = {
        name: licenses.TemplateAutomaton(TEMPLATES[name]).matches(words)
        for name in LICENSES_WITH_HOLDERS
    }
    assert matches == {
        name: [(0, len(words))] if name == label else []
        for name in LICENSES_WITH_HOLDERS
    }


@pytest.mark.parametrize("label", LICENSES_WITH_HOLDERS)
def test_holder_wildcard_does_not_extend_into_next_license(label):
    automaton = licenses.TemplateAutomaton(TEMPLATES[label])
    words = split_alphanumeric(render_template(label, False))
    # The filler text and the licenses with a missing word are synthetic.
    filler = [b"unrelated"] * 50
    assert automaton.matches(words + filler + words[1:]) == [(0, len(words))]
    for other_label in LICENSES_WITH_HOLDERS:
        for first_words, first_spans in ((words, [(0, len(words))]), (words[:-1], [])):
            text = (
                first_words
                + filler
                + split_alphanumeric(render_template(other_label, False))
            )
            second_spans = (
                [(len(first_words + filler), len(text))] if other_label == label else []
            )
            assert automaton.matches(text) == first_spans + second_spans


@pytest.mark.parametrize("least", [0, 1, 3])
def test_unbounded_wildcard_requires_min_words_and_surrounding_mandatory_text(least):
    wildcard = f'<<var;name="party";match=".{{{least},}}">>'
    for count in range(6):
        matches = licenses.TemplateAutomaton(f"a {wildcard} b").matches(
            [b"a", *[b"x"] * count, b"b"]
        )
        assert matches == ([(0, count + 2)] if count >= least else [])
    for template in (
        f"a {wildcard}",
        f"{wildcard} b",
        f"a {wildcard} <<beginOptional>>b<<endOptional>>",
    ):
        with pytest.raises(ValueError, match="between mandatory"):
            licenses.TemplateAutomaton(template)


def test_distinguishes_similar_licenses(spark):
    expected = {
        render_template("bsd-3-clause", False): ["bsd-3-clause"],
        render_template("bsd-2-clause", True): ["bsd-2-clause"],
        render_template("mit-text", True).replace(
            "without restriction", "without much restriction"
        ): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "submit license, acc by, Apache licensed": [],
    }
    rows = licenses.scan_licenses(
        with_extra_columns(documents(spark, enumerate(expected)), "matches")
    ).collect()
    assert {
        row.text: [match.label for match in row.matches] for row in rows
    } == expected
    assert [row.coverage for row in rows] == [1, 1, 0, 5 / 7, 8 / 10, 0]
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_search(spark, sample_dir, tmp_path):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    ] + make_edge_case_rows()
    docs += [
        (-1, "CC-BY cc by\ncc cc_by MIT license"),
        (-2, docs[-5][1] + " gnu General public LICENSE"),
    ]
    docs.append((-3, "cc byé"))
    expected = []
    phrases = {label: split_alphanumeric(phrase) for label, phrase in MENTIONS.items()}
    for doc_id, text in docs:
        words = split_alphanumeric(text)
        matches = {
            start: label
            for label, p in phrases.items()
            for start in range(len(words))
            if words[start : start + len(p)] == p
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *offset_range,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report_df = jobs.license_labels(
        spark,
        write_data_folder(
            tmp_path, documents=[{"doc_id": k, "text": t} for k, t in docs]
        ),
    )
    assert collect_sorted_tuples(report_df.drop("labels", "score")) == sorted(
        expected, key=repr
    )
    for row in report_df.collect():
        assert (
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            and 0 <= row.score <= 1
        )
