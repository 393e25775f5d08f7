import re
import sys
import unicodedata
from datetime import date

import pytest

from orgweave.functions import addresses, dates, geo, identifiers, text
from orgweave.session import create_local_df
from tests.helpers import reference_terms

CASES = {
    text.strip: {"\xa0 a\nb\t\u202f": "a\nb", "x": "x", " \n": "", None: None},
    text.strip_spaces: {"\xa0 a\t ": "a\t", "\n": "\n", "  ": "", None: None},
    text.tidy: {
        " Boulangerie  du\xa0Port ": "BOULANGERIE DU PORT",
        "é\r\nß": "É SS",
        "   ": None,
        None: None,
    },
    text.is_blank: {
        "\u2003\x85": True,
        "": True,
        None: True,
        "\u200b": False,
        "a": False,
    },
    text.fold: {
        "L'Œuf à 2€": "l œuf a 2",
        "cafe\u0301s": "cafes",
        "Straße": "straße",
        "?!": "",
        None: "",
    },
    text.trigrams: {
        "aaaab": ["aaa", "aab"],
        "a\U00020000b c": ["a\U00020000b", "\U00020000b ", "b c"],
        "ab": [],
    },
    identifiers.clean_postal_code: {
        "1500": "01500",
        " 69001\xa0": "69001",
        "69 001": None,
        "6900X": None,
        "123456": None,
        "٧٥٠١٣": None,
        " ": "00000",
        None: "00000",
    },
    identifiers.clean_siret: {
        "222 222 222 00018": "22222222200018",
        "0" * 14: "0" * 14,
        "3333": None,
        None: None,
    },
    identifiers.declared_siret: {
        " nan": None,
        "": None,
        "0" * 13: None,
        "0" * 14: "0" * 14,
        " 12 3 ": "12 3",
    },
    identifiers.is_siret: {
        "1" * 14: True,
        "1" * 14 + "\n": False,
        "1" * 15: False,
        None: False,
    },
    identifiers.is_postal_code: {
        "01500": True,
        "1500": False,
        "01500\n": False,
        None: False,
    },
    identifiers.dept_of: {"69001": "69", None: ""},
    identifiers.decode_status: {
        "A": "open",
        "F": "closed",
        "a": "unknown",
        " A": "unknown",
        None: "unknown",
    },
    identifiers.status_label: {
        "open": "ACTIF",
        "closed": "FERMÉ",
        "unknown": "unknown",
    },
    addresses.expand_street_type: {" bd ": "BOULEVARD", "ZZ": "ZZ", " ": "", None: None}
    | {word: word for word in addresses.STREET_TYPES.values()},
    dates.parse_date: {
        "1901-07-01": date(1901, 7, 1),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
    }
    | dict.fromkeys(
        [
            "1677-09-21",
            "2020-02-30",
            "05/03/2001",
            "0001-01-01",
            "2001-1-5",
            " 2001-01-05",
            None,
        ]
    ),
}


def apply_column_function(spark, function, values):
    df = create_local_df(
        spark, [(value,) for value in values], "value string"
    ).repartition(2)
    return dict(map(tuple, df.select("value", function("value")).collect()))


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply_column_function(spark, function, CASES[function]) == CASES[function]


def test_tidy_normalizes_all_unicode_whitespace_in_any_position(spark):
    # Python also treats the four information separators as whitespace, but Unicode doesn't.
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if c.isspace() and not "\x1c" <= c <= "\x1f"
    ]
    boundary_chars = {
        chr(ord(space) + offset) for space in spaces for offset in (-1, 0, 1)
    }
    templates = ("{}", "{}é", "é{}", "a{}b", "a {}b", "a{} b")
    texts = [
        template.format(character)
        for template in templates
        for character in boundary_chars
    ]
    texts += ["", "ab " * 100_000, "ab " * 100_000 + "c"]
    expected = {
        value: re.sub(f"[{''.join(spaces)}]+", " ", value).strip(" ").upper() or None
        for value in texts
    }
    assert apply_column_function(spark, text.tidy, texts) == expected


def test_zero_pad_does_not_truncate(spark):
    expected = {"7": "07", "": "00", "975": "975", None: None}
    assert (
        apply_column_function(spark, lambda value: text.zero_pad(value, 2), expected)
        == expected
    )


def test_terms_match_unicode_decomposition_in_every_script(spark):
    # Use only characters stable since Unicode 3.2, as the JVM and Python may use different Unicode versions.
    def is_stable_character(character):
        category = unicodedata.category(character)
        is_assigned = all(
            unicodedata.ucd_3_2_0.category(c) != "Cn"
            for c in character + character.lower()
        )
        return (
            is_assigned
            and category[0] != "C"
            and category == unicodedata.ucd_3_2_0.category(character)
        )

    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if is_stable_character(c) and not "가" <= c <= "힣"
    ]
    texts = [
        "x".join(characters[start : start + 20])
        for start in range(0, len(characters), 20)
    ]
    assert apply_column_function(spark, text.terms, texts) == {
        value: reference_terms(value) for value in texts
    }


def test_coordinates_must_be_in_range(spark):
    points = [
        (90.0, 180.0),
        (-90.0, -180.0),
        (90.1, 0.0),
        (0.0, -180.1),
        (float("nan"), 0.0),
        (None, 0.0),
    ]
    valid_df = create_local_df(spark, points, "lat float, lon float").filter(
        geo.has_valid_coordinates("lat", "lon")
    )
    assert [tuple(row) for row in valid_df.collect()] == points[:2]


def test_distances(spark):
    pairs = [
        (0.0, 0.0, 0.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 30.0, -12.0, -150.0),
        (None, 0.0, 0.0, 0.0),
    ]
    df = create_local_df(spark, pairs, "a float, b float, c float, d float").select(
        geo.distance_m(*"abcd")
    )
    assert [row[0] for row in df.collect()] == [
        0,
        pytest.approx(111_194.9266),
        pytest.approx(20_015_086.8),
        None,
    ]
