"""Small test corpora. All texts, including the junk and malformed ones, are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "One two",
    "12 345 !?",
    "ÉTÉ İstanbul ſ K ΣΊΣΥΦΟΣ straße",
    "no break line\u0085next\x1cfield\x00nul",
    "漢字だけの文。句読点、そして한국어",
    "𝄞 👩‍👩‍👧 é � ▁marked▁ <s> <unk> <|endoftext|>",
    "  two  spaces,   three\n\n\nbreaks  ",
    "it's I'll 're 'r' ''s",
    "x" * 700,
]

# Syllables and function words for three synthetic languages.
LANGUAGES = {
    "aa": ("th er on an ing ly ble st", "the of and to in a is"),
    "bb": ("é eau ou ier ment ç oi aux", "le la de et un du"),
    "cc": ("sch ung keit ä ö ge ver pf", "der die und zu im den"),
}

# Sentences in scripts that none of the synthetic languages use.
FOREIGN_TEXTS = {
    "el": "Το μικρό καράβι έφυγε νωρίς το πρωί από το λιμάνι.",
    "ja": "小さな船は朝早く港を出ました。",
    "ru": "Маленький корабль рано утром вышел из порта.",
}


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables, function_words = (part.split() for part in LANGUAGES[lang])
    sentences = []
    while num_words > 0:
        length = min(rng.randint(4, 16), num_words)
        sentence = (
            (
                rng.choice(function_words)
                if rng.random() < 0.4
                else "".join(rng.choices(syllables, k=3))
            )
            for _ in range(length)
        )
        sentences.append(" ".join(sentence).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def generate_junk(rng: random.Random, variant: int) -> str:
    words = generate_prose(rng, rng.randint(60, 200)).split()
    return [
        " ".join(word + rng.choice("#%&*$") * 3 for word in words),
        "!! ".join(words[:25] * 6).upper(),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:8] for _ in range(20)),
    ][variant % 4]


def make_edge_case_rows(long_text_words: int = 120_000) -> list[tuple]:
    """Build rows covering the edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(random.Random(1), long_text_words)], 1000
        )
    )
    return [
        *rows,
        rows[7],
        (1005, "another text under a used id"),
        (None, "a text without an id"),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id long, text string")


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add placeholder columns with the given space-separated names, plus a few that may collide or need quoting."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in [*column_names.split(), "_route", "row", "a.b c"]
        ),
    )


def write_data_folder(data_dir: Path, **tables: Sequence[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(list(rows)), data_dir / f"{name}.parquet")
    return str(data_dir)


def split_alphanumeric(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def split_on_whitespace(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def digest(values: Iterable) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return components
