"""Token counts that are updated incrementally after edits, without re-encoding the full text.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. A document can therefore be
split into *segments* of whole pre-tokens, with their character and token counts stored in a segment tree. Each edit
looks up the affected segments in the tree, re-encodes only those, and updates the sums in their ancestors.
"""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.batches import annotate, text_or_empty
from orgweave.llm.tokenizer_files import broadcast_tokenizer_file

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# GPT-2-style pre-tokenization. Long whitespace runs are consumed in chunks, which doesn't affect the matches:
# the regex engine saves a backtracking state per step, and its stack is limited to a million entries.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:(?>\s{64}){64})*\s+(?!\S)|\s+"""
# Pre-token boundaries that depend only on the two adjacent characters: the start of a whitespace run, and
# ASCII or East Asian punctuation after a letter or digit.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]")
SEGMENT_CHARS = 128
TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add `n_tokens`, the text's token count for a tiktoken rank file, and the `tree` used by `apply_edits`.

    Null or empty text has 0 tokens, and special tokens are encoded as ordinary text. A long span with no safe
    boundary stays in one segment. Rows are processed independently, so duplicates and null ids are preserved.
    Existing `n_tokens` and `tree` columns are overwritten; others are unchanged. Empty input gives empty output.
    """
    ranks = broadcast_tokenizer_file(docs.sparkSession, ranks_path, DEFAULT_RANKS)

    def count_batch(segmenter: Callable, texts: pa.Array) -> tuple[list, list]:
        trees = [SegmentTree.over(list(segmenter(text))) for text in texts.to_pylist()]
        return [tree.tokens[1] for tree in trees], [
            (tree.chars, tree.tokens) for tree in trees
        ]

    output_schema = f"n_tokens long, tree {TREE_SCHEMA}"
    return annotate(
        docs,
        [text_or_empty()],
        output_schema,
        lambda: partial(count_batch, make_segmenter(ranks.value, segment_chars)),
    )


def apply_edits(
    docs: DataFrame, ranks_path: str | None = None, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Apply each row's `edits` to its `text`, and update `tree` and `n_tokens`.

    An edit replaces `length` characters at the zero-based offset `start` with `replacement`. Edits are applied in
    array order, each to the result of the previous one, so they may overlap or share a start.
    `reencoded_chars` is the number of characters re-encoded. The result can be stored and edited again.

    Ranges are clamped to the text, and null text is treated as empty. A null array, null edit or null start is a
    no-op; a null length is 0 and a null replacement is empty. The tree is rebuilt if it is null or doesn't match
    the text's length. Rows and other columns are handled as in `count_tokens`.
    """
    ranks = broadcast_tokenizer_file(docs.sparkSession, ranks_path, DEFAULT_RANKS)

    def edit_batch(segmenter: Callable, *columns: pa.Array) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return list(
            zip(*(_apply_text_edits(segmenter, *row) for row in rows), strict=True)
        )

    return annotate(
        docs,
        [text_or_empty(), F.col("tree"), F.col("edits")],
        f"text string, n_tokens long, tree {TREE_SCHEMA}, reencoded_chars long",
        lambda: partial(edit_batch, make_segmenter(ranks.value, segment_chars)),
    )


def build_encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.strip().splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=merges, special_tokens={}
    )


def make_segmenter(
    ranks: bytes, segment_chars: int
) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Return a function that splits text at safe boundaries and yields each segment's character and token counts."""
    encode = build_encoding(ranks).encode_ordinary

    def segment_text(text: str) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(text):
            # Keep a short remainder in the last segment, so a small insertion doesn't need a new leaf.
            boundary = SAFE_BOUNDARY.search(
                text, start + max(segment_chars, 1), len(text) - segment_chars
            )
            end = boundary.start() if boundary else len(text)
            yield end - start, len(encode(text[start:end]))
            start = end

    return segment_text


class SegmentTree:
    """Character and token sums over segments. Node 1 is the root; node i has children 2i and 2i + 1. Leaves may be 0."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, segments: Sequence[tuple[int, int]]) -> "SegmentTree":
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls([0] * (2 * num_leaves), [0] * (2 * num_leaves))
        tree.replace(num_leaves, 2 * num_leaves - 1, segments)
        return tree

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing a character offset and its segment's start. Empty text maps to the last leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if start + self.chars[node] <= offset:
                start, node = start + self.chars[node], node + 1
        return node, start

    def replace(
        self, first: int, last: int, segments: Sequence[tuple[int, int]]
    ) -> None:
        """Replace leaves `first` through `last` with `segments`, rebuilding the tree if they don't fit."""
        free_slots = last - first + 1 - len(segments)
        if free_slots < 0:
            nodes = list(zip(self.chars, self.tokens, strict=True))
            leaves = [*nodes[len(nodes) // 2 : first], *segments, *nodes[last + 1 :]]
            rebuilt = self.over([leaf for leaf in leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(
            *segments, *[(0, 0)] * free_slots, strict=True
        )
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _apply_text_edits(
    segmenter: Callable, text: str, stored_tree: dict | None, edits: list | None
) -> tuple[str, int, tuple, int]:
    if (
        stored_tree
        and stored_tree["chars"]
        and stored_tree["tokens"]
        and stored_tree["chars"][1] == len(text)
    ):
        tree = SegmentTree(**stored_tree)
        reencoded_chars = 0
    else:
        tree = SegmentTree.over(list(segmenter(text)))
        reencoded_chars = len(text)
    for edit in edits or ():
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        # Include one unchanged character on each side so that the region's boundaries remain safe.
        first_leaf, region_start = tree.locate(max(start - 1, 0))
        last_leaf, region_end = tree.locate(max(min(end, len(text) - 1), 0))
        region_end += tree.chars[last_leaf]
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        tree.replace(first_leaf, last_leaf, list(segmenter(region)))
        text = text[:region_start] + region + text[region_end:]
        reencoded_chars = reencoded_chars + len(region)
    return text, tree.tokens[1], (tree.chars, tree.tokens), reencoded_chars
