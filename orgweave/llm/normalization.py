"""SentencePiece text normalization with byte-level alignment to the source text."""

import re
from collections.abc import Iterator, Sequence

import numpy as np

SPACE_MARK = "▁".encode()


class CharacterMap:
    """A model's compiled replacement rules, stored as a size header, a double-array trie and the replacements."""

    def __init__(self, compiled_map: bytes):
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each unit in the Darts-clone format.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 > 0
        self._jumps = units >> 10 << ((units & 0x200) >> 6)
        self._replacements = compiled_map[4 + trie_size :]

    def longest_rules(self, source: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each matching offset to its longest rule's (length, replacement), using a vectorized trie traversal."""
        rules = {}
        if not len(self._labels):
            return rules
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        length = 0
        nodes = np.full(len(starts), self._jumps[0])
        while len(starts := starts[starts + length < len(source)]):
            keys = source[starts + length]
            nodes = nodes[: len(starts)] ^ keys
            has_transition = self._labels[nodes] == keys
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            length = length + 1
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._jumps[nodes]
            for start, pos in zip(
                starts[is_terminal].tolist(),
                self._values[nodes[is_terminal]].tolist(),
                strict=True,
            ):
                rules[start] = (
                    length,
                    self._replacements[pos : self._replacements.index(0, pos)],
                )
        return rules


class Normalizer:
    """Applies a character map, skipping `protected` symbols, followed by the model's whitespace rules."""

    def __init__(
        self,
        compiled_map: bytes,
        protected: Sequence[bytes],
        leading_space: bool,
        squeeze_spaces: bool,
    ):
        self._map = CharacterMap(compiled_map)
        self._leading_space = leading_space
        self._squeeze_spaces = squeeze_spaces
        symbol_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%s))" % symbol_pattern) if protected else None
        )

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and its alignment: the source offset of each byte, plus the end offset.

        Space marks become plain spaces. All bytes of a character or replacement map to its start offset in the source.
        """
        source = np.frombuffer(text, np.uint8)
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        if not text.isascii():
            offsets[:-1] *= source & 0xC0 != 0x80
            offsets = np.maximum.accumulate(offsets)
        if rules := list(self._rules(text, source)):
            parts = []
            widths = np.ones(len(offsets), np.int64)
            cursor = 0
            for start, end, replacement in rules:
                parts += text[cursor:start], replacement
                widths[start], widths[start + 1 : end], cursor = (
                    len(replacement),
                    0,
                    end,
                )
            text, offsets = b"".join([*parts, text[cursor:]]), np.repeat(
                offsets, widths
            )
        if self._squeeze_spaces:
            text, offsets = _delete_bytes(
                text, offsets, _find_extra_spaces(text, offsets)
            )
        if self._leading_space and len(source):
            text, offsets = b" " + text, np.concatenate([offsets[:1], offsets])
        if SPACE_MARK in text:
            marks = np.array([match.start() for match in re.finditer(SPACE_MARK, text)])
            text, offsets = _delete_bytes(
                text.replace(SPACE_MARK, b"   "),
                offsets,
                np.append(marks + 1, marks + 2),
            )
        if self._squeeze_spaces:
            text = text.rstrip(b" ")
        return text, offsets[: len(text) + 1]

    def _rules(
        self, text: bytes, source: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, replacement) for each non-overlapping, leftmost-longest rule match."""
        rules, cursor = self._map.longest_rules(source), 0
        if rules and self._protected:
            rules |= {
                match.start(): (len(match[1]), match[1])
                for match in self._protected.finditer(text)
            }
        for start, (length, replacement) in sorted(rules.items()):
            if start >= cursor:
                cursor = start + length
                yield start, cursor, replacement


def _find_extra_spaces(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of leading and repeated spaces, except those after a non-space in the same replacement."""
    is_space = np.frombuffer(text, np.uint8) == 32
    indices = np.arange(len(text))
    last_non_space = np.maximum.accumulate(np.where(is_space, -1, indices))
    is_repeated = (last_non_space < indices - 1) & (
        offsets[last_non_space] != offsets[:-1]
    )
    return np.flatnonzero((last_non_space < 0) | is_repeated)


def _delete_bytes(
    text: bytes, offsets: np.ndarray, indices: np.ndarray
) -> tuple[bytes, np.ndarray]:
    return np.delete(np.frombuffer(text, np.uint8), indices).tobytes(), np.delete(
        offsets, indices
    )
