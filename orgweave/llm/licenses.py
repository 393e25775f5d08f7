"""License detection in documents, using templates compiled into word-level automata."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from orgweave.llm.batches import annotate, text_bytes
from orgweave.llm.license_templates import TEMPLATES
from orgweave.llm.words import PUNCTUATION_SPLIT_TABLE

ANY_WORD = None
START_STATE = 0


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES
) -> DataFrame:
    """Add `n_words`, the license template `matches`, and `coverage`, the fraction of words inside a match.

    Each match has a `label` and a zero-based word range [`start`, `end`). Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased, so matching ignores case, punctuation and comment markers.
    All templates that match at the same position are listed, sorted by start, end and label.

    Null or empty text yields no words, no matches and coverage 0. Long texts are not truncated. Rows are scanned
    independently, so duplicate rows and null ids are preserved. Existing columns are kept unless they share a name
    with one of the three output columns. Empty input yields an empty result.
    """
    automata = {
        label: TemplateAutomaton(template) for label, template in templates.items()
    }
    output_schema = "n_words long, matches array<struct<start: long, end: long, label: string>>, coverage double"
    return annotate(
        docs, [text_bytes()], output_schema, lambda: partial(_scan_texts, automata)
    )


def split_words(text: bytes) -> list[bytes]:
    return text.translate(PUNCTUATION_SPLIT_TABLE).split()


class TemplateAutomaton:
    """A license template compiled into an NFA with one state per word. The markup is based on SPDX's.

    - `<<beginOptional>>...<<endOptional>>` marks a block that can be omitted as a whole. Blocks can be nested.
    - `<<var;name="...";match=".{m,n}">>` matches any m to n words.
    - `<<var;name="...";match=".{m,}">>` matches m or more words between mandatory text. To avoid merging two
      licenses, it never extends past the end of its match or across a repeat of the first mandatory passage.
    - `<<var;name="...";match="one wording|another">>` matches one of the alternatives.
    - All other text is mandatory and must match word for word.
    """

    def __init__(self, template: str):
        self.mandatory: set[bytes] = set()
        self._moves: list[dict[bytes | None, list[int]]] = [defaultdict(list)]
        self._opening: set[int] = set()
        self._loops: set[int] = set()
        end_states, optional_stack = {START_STATE}, []
        for index, part in enumerate(re.split(r"<<(.*?)>>", template, flags=re.DOTALL)):
            if index % 2 == 0:
                end_states = self._chain(end_states, split_words(part.encode()))
                self.mandatory.update(
                    () if optional_stack else split_words(part.encode())
                )
                if self.mandatory and not self._opening:
                    self._opening = end_states
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif var_match := re.fullmatch(r'var;.*match="(.*)"', part, re.DOTALL):
                end_states = self._replaceable(end_states, var_match[1])
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack or START_STATE in end_states:
            raise ValueError(
                "a template must close its optional regions and require at least one word"
            )
        if any(
            state in end_states or not self._opening or state < min(self._opening)
            for state in self._loops
        ):
            raise ValueError(
                "an open-ended region must stand between mandatory wording"
            )
        self._accepting = end_states

    def _chain(self, states: set[int], words: Iterable[bytes | None]) -> set[int]:
        """Append a chain of word transitions to the given states and return the new end states."""
        for word in words:
            for state in states:
                self._moves[state][word].append(len(self._moves))
            states = {len(self._moves)}
            self._moves.append(defaultdict(list))
        return states

    def _replaceable(self, states: set[int], pattern: str) -> set[int]:
        if not (quantifier := re.fullmatch(r"\.\{(\d+),(\d*)\}", pattern)):
            if re.search(r"[*+?{\[(\\]", pattern):
                raise ValueError(
                    f"{pattern!r} is neither a number of words nor a choice of wordings"
                )
            return set().union(
                *(
                    self._chain(states, split_words(choice.encode()))
                    for choice in pattern.split("|")
                )
            )
        end_states = tail_states = self._chain(states, [ANY_WORD] * int(quantifier[1]))
        if not quantifier[2]:
            (loop_state,) = self._chain(tail_states, [ANY_WORD])
            self._moves[loop_state][ANY_WORD].append(loop_state)
            self._loops.add(loop_state)
            return end_states | {loop_state}
        for _ in range(int(quantifier[2]) - int(quantifier[1])):
            tail_states = self._chain(tail_states, [ANY_WORD])
            end_states = end_states | tail_states
        return end_states

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Find the (start, end) span of each match in a single pass, matching optional text greedily."""
        start_transitions = self._moves[START_STATE]
        active = {}
        match_ends = {}
        starts_with_wildcard = ANY_WORD in start_transitions
        for position, word in enumerate(words):
            if active or starts_with_wildcard or word in start_transitions:
                # Active states are ordered by start position, so the earliest start takes precedence for each state.
                previous = active | {START_STATE: position}
                active = {}
                for state, start in previous.items():
                    for next_state in (
                        *self._moves[state].get(word, ()),
                        *self._moves[state].get(ANY_WORD, ()),
                    ):
                        active.setdefault(next_state, start)
                for state in self._accepting.intersection(active):
                    match_ends[active[state]] = position + 1
                for state in self._loops.intersection(active):
                    if active[state] in match_ends or not self._opening.isdisjoint(
                        active
                    ):
                        del active[state]
        return sorted(match_ends.items())


def _scan_texts(
    automata: Mapping[str, TemplateAutomaton], texts: pa.Array
) -> list[tuple]:
    required_words = set().union(
        *(automaton.mandatory for automaton in automata.values())
    )
    rows = []
    for text in texts.to_pylist():
        words = split_words(text)
        present_words = required_words.intersection(words)
        matches = sorted(
            (start, end, label)
            for label, automaton in automata.items()
            if automaton.mandatory <= present_words
            for start, end in automaton.matches(words)
        )
        num_covered = max_end = 0
        for start, end, _ in matches:
            num_covered = num_covered + max(end - max(start, max_end), 0)
            max_end = max(end, max_end)
        rows.append((len(words), matches, num_covered / max(len(words), 1)))
    return list(zip(*rows, strict=True))
