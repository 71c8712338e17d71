"""License detection: compiles templates with optional regions and placeholders into one word-level automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, lit

from stockalign.llm.columns import text_or_empty, expand_struct
from stockalign.llm.license_templates import TEMPLATES, Template
from stockalign.llm.workers import row_udf

_SCAN_SCHEMA = """n_words long,
    licenses array<struct<template: string, label: string, first_word: long, end_word: long, exact_words: long>>"""

# Number of exactly matched words that gives a score of 0.5.
_HALF_SCORE_WORDS = 2

_MARKUP = re.compile(r"(\[|\]|\{[^{}]*\})")
_REPLACEABLE = re.compile(r"\{\w+:([1-9]\d*)(?::(.+))?\}")
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_col: str = "text"
) -> DataFrame:
    """Find all license template matches in each text, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Adds ``n_words``, ``licenses`` and ``score``. ``licenses`` lists the matches sorted by position,
    then template, each with its label, zero-based range [``first_word``, ``end_word``) and number of
    exactly matched words. ``score`` is 0 with no match and approaches 1 as more words match exactly.

    Optional regions are matched when present. Matches may overlap, but a match contained in another
    of the same template is dropped. Null and empty texts have no words or matches, duplicate rows get
    identical results, and runtime is linear in text length. Invalid markup raises ``ValueError``.
    """
    scan_udf = row_udf(
        docs.sparkSession, TemplateAutomaton(templates).scan, _SCAN_SCHEMA
    )
    scanned = expand_struct(docs, scan_udf(text_or_empty(text_col).cast("binary")))
    exact_words = coalesce(array_max("licenses.exact_words"), lit(0))
    return scanned.withColumn("score", exact_words / (exact_words + _HALF_SCORE_WORDS))


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class _State:
    """An NFA state that matches a literal word or a pattern, accepts a template, or has only epsilon transitions."""

    word: bytes | None = None
    pattern: re.Pattern[bytes] | None = None
    accepts: Template | None = None
    skips: list[int] = field(default_factory=list)

    def reads(self, word: bytes) -> bool:
        """Return whether the word triggers a transition to the next state."""
        return word == self.word or (
            self.pattern is not None and self.pattern.fullmatch(word) is not None
        )


class TemplateAutomaton:
    """A word-level nondeterministic finite automaton (NFA) that matches all the given templates."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._states: list[_State] = []
        start_ids = [self._compile(template) for template in templates]
        self._reach: list[tuple[int, ...]] = [()] * len(self._states)
        for state_id, state in reversed(list(enumerate(self._states))):
            self._reach[state_id] = tuple(
                {target for next_id in state.skips for target in self._reach[next_id]}
            ) or (state_id,)

        self._first = [
            state_id for start_id in start_ids for state_id in self._reach[start_id]
        ]
        initial_states = [self._states[state_id] for state_id in self._first]
        if empty_templates := [
            state.accepts.name for state in initial_states if state.accepts
        ]:
            raise ValueError(f"templates without mandatory wording: {empty_templates}")
        start_patterns = {
            state.pattern.pattern if state.pattern else re.escape(state.word)
            for state in initial_states
        }
        self._opener = re.compile(b"|".join(sorted(start_patterns)))

    def _compile(self, template: Template) -> int:
        """Append the template's states and return the ID of its start state."""
        states = self._states
        start_id = len(self._states)
        region_stack = []

        def open_region() -> None:
            states.append(_State(skips=[len(states) + 1]))
            region_stack.append(states[-1])

        def close_region() -> None:
            region_stack.pop().skips.append(len(states))

        for part in _MARKUP.split(template.markup):
            if part == "[":
                open_region()
            elif part == "]" and region_stack:
                close_region()
            elif placeholder := _REPLACEABLE.fullmatch(part):
                num_optional = int(placeholder[1]) - 1
                pattern = re.compile((placeholder[2] or ".+").encode())
                states.append(_State(pattern=pattern))
                for _ in range(num_optional):
                    open_region()
                    states.append(_State(pattern=pattern))
                for _ in range(num_optional):
                    close_region()
            elif set(part) & set("]{}"):
                raise ValueError(f"template {template.name}: cannot read {part!r}")
            else:
                states.extend(_State(word=word) for word in _split_words(part.encode()))
        if region_stack:
            raise ValueError(
                f"template {template.name}: an optional region is not closed"
            )
        states.append(_State(accepts=template))
        return start_id

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return a UTF-8 text's word count and matches, excluding any contained in another of the same template."""
        words = _split_words(text)
        matches = []
        max_end_by_template = {}
        for start, end, exact_words, template in sorted(
            self._accepted(words), key=lambda m: (m[0], m[3], -m[1])
        ):
            if end > max_end_by_template.get(template, 0):
                max_end_by_template[template] = end
                matches.append((template.name, template.label, start, end, exact_words))
        return len(words), matches

    def _accepted(self, words: list[bytes]) -> Iterator[tuple[int, int, int, Template]]:
        """Yield matches by running the NFA from every possible start word. Template length bounds each run."""
        start_words = set(filter(self._opener.fullmatch, set(words)))
        for start in (
            [pos for pos, word in enumerate(words) if word in start_words]
            if start_words
            else ()
        ):
            active_states, pos = dict.fromkeys(self._first, 0), start
            while active_states and pos < len(words):
                active_states, pos = self._step(active_states, words[pos]), pos + 1
                for state_id, exact_words in active_states.items():
                    if template := self._states[state_id].accepts:
                        yield start, pos, exact_words, template

    def _step(self, active_states: dict[int, int], word: bytes) -> dict[int, int]:
        next_states: dict[int, int] = {}
        for state_id, exact_words in active_states.items():
            state = self._states[state_id]
            if state.reads(word):
                for next_id in self._reach[state_id + 1]:
                    next_states[next_id] = max(
                        next_states.get(next_id, 0),
                        exact_words + (state.word is not None),
                    )
        return next_states
