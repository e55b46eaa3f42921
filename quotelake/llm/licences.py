"""Detect licence names and notices in texts, including edited or truncated notices.

All templates are indexed by word in one generalised suffix automaton. A single pass over a text gives the longest run
of template words ending at each position. Runs that reach the minimum length are mapped back to their template
positions, and runs that appear in the same order in both the text and a template are chained into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from quotelake.llm.licence_texts import LICENCE_NAMES, LICENCE_NOTICES
from quotelake.llm.suffix_automaton import SuffixAutomaton
from quotelake.llm.texts import ALPHANUMERIC, Words, make_text_udf

_SPAN_POSITION_FIELDS = ("first_word", "last_word", "template_first", "template_last")
_MENTION_TYPE = pa.struct({"label": pa.string(), "first_word": pa.int64()})
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        **dict.fromkeys(_SPAN_POSITION_FIELDS, pa.int64()),
        "coverage": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class MatchChain(NamedTuple):
    """A chain of matching runs, with its bounds in the text and template and the number of template words covered."""

    first_word: int
    last_word: int
    template_first: int
    template_last: int
    covered: int

    def followed_by(self, run: MatchChain, max_gap: int) -> MatchChain | None:
        """Return this chain extended by ``run``, or None if the run is out of order or the gap exceeds ``max_gap``."""
        advance = min(
            run.last_word - self.last_word, run.template_last - self.template_last
        )
        gap = (
            max(
                run.first_word - self.last_word, run.template_first - self.template_last
            )
            - 1
        )
        if advance <= 0 or gap > max_gap or run.template_first <= self.template_first:
            return None
        covered = self.covered + min(run.covered, advance)
        return self._replace(
            last_word=run.last_word, template_last=run.template_last, covered=covered
        )

    def fit(self) -> int:
        """Return the alignment score: words covered, minus a gap penalty of two per skipped word in the text."""
        return self.covered - 2 * (self.last_word - self.first_word + 1 - self.covered)


class LicenceScanner:
    """Match licence ``names`` exactly and ``notices`` approximately. Both are given as (label, text) pairs.

    A notice matches if runs of at least ``min_run`` words, up to ``max_gap`` words apart, cover ``min_coverage`` of it.
    """

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = LICENCE_NAMES,
        notices: Sequence[tuple[str, str]] = LICENCE_NOTICES,
        *,
        min_run: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.8,
    ):
        self._min_run = min_run
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = Words([text.encode() for _, text in (*names, *notices)], ALPHANUMERIC)
        if min_run < 1 or not len(words.counts) or not words.counts.all():
            raise ValueError(
                "there must be a template, and every template and run needs a word"
            )
        self._vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
        templates = [part.tolist() for part in np.split(tokens, words.offsets[1:-1])]
        template_info = [
            (label, len(template))
            for (label, _), template in zip((*names, *notices), templates)
        ]
        self._names = template_info[: len(names)]
        self._notices = template_info[len(names) :]
        self._automaton = SuffixAutomaton(templates)
        self._names_ending = self._automaton.endings(templates[: len(names)])
        self._notice_places = self._automaton.occurrences(
            templates[len(names) :], min_run
        )

    def scan(self, text: Column | str) -> Column:
        """Scan the full text and return a struct of findings, with zero-based word positions.

        - ``n_words``: words are runs of ASCII letters, digits and non-ASCII characters; ASCII letters are lower-cased.
        - ``mentions``: the ``label`` and ``first_word`` of every occurrence of a name.
        - ``spans``: each matched notice's ``label``, first and last word in the text and in the template, and
          ``coverage``. Among overlapping spans the highest-scoring one is kept, with ties broken by label.

        Null and empty texts have no words, mentions or spans. The result depends only on the text.
        """
        return make_text_udf(self._scan_slice, _FINDINGS_TYPE)(text)

    def _scan_slice(self, texts: list[bytes]) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        tokens = np.minimum(
            np.searchsorted(self._vocabulary, hashes), len(self._vocabulary) - 1
        )
        in_vocab_indices = np.flatnonzero(self._vocabulary[tokens] == hashes)
        indices_by_text = np.split(
            in_vocab_indices, np.searchsorted(in_vocab_indices, words.offsets[1:-1])
        )
        findings = []
        for start, n_words, indices in zip(
            words.offsets, words.counts.tolist(), indices_by_text
        ):
            mentions, matches = self._stream(
                zip((indices - start).tolist(), tokens[indices].tolist())
            )
            findings.append((n_words, mentions, self._spans(matches)))
        return pa.array(findings, _FINDINGS_TYPE)

    def _stream(
        self, tokens: Iterable[tuple[int, int]]
    ) -> tuple[list[tuple], list[tuple[int, int, int]]]:
        """Return a text's name mentions, and its matching statistics for matches of at least ``min_run`` words."""
        mentions, matches = [], []
        for position, length, state in self._automaton.matching_statistics(tokens):
            for name_id in self._names_ending[state]:
                label, name_length = self._names[name_id]
                if length >= name_length:
                    mentions.append((label, position - name_length + 1))
            if length >= self._min_run:
                matches.append((position, length, state))
        return mentions, matches

    def _runs_by_notice(
        self, matches: list[tuple[int, int, int]]
    ) -> dict[int, list[MatchChain]]:
        """Return the maximal matching runs per notice, including those nested in a longer match with another."""
        runs = defaultdict(dict)
        for position, max_length, state in matches:
            lengths = {}
            for suffix, length in self._automaton.suffixes(
                state, max_length, self._min_run
            ):
                for occurrence in self._notice_places.get(suffix, ()):
                    lengths.setdefault(occurrence, length)
            for (notice_id, end), length in lengths.items():
                run = MatchChain(
                    position - length + 1, position, end - length + 1, end, length
                )
                runs[notice_id][run.first_word, run.template_first] = run
        return {
            notice_id: sorted(notice_runs.values())
            for notice_id, notice_runs in runs.items()
        }

    def _spans(self, matches: list[tuple[int, int, int]]) -> list[tuple]:
        candidates = []
        for notice_id, runs in self._runs_by_notice(matches).items():
            label, notice_length = self._notices[notice_id]
            candidates += [
                (label, chain, chain.covered / notice_length)
                for chain in _chain_runs(runs, self._max_gap)
            ]
        spans, used_positions = [], set()
        for label, chain, coverage in sorted(
            candidates, key=lambda span: (-span[1].fit(), -span[2], span[0])
        ):
            positions = range(chain.first_word, chain.last_word + 1)
            if coverage >= self._min_coverage and used_positions.isdisjoint(positions):
                spans.append((label, *chain[: len(_SPAN_POSITION_FIELDS)], coverage))
                used_positions.update(positions)
        return sorted(spans, key=lambda span: span[1])


def _chain_runs(runs: list[MatchChain], max_gap: int) -> list[MatchChain]:
    """Chain runs greedily in text order: extend the active chain that maximises coverage, or start a new one."""
    finished, active = [], []
    for run in runs:
        cutoff = run.first_word - max_gap - 1
        finished += [chain for chain in active if chain.last_word < cutoff]
        active = [chain for chain in active if chain.last_word >= cutoff]
        candidates = [
            extended
            for chain in active
            if (extended := chain.followed_by(run, max_gap))
        ]
        # Keep the unextended chain active, since this run may be a phrase that recurs later in the template.
        active.append(max([run, *candidates], key=lambda chain: chain.covered))
    return finished + active
