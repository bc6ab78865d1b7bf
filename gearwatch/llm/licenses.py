"""Detection of licence texts and notices in documents.

All templates are indexed in one word-level suffix automaton. Scanning a document yields its maximal
matches, and matches that are consecutive in both the document and the template are chained into
spans. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gearwatch.llm.ragged import sizes_to_segment_ids, concat_ranges, find_run_offsets
from gearwatch.llm.suffix_automaton import Match, SuffixAutomaton
from gearwatch.llm.texts import apply_text_kernel, split_words

_SEPARATORS = bytes(
    byte for byte in range(128) if not re.match(rb"[0-9a-z]", bytes([byte]))
)
_LICENSE_TEXTS_DIR = Path(__file__).parent / "license_texts"

# Phrases that name a licence, mapped to its label.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
}

# SPDX identifiers, without suffixes such as "-only", mapped to their labels.
SPDX_TAGS = {
    "AGPL": "agpl",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd-2",
    "BSD-3-Clause": "bsd-3",
    "CC0-1.0": "cc0",
    "GFDL": "gfdl",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL-1.1": "mpl-1",
    "MPL-2.0": "mpl-2",
}

# Phrases that distinguish a standard header from others with the same boilerplate.
_REQUIRED_PHRASES = {
    "agpl.txt": ("affero general public license",),
    "apache-2.txt": ("apache license version 2",),
    "gpl-2.txt": ("the gnu general public license", "version 2 of"),
    "gpl-3.txt": ("the gnu general public license", "version 3 of"),
    "lgpl.txt": ("lesser general public license",),
    "mpl-2.txt": ("mozilla public license v 2",),
}

_SPAN_FIELDS = {
    "template": pa.string(),
    "label": pa.string(),
    "first_word": pa.int64(),
    "end_word": pa.int64(),
    "template_start": pa.int64(),
    "template_end": pa.int64(),
    "coverage": pa.float64(),
    "confidence": pa.float64(),
}
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)


class LicenseTemplate(NamedTuple):
    """Reference text for a licence. An ``exact`` template must match in full, with no gaps.

    Other templates must match all their ``marks``, which are required phrases from the text.
    ``weight`` is the confidence that the licence applies given a full match.
    """

    name: str
    label: str
    text: str
    exact: bool = False
    marks: Sequence[str] = ()
    weight: float = 1.0


class _MatchChain(NamedTuple):
    template: int
    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def load_standard_templates() -> list[LicenseTemplate]:
    """Load templates for ``NOTICES``, ``SPDX_TAGS``, and common licence texts and headers."""
    tags = {
        f"SPDX-License-Identifier: {name}": label for name, label in SPDX_TAGS.items()
    }
    return [
        *(
            LicenseTemplate(text, label, text, exact=True, weight=0.5)
            for text, label in NOTICES.items()
        ),
        *(
            LicenseTemplate(text, label, text, exact=True, weight=0.9)
            for text, label in tags.items()
        ),
        *map(_load_template, sorted(_LICENSE_TEXTS_DIR.glob("*.txt"))),
    ]


def _load_template(file: Path) -> LicenseTemplate:
    label = file.name.partition(".")[0]
    text = file.read_text(encoding="utf-8")
    return LicenseTemplate(
        file.name, label, text, marks=_REQUIRED_PHRASES.get(file.name, ())
    )


def find_license_spans(
    text: Column | str,
    templates: Sequence[LicenseTemplate] | None = None,
    min_match: int = 4,
    max_gap: int = 40,
    min_coverage: float = 0.6,
) -> Column:
    """Return a struct of ``n_words`` and the ``spans`` where the text matches a template.

    Matches of at least ``min_match`` words form a span if they cover ``min_coverage`` of the
    template, with gaps of at most ``max_gap`` words or a tenth of the template, whichever is larger.
    Where spans of related licences mostly overlap, the best fit is kept, with ties going to the
    earlier template. Every occurrence of an exact template is reported, even if it overlaps another
    span. Spans are sorted by position, with 0-based word offsets and exclusive ends.

    A span's ``confidence`` is its coverage times its template's weight. It is 0 for a notice inside
    a licence text, since licences reference each other.

    A null or empty text has no words and no spans. Texts are never truncated. Rows are processed
    independently, so duplicate rows, empty tables and extra columns need no special handling.
    """
    templates = load_standard_templates() if templates is None else list(templates)
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    return apply_text_kernel(scanner.scan, _RESULT_TYPE, text)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _place(phrase: str, text: str) -> range:
    """Return the word range of the first occurrence of ``phrase`` in ``text``."""
    phrase_words, text_words = (
        _words(pa.array([value]))[0].to_pylist() for value in (phrase, text)
    )
    for start in range(len(text_words)):
        if text_words[start : start + len(phrase_words)] == phrase_words:
            return range(start, start + len(phrase_words))
    raise ValueError(f"the mark {phrase!r} is not in its template")


class _LicenseScanner:
    def __init__(
        self,
        templates: list[LicenseTemplate],
        min_match: int,
        max_gap: int,
        coverage: float,
    ):
        words, offsets = _words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._sizes = np.diff(offsets).tolist()
        self._shortest = min([min_match, *self._sizes])
        if self._shortest < 1:
            raise ValueError(
                "min_match must be positive, and every template needs a word"
            )
        encoded = words.dictionary_encode()
        tokens = [
            part.tolist()
            for part in np.split(encoded.indices.to_numpy(), offsets[1:-1])
        ]
        self._vocabulary = encoded.dictionary
        self._marks = [
            [_place(phrase, t.text) for phrase in t.marks] for t in templates
        ]
        self._automaton = SuffixAutomaton(tokens, self._shortest)
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = coverage

    def scan(self, texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        text_ids = sizes_to_segment_ids(np.diff(offsets))

        # Out-of-vocabulary words reset the automaton, so skip short runs between them.
        run_offsets = find_run_offsets(tokens < 0, text_ids)
        is_candidate = (np.diff(run_offsets) >= self._shortest) & (
            tokens[run_offsets[:-1]] >= 0
        )
        sizes = np.diff(run_offsets)[is_candidate] + 1
        positions = concat_ranges(run_offsets[:-1][is_candidate], sizes)
        stream = np.append(tokens, -1)[positions]
        stream[np.cumsum(sizes) - 1] = -1

        matches = [defaultdict(list) for _ in range(len(texts))]
        for match in self._automaton.maximal_matches(stream.tolist()):
            last_pos = positions[match.end - 1]
            end = int(last_pos + 1 - offsets[text_ids[last_pos]])
            matches[text_ids[last_pos]][match.template].append(match._replace(end=end))
        return pa.array(
            list(zip(np.diff(offsets).tolist(), map(self._spans, matches))),
            _RESULT_TYPE,
        )

    def _spans(self, matches: dict[int, list[Match]]) -> list[tuple]:
        notices, chains = [], []
        for template_id, template_matches in matches.items():
            size = self._sizes[template_id]
            if self._templates[template_id].exact:
                notices += [
                    _chain_from_match(match)
                    for match in template_matches
                    if match.length == size
                ]
            else:
                long_matches = [
                    match
                    for match in template_matches
                    if match.length >= min(self._min_match, size)
                ]
                candidates = _build_chains(long_matches, max(self._max_gap, size // 10))
                valid_chains = [
                    c for c in candidates if c.covered >= self._min_coverage * size
                ]
                for phrase_range in self._marks[template_id]:
                    valid_chains = _holding(valid_chains, phrase_range, long_matches)
                chains += valid_chains

        chains.sort(
            key=lambda c: (self._sizes[c.template] - 2 * c.covered, c.template, c.start)
        )
        covered_mask = bytearray(
            max((span.end for span in notices + chains), default=0)
        )
        detections = [
            (chain, False)
            for chain in _suppress_overlapping_chains(chains, covered_mask)
        ]
        detections += [(notice, covered_mask[notice.start]) for notice in notices]
        detections.sort(key=lambda entry: (entry[0].start, entry[0].template))
        return [self._span(*entry) for entry in detections]

    def _span(self, chain: _MatchChain, is_quoted: bool) -> tuple:
        template = self._templates[chain.template]
        coverage = chain.covered / self._sizes[chain.template]
        return (
            *template[:2],
            *chain[1:-1],
            coverage,
            0 if is_quoted else coverage * template.weight,
        )


def _chain_from_match(match: Match) -> _MatchChain:
    template_id, end, template_end, length = match
    return _MatchChain(
        template_id, end - length, end, template_end - length, template_end, length
    )


def _build_chains(matches: list[Match], max_gap: int) -> list[_MatchChain]:
    """Return the best chain ending at each match, given one template's matches sorted by end."""
    chains: list[_MatchChain] = []
    for match in map(_chain_from_match, matches):
        best = match
        for previous in reversed(chains):
            gaps = (
                match.start - previous.end,
                match.template_start - previous.template_end,
            )
            if gaps[0] > max_gap:
                break
            gain = match.covered + min(0, *gaps)
            if (
                gaps[1] <= max_gap
                and gain > 0
                and previous.covered + gain > best.covered
            ):
                ends = {"end": match.end, "template_end": match.template_end}
                best = previous._replace(**ends, covered=previous.covered + gain)
        chains.append(best)
    return chains


def _holding(
    chains: list[_MatchChain], phrase_range: range, matches: list[Match]
) -> list[_MatchChain]:
    """Return the chains containing a match that covers ``phrase_range`` in the template."""
    spans = map(_chain_from_match, matches)
    ends = [
        s.end
        for s in spans
        if s.template_start <= phrase_range.start
        and phrase_range.stop <= s.template_end
    ]
    return [
        chain for chain in chains if bisect(ends, chain.start) < bisect(ends, chain.end)
    ]


def _suppress_overlapping_chains(
    ranked_chains: list[_MatchChain], covered_mask: bytearray
) -> Iterator[_MatchChain]:
    """Yield chains less than half covered by higher-ranked ones, marking them in ``covered_mask``."""
    for chain in ranked_chains:
        length = chain.end - chain.start
        if 2 * covered_mask.count(1, chain.start, chain.end) < length:
            covered_mask[chain.start : chain.end] = b"\1" * length
            yield chain
