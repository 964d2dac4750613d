"""Regex rules whose matches count as secrets regardless of the tagger. They also label real text for its training."""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """The location of a secret in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """Matches a run of at least ``min_length`` ``characters``, including ``prefix``, after the ``lead`` pattern."""

    characters: str
    min_length: int
    lead: str = ""
    prefix: str = ""

    @property
    def pattern(self) -> str:
        """Regex that captures a run of any length as group 1, so a match that is too short still consumes its text."""
        return f"{self.lead}({self.prefix}[{self.characters}]+)"

    @property
    def screen(self) -> str:
        """Prefilter regex that matches every text containing a secret of this kind."""
        return f"{self.lead}{self.prefix}[{self.characters}]{{{self.min_length - len(self.prefix)}}}"


RULES = {
    "assign": Rule(
        "A-Za-z0-9+/_.=-",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    "access": Rule("A-Z0-9", 20, prefix="AKIA"),
    "hex": Rule("0-9a-f", 24),
}


def find_rule_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per rule, sorted by start and then in ``RULES`` order.

    A span covers only the secret. With ``whole_matches`` it also includes the rule's ``lead``, such as ``token = "``.
    """
    group = 0 if whole_matches else 1
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, rule in RULES.items():
        is_candidate = pc.match_substring_regex(texts, rule.screen).fill_null(False)
        for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
            matches = re.finditer(rule.pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += [
                Span(kind, *match.span(group))
                for match in matches
                if len(match[1]) >= rule.min_length
            ]
            spans_by_row[row].sort(key=lambda span: span.start)
    return spans_by_row
