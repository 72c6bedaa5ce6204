"""Chat transcripts as canonical turns.

A transcript is plain text in which speakers are marked in many ways or not at
all.  A hidden Markov model over its lines has two states for each role, one for
the first line of a turn and one for the others; it sees the kind of speaker
marker, whether a blank line stands before, how long the line is and whether it
ends in a question mark.  The most likely path (Viterbi) gives the turns, which
are then written in one form.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.corpus import built_once

ROLES = ("system", "user", "assistant")
#: Transcripts from which the model is learned.
EXAMPLES = 2_000
#: Names that transcripts give to the speakers.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "response", "model"),
}

_STATES = 2 * len(ROLES)
_MARKER = re.compile(r"^\s*(?:[#>*<\[|\-]+\s*)?([A-Za-z]{1,12})\s*[\]|>*]*\s*:\s*")
_KINDS = {name: i for i, role in enumerate(ROLES) for name in MARKERS[role]}
#: Marker kind (a role, none), blank line before, length class, question mark.
_FEATURES = (len(ROLES) + 1, 2, 8, 2)


def line_features(text: str) -> tuple[list[str], list[str], np.ndarray]:
    """Lines with words, the same without speaker markers, and their features."""
    lines, bare, rows, blank = [], [], [], True
    for line in text.split("\n"):
        if not line.strip():
            blank = True
            continue
        marker = _MARKER.match(line)
        kind = _KINDS.get(marker[1].lower(), len(ROLES)) if marker else len(ROLES)
        rest = line[marker.end():] if kind < len(ROLES) else line
        lines.append(line)
        bare.append(rest)
        rows.append((kind, int(blank), min(7, len(rest).bit_length() // 2 + 1), int(rest.rstrip().endswith("?"))))
        blank = False
    return lines, bare, np.array(rows, np.int64).reshape(-1, len(_FEATURES))


class RoleModel:
    """Log probabilities of states, learned by counting (each count starts at one half)."""

    def __init__(self, examples: Iterable[tuple[str, list[int]]]):
        start, moves = np.full(_STATES, 0.5), np.full((_STATES, _STATES), 0.5)
        seen = [np.full((_STATES, n), 0.5) for n in _FEATURES]
        for text, states in examples:
            features = line_features(text)[2]
            if not states or len(states) != len(features):
                continue
            start[states[0]] += 1
            np.add.at(moves, (states[:-1], states[1:]), 1)
            for table, column in zip(seen, features.T):
                np.add.at(table, (states, column), 1)
        # A later line always belongs to the role of the line before.
        for state in range(_STATES):
            moves[state, [s for s in range(1, _STATES, 2) if s // 2 != state // 2]] = 0
        start[1::2] = 0
        with np.errstate(divide="ignore"):
            self.start = np.log(start / start.sum())
            self.moves = np.log(moves / moves.sum(1, keepdims=True))
            self.seen = [np.log(t / t.sum(1, keepdims=True)) for t in seen]

    def path(self, features: np.ndarray) -> list[int]:
        """The most likely states of a transcript's lines."""
        if not len(features):
            return []
        given = sum(table[:, column] for table, column in zip(self.seen, features.T)).T
        best, came = self.start + given[0], []
        for row in given[1:]:
            step = best[:, None] + self.moves
            came.append(step.argmax(0))
            best = step.max(0) + row
        states = [int(best.argmax())]
        for back in reversed(came):
            states.append(int(back[states[-1]]))
        return states[::-1]

    def turns(self, text: str) -> list[dict]:
        """Role and text of each turn."""
        _, bare, features = line_features(text)
        turns: list[dict] = []
        for line, state in zip(bare, self.path(features)):
            if state % 2 == 0 or not turns:
                turns.append({"role": ROLES[state // 2], "text": line})
            else:
                turns[-1]["text"] += "\n" + line
        return turns


def learn_roles(examples: DataFrame, rows: int = EXAMPLES) -> RoleModel:
    """Learn from a bounded number of transcripts with known turns.

    ``examples`` has columns transcript and roles: for each line with words, the
    role of its speaker, with a ``+`` behind it if the line continues a turn.
    """
    sample = examples.orderBy(F.xxhash64("transcript"), "transcript").limit(rows).toLocalIterator()
    number = {role + more: 2 * i + bool(more) for i, role in enumerate(ROLES) for more in ("", "+")}
    return RoleModel((row.transcript, [number[r] for r in row.roles]) for row in sample)


def parse_transcript(model: RoleModel, column: str) -> Column:
    """The turns of a transcript: an array of role and text.  NULL and blank transcripts have none."""
    key = uuid.uuid4().hex

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def parse(text: pd.Series) -> pd.Series:
        own = built_once(key, lambda: model)
        return text.map(own.turns)

    return parse(F.coalesce(column, F.lit("")))


def canonical_chat(turns: str) -> Column:
    """Turns in one form: each role on a line of its own, its text, and an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")
