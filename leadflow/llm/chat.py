"""Recovers who speaks in raw chat transcripts and renders the turns in one form.

Each line of a transcript is seen through a few features: the kind of speaker marker it begins with, if
any, whether a blank line precedes it, whether it asks something, and its length. A hidden Markov model
has two states per role, for the first line of a turn and for the lines that follow; Viterbi decoding
finds the likeliest states of all lines together, so that a missing or odd marker is outvoted by the turns
around it. Transition and feature frequencies are learned from transcripts with known roles.

A null, empty or blank transcript has no turns and renders as the empty string.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.columns import with_text_columns

ROLES = ("system", "user", "assistant")
#: What speakers are called in transcripts, by role.
NAMES = {
    "system": ("system", "context", "instructions"),
    "user": ("user", "human", "customer", "question", "q", "instruction", "prompt", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "response", "model"),
}
MARKER = re.compile(r"\s*(?:#{1,6}\s*|\*\*|\[|<\|?)?([A-Za-z]{1,12})(?:\*\*|\]|\|?>)?\s*(?::(?:\*\*)?|(?<=[\]>*]))\s*")
KINDS = {name: 1 + k for k, role in enumerate(ROLES) for name in NAMES[role]}
SYMBOLS = 5 * 2 * 2 * 2
STATES = 2 * len(ROLES)  # 2k: role k begins, 2k + 1: role k goes on


def split_marker(line: str) -> tuple[int, str]:
    """0 without a marker, 1 to 3 for one of a role, 4 for another name; and the rest of the line."""
    if found := MARKER.match(line):
        kind = KINDS.get(found[1].lower(), 4)
        return kind, line if kind == 4 else line[found.end():]
    return 0, line


def observe(lines: list[str]) -> list[int]:
    """One symbol per line that isn't blank."""
    out, blank = [], 1
    for line in lines:
        if line.strip():
            kind, rest = split_marker(line)
            out.append(((kind * 2 + blank) * 2 + rest.rstrip().endswith("?")) * 2 + (len(rest) > 200))
        blank = int(not line.strip())
    return out


@dataclass
class SpeakerModel:
    """Log probabilities of the first state, of the next one, and of what a state shows."""

    first: np.ndarray
    then: np.ndarray
    shows: np.ndarray

    def decode(self, seen: list[int]) -> list[int]:
        best, back = self.first + self.shows[:, seen[0]], []
        for symbol in seen[1:]:
            ways = best[:, None] + self.then
            back.append(ways.argmax(0))
            best = ways.max(0) + self.shows[:, symbol]
        states = [int(best.argmax())]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        return states[::-1]


def fit_speaker_model(labelled: DataFrame) -> SpeakerModel:
    """``labelled`` has a ``transcript`` and its ``states``, one per line that isn't blank. Counts are summed in
    Spark; a row per pair of states and per state and symbol reaches the driver."""
    def count(batches):
        for batch in batches:
            pairs = np.zeros((STATES + 1, max(STATES, SYMBOLS), 2), np.int64)
            for text, states in zip(*(c.to_pylist() for c in batch.columns)):
                for was, now, symbol in zip([STATES, *states], states, observe((text or "").split("\n"))):
                    pairs[was, now, 0] += 1
                    pairs[now, symbol, 1] += 1
            at = np.nonzero(pairs)
            yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(pairs[at])], names=["a", "b", "kind", "n"])

    rows = labelled.select("transcript", "states").mapInArrow(count, "a long, b long, kind long, n long")
    counts = np.full((STATES + 1, max(STATES, SYMBOLS), 2), 0.1)
    for r in rows.groupBy("a", "b", "kind").agg(F.sum("n").alias("n")).collect():
        counts[r["a"], r["b"], r["kind"]] += r["n"]
    share = lambda x: np.log(x / x.sum(-1, keepdims=True))
    turns = share(counts[:, :STATES, 0])
    return SpeakerModel(turns[STATES], turns[:STATES], share(counts[:STATES, :SYMBOLS, 1]))


def turns_of(transcript: str, model: SpeakerModel) -> list[tuple[str, str]]:
    lines = transcript.split("\n")
    if not (seen := observe(lines)):
        return []
    states, turns = iter(model.decode(seen)), []
    for line in lines:
        if line.strip():
            state = next(states)
            role = ROLES[state // 2]
            if not turns or state % 2 == 0 or turns[-1][0] != role:
                turns.append((role, [split_marker(line)[1]]))
                continue
        if turns:
            turns[-1][1].append(line)
    return [(role, "\n".join(text).strip()) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def with_chat_format(transcripts: DataFrame, model: SpeakerModel, text_col: str = "transcript",
                     keep: list[str] | None = None) -> DataFrame:
    """``transcripts`` with the ``roles`` of their turns in order and the whole ``rendered`` in canonical form."""
    def prepare():
        def compute(texts):
            turns = [turns_of(t, model) for t in texts]
            return [[[role for role, _ in t] for t in turns], [render(t) for t in turns]]
        return compute

    return with_text_columns(transcripts, "roles array<string>, rendered string", prepare, text_col, keep)
