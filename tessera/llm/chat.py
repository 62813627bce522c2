"""Chat transcripts: who speaks in every line, and canonical turns.

A hidden Markov model recovers the roles.  Its states are the roles; what it sees of a line is the speaker marker, if
there is one, and whether the line opens an entry or asks a question.  The best path is found by Viterbi.  Entries are
dealt out in order, and a conversation may span many tasks: each piece is first summed up as the best score between any
two roles at its ends, from which the scores around every piece follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

ROLES = ("system", "user", "assistant")
START = len(ROLES)
#: Names that transcripts use for the roles, in lower case.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "you": "user", "q": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "a": "assistant",
}
_NAME, _LONG_NAME = "|".join(SPEAKERS), "|".join(name for name in SPEAKERS if len(name) > 1)
#: ``User:``, ``## User:``, ``**User:**``, ``[user]`` and ``<|user|>``; single letters need a colon.
_MARKER = re.compile(rf"\s*(?:(?:#+\s*)?({_NAME}):(?!\*\*)|\*\*({_NAME})(?:\*\*:|:\*\*)|\[({_LONG_NAME})\]:?"
                     rf"|<\|({_LONG_NAME})\|>|<({_LONG_NAME})>)\s*", re.IGNORECASE)
#: Chance of the next line's role (columns) after a line of each role or the start (rows), when an entry opens.
OPENING = np.log(np.array([[.02, .93, .05], [.01, .07, .92], [.01, .92, .07], [.25, .70, .05]]))
#: The same inside an entry, where the speaker seldom changes unless a marker says so.
INSIDE = np.log(np.array([[.98, .01, .01], [.01, .98, .01], [.01, .01, .98], [.25, .70, .05]]))
MARKED, QUESTION = np.log(.995), np.log(np.array([.02, .30, .10]))
MISLEADING = np.log(.0025)
#: A single letter may as well number a choice, so it says less.
LETTER_MARKED, LETTER_MISLEADING = np.log(.8), np.log(.1)


def split_marker(line: str) -> tuple[str | None, str, bool]:
    """The role that a line's speaker marker names, if any, the line without it, and whether it is a single letter."""
    found = _MARKER.match(line)
    if not found:
        return None, line, False
    name = found.group(found.lastindex)
    return SPEAKERS[name.lower()], line[found.end():], len(name) == 1


def line_scores(marker: str | None, line: str, opens: bool, letter: bool = False) -> np.ndarray:
    """Log score of going from each role, or the start, to each role with this line."""
    scores = (OPENING if opens or marker else INSIDE).copy()
    if marker:
        agrees, differs = (LETTER_MARKED, LETTER_MISLEADING) if letter else (MARKED, MISLEADING)
        scores += np.where(np.array(ROLES) == marker, agrees, differs)
    question = line.rstrip().endswith("?")
    return scores + (QUESTION if question else np.log1p(-np.exp(QUESTION)))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best scores through two pieces, given those of each."""
    return (a[:, :, None] + b[None, :START]).max(axis=1)


def summarise(steps: list[np.ndarray]) -> np.ndarray:
    total = steps[0]
    for step in steps[1:]:
        total = _join(total, step)
    return total


def best_roles(steps: list[np.ndarray], before: np.ndarray, after: np.ndarray) -> list[str]:
    """The best path through the lines, given the best scores up to them and from each role onward."""
    origins, score = [], before
    for step in steps:
        ways = score[:, None] + step[:len(score)]
        origins.append(ways.argmax(axis=0))
        score = ways.max(axis=0)
    role = int((score + after).argmax())
    path = [role]
    for origin in reversed(origins[1:]):
        path.append(role := int(origin[role]))
    return [ROLES[r] for r in reversed(path)]


def _conversations(batches: Iterator[pa.RecordBatch]):
    """(part, place in the task, conversation, lines) for each conversation in turn.

    A line is (entry number, whether it opens the entry, marked role, whole line, line without marker, step scores).
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for place, ((part, conversation), entries) in enumerate(groupby(rows, key=lambda row: row[:2])):
        lines = []
        for _, _, turn, text in entries:
            for number, raw in enumerate((text or "").split("\n")):
                marker, line, letter = split_marker(raw)
                lines.append((turn, number == 0, marker, raw, line, line_scores(marker, line, number == 0, letter)))
        yield part, place, conversation, lines


def _summary_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up the first and the last conversation of a task, the only ones that others may hold parts of."""
    last = None
    for part, place, conversation, lines in _conversations(batches):
        last = {"part": part, "place": place, "conversation": conversation,
                "best": summarise([line[-1] for line in lines]).ravel().tolist()}
        if place == 0:
            yield pa.RecordBatch.from_pylist([last], schema=SUMMARY_SCHEMA)
    if last and last["place"]:
        yield pa.RecordBatch.from_pylist([last], schema=SUMMARY_SCHEMA)


SUMMARY_SCHEMA = pa.schema([("part", pa.int32()), ("place", pa.int32()), ("conversation", pa.int64()),
                            ("best", pa.list_(pa.float64()))])
ALONE = (np.array([-np.inf] * START + [0.0]), np.zeros(START))


def _surroundings(summaries: list) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """For the summed-up pieces: the best scores before each and after each."""
    around = {}
    for _, same in groupby(summaries, key=lambda row: row["conversation"]):
        pieces = [(row["part"], row["place"], np.array(row["best"]).reshape(START + 1, START)) for row in same]
        before, after = ALONE
        firsts = []
        for _, _, best in pieces:
            firsts.append(before)
            before = (before[:, None] + best[:len(before)]).max(axis=0)
        for (part, place, best), first in zip(reversed(pieces), reversed(firsts)):
            around[part, place] = first, after
            after = (best[:START] + after).max(axis=1)
    return around


def _turn_task(around: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for part, place, conversation, lines in _conversations(batches):
            roles = best_roles([line[-1] for line in lines], *around.get((part, place), ALONE))
            for (turn, opens, marker, raw, line, _), role in zip(lines, roles):
                # What looks like the marker of another role is part of the text.
                if marker != role:
                    marker, line = None, raw
                if opens or marker or role != rows[-1]["role"]:
                    number = 0 if opens else rows[-1]["part"] + 1
                    rows.append({"conversation": conversation, "turn": turn, "part": number, "role": role, "text": line})
                else:
                    rows[-1]["text"] += "\n" + line
            if len(rows) > 2000:
                yield pa.RecordBatch.from_pylist(rows, schema=TURN_SCHEMA)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=TURN_SCHEMA)
    return run


TURN_SCHEMA = pa.schema([("conversation", pa.int64()), ("turn", pa.int64()), ("part", pa.int32()),
                         ("role", pa.string()), ("text", pa.string())])


def parse_transcripts(entries: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
                      text_col: str = "text") -> DataFrame:
    """Canonical turns of transcripts: conversation, entry, part, role, text and the rendered turn.

    An entry is a piece of a transcript with one or more lines; a new speaker inside it starts another part.  Entries
    come by their number, null first, and those of one number by text.  A marker goes only if the line gets its role.  A null text is an empty line.  Rows without a
    conversation are one conversation.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    keys = ["_conversation", "_turn", "_text"]
    # The checkpoint fixes which task holds which rows.
    ordered = (entries.select(F.col(id_col).cast("long").alias("_conversation"),
                              F.col(order_col).cast("long").alias("_turn"), F.col(text_col).alias("_text"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys)
               .select(F.spark_partition_id().alias("_part"), *keys).checkpoint())
    # At most two rows per task.
    summaries = (ordered.mapInArrow(_summary_task, "part int, place int, conversation long, best array<double>")
                 .orderBy("part", "place").collect())
    turns = ordered.mapInArrow(_turn_task(_surroundings(summaries)),
                               "conversation long, turn long, part int, role string, text string")
    rendered = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n<|end|>\n"))
    return turns.withColumn("rendered", rendered).withColumnRenamed("conversation", id_col)
