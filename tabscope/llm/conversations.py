"""Repairing conversations to the order system, user, assistant, user, assistant and so on.

Rows are sorted by turn within their conversation and streamed.  For each row the
cheapest edits so far are known for every state that the repaired conversation can
be in; one packed number per row remembers how each state was reached.  The end of
the conversation picks the cheapest way, and the numbers lead back through it.  Of a
giant conversation, rows and numbers wait in a temporary file of the task, so that
memory stays bounded.

Edits: ``K`` keep (free), ``R`` give the row the role user or assistant (1), ``D``
delete (2; blank and repeated rows must go), ``I`` insert an empty message (5).  A
message kept or re-roled without a closing mark costs 5 more.  Of equally cheap
repairs the first in the order of the letters counts.

A missing role or text counts as empty; rows without a turn come first; rows of one
turn follow each other by role and text.  Rows without a conversation id form one
conversation.  Other columns are left out, whatever their names.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.operators.joins import lookup_join

START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_INSERT = [USER, USER, ASSISTANT, USER]
INSERTS_TO_END = [0, 2, 1, 0]
INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
WHOLE, CUT, BLANK, REPEATED = range(4)
LETTERS = "DKR"
SPACE = " \t\n\x0b\f\r"
# Characters of one conversation that are held in memory.
HELD_CHARS = 32 << 20

Ways = tuple[tuple[int, int] | None, ...]


def _edits(state: int, role: int, fault: int) -> Iterator[tuple[str, int, int]]:
    """Letter, next state and cost of what can be done with a row.  ``role`` is a state, or START for other roles."""
    yield "D", state, DELETE
    if fault in (WHOLE, CUT):
        turn, extra = AFTER_INSERT[state], TRUNCATED * (fault == CUT)
        if role == turn or (role == SYSTEM and state == START):
            yield "K", role, extra
        yield "R", turn, REROLE + extra


def _hopeless(state: int, costs: dict[int, int]) -> bool:
    """Whether another state can take any continuation of this one for less."""
    detour = DELETE if state == START else 0
    return any(costs[state] > costs[other] + detour + (0 if other == ASSISTANT and state != USER else INSERT)
               for other in (USER, ASSISTANT) if other in costs and other != state)


class Repairs:
    """Steps from row to row: few combinations of costs occur, so each is worked out once.

    ``Ways`` holds the extra cost of each state and the rank of its letters so far.
    No state's letters begin with another's, since all end with the same row; so
    ranks and the letters of one step decide between equal costs.
    """

    first: Ways = ((0, 0), None, None, None)

    def __init__(self) -> None:
        self.known: dict[tuple[Ways, int, int], tuple[int, Ways, int]] = {}

    def step(self, ways: Ways, role: int, fault: int) -> tuple[int, Ways, int]:
        """Cost that all states share, the new ways, and a byte for each state that tells how it was reached."""
        key = (ways, role, fault)
        if key not in self.known:
            self.known[key] = self._step(*key)
        return self.known[key]

    def _step(self, ways: Ways, role: int, fault: int) -> tuple[int, Ways, int]:
        best: dict[int, tuple[int, int, str, int]] = {}
        for state, way in enumerate(ways):
            at = state
            for inserts in range(3 if way else 0):
                for letter, to, cost in _edits(at, role, fault):
                    found = (way[0] + INSERT * inserts + cost, way[1], "I" * inserts + letter, state)
                    best[to] = min(found, best.get(to, found))
                at = AFTER_INSERT[at]
        costs = {state: found[0] for state, found in best.items()}
        best = {state: found for state, found in best.items() if not _hopeless(state, costs)}
        least = min(found[0] for found in best.values())
        ranks = {letters: i for i, letters in enumerate(sorted(found[1:3] for found in best.values()))}
        back = sum((found[3] | (len(found[2]) - 1) << 2 | LETTERS.index(found[2][-1]) << 4) << 8 * state
                   for state, found in best.items())
        return least, tuple((best[s][0] - least, ranks[best[s][1:3]]) if s in best else None for s in range(4)), back

    @staticmethod
    def end(ways: Ways) -> tuple[int, int]:
        """Extra cost and last state of the cheapest way."""
        return min((way[0] + INSERT * INSERTS_TO_END[s], way[1], s) for s, way in enumerate(ways) if way)[::2]


class _Tape:
    """Parts of a conversation in order; long ones wait in a file that ends with the task."""

    def __init__(self, most_chars: int) -> None:
        self.most_chars = most_chars
        self.held, self.chars, self.places, self.file = [], 0, [], None

    def add(self, part: tuple[list, list, list], chars: int) -> None:
        self.held.append(part)
        self.chars += chars
        if self.chars > self.most_chars:
            self.file = self.file or tempfile.TemporaryFile()
            for part in self.held:
                self.file.seek(0, 2)
                self.places.append(self.file.tell())
                pickle.dump(part, self.file)
            self.held, self.chars = [], 0

    def part(self, i: int) -> tuple[list, list, list]:
        if i >= len(self.places):
            return self.held[i - len(self.places)]
        self.file.seek(self.places[i])
        return pickle.load(self.file)

    def __len__(self) -> int:
        return len(self.places) + len(self.held)


class Conversation:
    """One conversation, read part by part."""

    def __init__(self, key: str | None, repairs: Repairs, held_chars: int):
        self.key, self.repairs, self.ways, self.cost = key, repairs, repairs.first, 0
        self.tape, self.last, self.role = _Tape(held_chars), None, None
        self.faults, self.illegal, self.turns = [0] * 4, 0, None

    def add(self, rows: pd.DataFrame) -> None:
        roles, texts, backs = rows["role"].tolist(), rows["text"].tolist(), []
        turns, first = rows["turn"].to_numpy(), rows["first"].to_numpy()
        for turn, timed, role, text, state, fault, repeated in zip(
                turns.tolist(), rows["timed"], roles, texts, rows["state"], rows["fault"], first < turns):
            if fault != BLANK and (repeated or self.last == (timed, turn, role, text)):
                fault = REPEATED
            self.last = (timed, turn, role, text)
            self.faults[fault] += 1
            if self.role is not None:
                self.illegal += (self.role, state) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
            self.role = state
            cost, self.ways, back = self.repairs.step(self.ways, state, fault)
            self.cost += cost
            backs.append(back)
        timed = np.unique(turns[rows["timed"].to_numpy()])
        if len(timed):
            low, high, distinct = self.turns or (int(timed[0]), int(timed[0]) - 1, 0)
            self.turns = low, int(timed[-1]), distinct + len(timed) - (high == timed[0])
        self.tape.add((roles, texts, backs), sum(map(len, texts)) + 64 * len(texts))

    def finish(self) -> None:
        """Choose the repair: one code for each row, the inserts before it included."""
        extra, state = self.repairs.end(self.ways)
        self.cost, self.tail, self.codes = self.cost + extra, INSERTS_TO_END[state], bytearray()
        for i in reversed(range(len(self.tape))):
            for back in reversed(self.tape.part(i)[2]):
                code = back >> 8 * state & 255
                self.codes.append(code >> 2)
                state = code & 3
        self.codes.reverse()

    def audit(self) -> str:
        letters = ["I" * (code & 3) + LETTERS[code >> 2] if code >> 2 < 3 else "" for code in range(16)]
        return "".join(map(letters.__getitem__, self.codes)) + "I" * self.tail

    def messages(self) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each message of the repaired conversation."""
        codes, state = iter(self.codes), START
        names = {USER: "user", ASSISTANT: "assistant"}
        for i in range(len(self.tape)):
            roles, texts, _ = self.tape.part(i)
            for role, text, code in zip(roles, texts, codes):
                for _ in range(code & 3):
                    state = AFTER_INSERT[state]
                    yield "I", names[state], ""
                letter = LETTERS[code >> 2]
                if letter != "D":
                    state = SYSTEM if letter == "K" and state == START and role[0] == "s" else AFTER_INSERT[state]
                    yield letter, role if letter == "K" else names[state], text
        for _ in range(self.tail):
            state = AFTER_INSERT[state]
            yield "I", names[state], ""

    def report(self) -> Iterator[tuple]:
        digest, joint = hashlib.sha256(), ""
        for _, role, text in self.messages():
            digest.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
            joint = "\n"
        low, high, distinct = self.turns or (0, -1, 0)
        yield (self.key, high - low + 1 - distinct, self.faults[BLANK], self.faults[REPEATED], self.faults[CUT],
               self.illegal, self.cost, self.audit(), digest.hexdigest())

    def repaired(self) -> Iterator[tuple]:
        for position, (edit, role, text) in enumerate(self.messages()):
            yield self.key, position, role, text, edit


def _stream(columns: list[str], rows_of: Callable[[Conversation], Iterator[tuple]], held_chars: int):
    """Follow sorted rows from batch to batch and give out what ``rows_of`` makes of each whole conversation."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repairs, current, out, chars = Repairs(), None, [], 0

        def closed(conversation: Conversation | None) -> Iterator[tuple]:
            if conversation:
                conversation.finish()
                yield from rows_of(conversation)

        def collected(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
            nonlocal out, chars
            for row in rows:
                out.append(row)
                chars += 64 + sum(len(x) for x in row if isinstance(x, str))
                if chars > held_chars:
                    yield pd.DataFrame(out, columns=columns)
                    out, chars = [], 0

        for batch in batches:
            keys = batch["key"].to_numpy(dtype=object)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi == lo:
                    continue
                if current is None or current.key != keys[lo]:
                    yield from collected(closed(current))
                    current = Conversation(keys[lo], repairs, held_chars)
                current.add(batch.iloc[lo:hi])
        yield from collected(closed(current))
        if out:
            yield pd.DataFrame(out, columns=columns)
    return run


def _sorted_rows(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's rows together and in order, with the turn at which each message was first said."""
    rows = rows.select(F.col(id_col).cast("string").alias("key"), F.col(turn_col).isNotNull().alias("timed"),
                       F.coalesce(F.col(turn_col).cast("long"), F.lit(-1 << 63)).alias("turn"),
                       F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    said = F.struct(F.coalesce("key", F.lit("")), F.col("key").isNull(), F.col("role"), F.col("text"))
    rows = rows.withColumns({"said": F.xxhash64(said), "said2": F.hash(said)})
    # Only messages said at several turns are looked up, so no task gathers a message that many rows repeat.
    again = (rows.groupBy("said", "said2").agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
             .where("first < last").drop("last"))
    state = (F.when(F.startswith("role", F.lit("s")), SYSTEM).when(F.startswith("role", F.lit("u")), USER)
             .when(F.startswith("role", F.lit("a")), ASSISTANT).otherwise(START))
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), WHOLE).otherwise(CUT)
    return (lookup_join(rows, again, ["said", "said2"], "left")
            .select("key", "timed", "turn", "role", "text", F.coalesce("first", "turn").alias("first"),
                    state.alias("state"), fault.alias("fault"))
            .repartition("key").sortWithinPartitions("key", "turn", "role", "text"))


def _with_id(out: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    return out.select(F.col("key").cast(rows.schema[id_col].dataType).alias(id_col), *out.columns[1:])


def conversation_reports(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: turns that are missing, faulty rows, and its cheapest repair.

    ``illegal`` counts neighbours whose roles can't follow each other, ``audit``
    lists the edits, and ``repaired_sha256`` is the digest of the repaired messages,
    each as ``role:text``, joined by line feeds.
    """
    columns = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = "key string, " + ", ".join(f"{c} long" for c in columns[1:7]) + ", audit string, repaired_sha256 string"
    run = _stream(columns, Conversation.report, HELD_CHARS)
    return _with_id(_sorted_rows(rows, id_col, turn_col, role_col, text_col).mapInPandas(run, schema), rows, id_col)


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The messages of all repaired conversations, with their position and the edit that each one took."""
    run = _stream(["key", "position", "role", "text", "edit"], Conversation.repaired, HELD_CHARS)
    schema = "key string, position long, role string, text string, edit string"
    return _with_id(_sorted_rows(rows, id_col, turn_col, role_col, text_col).mapInPandas(run, schema), rows, id_col)
