"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. Four edits lead there, each with a letter and a cost:
Delete a turn (4), Insert an empty user or assistant turn (3), Keep a turn (0)
and Rerole it to user or assistant (3). Blank and repeated turns must go;
one that stops in mid-sentence costs 3 more if it stays.

The cheapest way from every turn to the end is a Viterbi recursion over the
last role, run from the last turn to the first. It is a product of matrices
over (min, +), and such products soon have rank one: whatever costs a stretch
starts from, after a few turns they differ only by a constant. So all
conversations are cut into chunks that run side by side, each from a guess.
Passes then rerun the chunks whose guess was wrong by more than a constant,
only until their costs are parallel to those of the pass before, and the
constants are added up at the end. From these costs a walk from the first turn
on picks the cheapest edits, and of equally cheap ones the first by letter.

Defined cases: turns are taken in order of turn, role and text, nulls first;
null role and text count as empty, and a role that is none of the three can't
be kept. Turns without a conversation id are left out. Equal rows are
duplicates of the first. An empty table gives no rows. Extra columns are
ignored. A text of any length is judged whole. The turns of one conversation
are held by one task, as its repaired turns are one value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvest_panel.llm.blocks import whole_groups

SPACES = " \t\n\x0b\x0c\r"
CHUNK = 32
DELETE, INSERT, KEEP, REROLE, UNFINISHED = 4, 3, 0, 3, 3
NEVER = 1 << 40

#: States by the last role: none yet, system, user, assistant. A role's code is the state it leads to; 0 is any other role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: The state that an inserted or reroled turn leads to.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: States after which a turn of each role may be kept.
BEFORE = ((), (START,), (START, SYSTEM, ASSISTANT), (USER,))

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)


def row_edits(role: int, fault: int, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a turn, by letter."""
    edits = [("D", DELETE, state)]
    if fault <= TRUNCATED:
        more = UNFINISHED * fault
        if state in BEFORE[role]:
            edits.append(("K", KEEP + more, role))
        edits.append(("R", REROLE + more, FOLLOWING[state]))
    return edits


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    """The costs by state when turns may be inserted first; two inserts reach every state that inserts can reach."""
    once = costs[list(FOLLOWING)]
    return np.minimum(costs, np.minimum(once + INSERT, once[list(FOLLOWING)] + 2 * INSERT))


EDITS = [[row_edits(kind // 4, kind % 4, state) for state in range(4)] for kind in range(16)]
#: From state to state over one turn, by the turn's role and fault; the last matrix stands for no turn.
STEPS = np.full((17, 4, 4), NEVER)
for _kind, _by_state in enumerate(EDITS):
    for _state, _edits in enumerate(_by_state):
        for _letter, _cost, _to in _edits:
            STEPS[_kind, _state, _to] = min(STEPS[_kind, _state, _to], _cost)
    STEPS[_kind] = _with_inserts(STEPS[_kind])
STEPS[16][np.diag_indices(4)] = 0
AT_END = _with_inserts(np.array([0, NEVER, NEVER, 0]))


def remaining_costs(kinds: np.ndarray, first: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """The least cost from each turn to its conversation's end, by the state before the turn.

    ``kinds`` holds a turn's role and fault; conversation i has the turns ``first[i]:first[i + 1]``.
    """
    sizes = np.diff(first)
    chunks = -(-sizes // chunk)
    begin = np.cumsum(chunks) - chunks
    place = np.arange(len(kinds)) - np.repeat(first[:-1], sizes)
    of, at = np.repeat(begin, sizes) + place // chunk, place % chunk
    n = int(chunks.sum())
    turns = np.full((n, chunk), 16)
    turns[of, at] = kinds
    last = np.zeros(n, bool)
    last[begin + chunks - 1] = True
    inner = np.flatnonzero(~last)

    costs = np.zeros((n, chunk + 1, 4), np.int64)
    costs[last, chunk] = AT_END
    running, again = np.arange(n), False
    while len(running):
        now = costs[running, chunk]
        for i in range(chunk - 1, -1, -1):
            now = (STEPS[turns[running, i]] + now[:, None, :]).min(axis=2)
            if again:
                change = now - costs[running, i]
                parallel = (change == change[:, :1]).all(axis=1)
                costs[running[parallel], : i + 1] += change[parallel, :1, None]
                running, now = running[~parallel], now[~parallel]
            costs[running, i] = now
        change = costs[inner + 1, 0] - costs[inner, chunk]
        running, again = inner[(change != change[:, :1]).any(axis=1)], True
        costs[running, chunk] = costs[running + 1, 0]

    # What is left between neighbours are constants: add them up from each conversation's end.
    offset = np.zeros(n, np.int64)
    offset[inner] = costs[inner + 1, 0, 0] - costs[inner, chunk, 0]
    total = np.cumsum(offset[::-1])[::-1]
    beyond = total[begin + chunks - 1]
    return (costs + (total - np.repeat(beyond, chunks))[:, None, None])[of, at]


def cheapest_edits(kinds: list[int], costs: list[list[int]]) -> Iterator[tuple[str, int, int]]:
    """Letter, turn and new state of each edit of the cheapest repair that comes first by its letters."""
    state, at, end = START, 0, AT_END.tolist()
    while at < len(kinds) or end[state]:
        here = costs[at] if at < len(kinds) else end
        after = costs[at + 1] if at + 1 < len(kinds) else end
        edits = [(*edit, after) for edit in EDITS[kinds[at]][state]] if at < len(kinds) else []
        edits.append(("I", INSERT, FOLLOWING[state], here))
        letter, _, to, _ = min(edit for edit in edits if edit[1] + edit[3][edit[2]] == here[state])
        yield letter, at, to
        state, at = to, at + (letter != "I")


REPAIRED = pa.schema(
    [
        ("conv_id", pa.int64()),
        *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
)
REPAIRED_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def _repeats(conversation: np.ndarray, message: np.ndarray) -> np.ndarray:
    """Which turns equal an earlier one of their conversation."""
    order = np.lexsort((message, conversation))
    same = (np.diff(conversation[order]) == 0) & (message[order[1:]] == message[order[:-1]])
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = True
    return repeated


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "conv_id"):
        ids, turns = table["conv_id"].to_numpy(), table["turn"].to_pylist()
        roles, texts = table["role"].to_pylist(), table["text"].to_pylist()
        first = np.append(np.flatnonzero(np.append(True, np.diff(ids) != 0)), len(ids))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        role = np.array([max(0, "_sua".find(r[:1])) if r else 0 for r in roles])
        faults = np.select(
            [table["blank"].to_numpy(), _repeats(owner, table["message"].to_numpy()), table["unfinished"].to_numpy()],
            [BLANK, DUPLICATE, TRUNCATED],
            SOUND,
        )
        counts = [np.bincount(owner[faults == f], minlength=len(first) - 1) for f in (BLANK, DUPLICATE, TRUNCATED)]
        pairs = role[:-1] * 4 + role[1:]
        legal = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        illegal = np.bincount(owner[1:][~legal & (owner[1:] == owner[:-1])], minlength=len(first) - 1)
        kinds = role * 4 + faults
        costs = remaining_costs(kinds, first)
        kinds, costs, found = kinds.tolist(), costs.tolist(), []
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            edits = list(cheapest_edits(kinds[a:b], costs[a:b]))
            kept = []
            for letter, at, to in edits:
                if letter != "D":
                    name = roles[a + at] if letter == "K" else ROLES[to]
                    kept.append({"role": name, "text": "" if letter == "I" else texts[a + at]})
            known = {t for t in turns[a:b] if t is not None}
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            found.append((int(ids[a]), gaps, *(int(c[i]) for c in (*counts, illegal)), costs[a][START], "".join(e[0] for e in edits), kept))
        yield pa.RecordBatch.from_pydict(dict(zip(REPAIRED.names, zip(*found, strict=True), strict=True)), schema=REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, the edits' letters and cost, and the repaired turns.

    ``gaps`` counts turn numbers that are missing between the first and the
    last, ``blank``, ``duplicate`` and ``truncated`` the turns by their first
    fault, and ``illegal`` neighbours whose roles can't follow each other.
    """
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    )
    ending = F.rtrim("text", F.lit(SPACES))
    judged = known.select(
        "*",
        F.xxhash64("role", "text").alias("message"),
        (ending == "").alias("blank"),
        (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("unfinished"),
    )
    ordered = judged.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair, REPAIRED_DDL)
