"""Repair of conversations whose turns are missing, empty, repeated, cut off or in the wrong role.

A sound conversation is an optional system message followed by pairs of a user's and an assistant's
message. The cheapest edits that make one are found by iterative-deepening A*: a depth-first search
tries the edits in alphabetical order within a cost limit, which rises to the least cost that was
over it until a search succeeds. What a failed state proved about its remaining cost is kept for the
next searches. So the first success has the cheapest edits, and the first of them alphabetically.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.session import ship_package

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5  # on top, if a message that was cut off stays
PIECE = 32  # messages in one search

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
#: The initials of the roles that may follow each; "" is the beginning.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDINGS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

_MESSAGE = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_RESULT = pa.schema([(name, pa.int64()) for name in ["conv_id", *_COUNTS]]
                    + [("audit", pa.string()), ("messages", pa.list_(_MESSAGE))])


def faults_of(messages: Sequence[tuple[str, str]]) -> str:
    """The first fault of each message, as one letter."""
    seen, faults = set(), []
    for message in messages:
        written = message[1].rstrip(BLANKS)
        faults.append(BLANK if not written else DUPLICATE if message in seen
                      else TRUNCATED if written[-1] not in ".!?" else SOUND)
        seen.add(message)
    return "".join(faults)


def _edits(role: str, fault: str, last: str) -> Iterator[tuple[str, int, int, str]]:
    """What may be done after ``last``: edit, cost, messages used up, and the last role then.

    ``fault`` is that of the next message, or empty if none is left.
    """
    needed = FOLLOWING[last][-1]
    if fault:
        yield DELETE, COSTS[DELETE], 1, last
    yield INSERT, COSTS[INSERT], 0, needed
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF_COST if fault == TRUNCATED else 0
        if role and role in FOLLOWING[last]:
            yield KEEP, COSTS[KEEP] + extra, 1, role
        yield REROLE, COSTS[REROLE] + extra, 1, needed


def _least_cost(role: str, fault: str) -> int:
    """What a message costs at least, whatever stands before it."""
    return COSTS[DELETE] if fault != SOUND else COSTS[KEEP] if role in FOLLOWING and role else COSTS[REROLE]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: tuple[str, ...], faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for messages with these initials of roles and these faults."""
    n = len(faults)
    least = [0] * (n + 1)  # what the messages from each on cost at least
    failed: dict[tuple[int, str], int] = {}

    def moves(i: int, last: str):
        return _edits(roles[i], faults[i], last) if i < n else _edits("", "", last)

    def search(first: int, before: str) -> tuple[int, str]:
        limit = failed.get((first, before), least[first])
        while True:
            letters: list[str] = []
            # each state: message, last role, money left, price paid, edits to try, least cost over the limit
            states = [[first, before, limit, 0, moves(first, before), inf]]
            while states:
                i, last, left, paid, edits, _ = state = states[-1]
                if (i, last) in solved:
                    cost, rest = solved[i, last]
                    return limit - left + cost, "".join(letters) + rest
                for letter, cost, used, role in edits:
                    rest = failed.get((i + used, role), least[i + used])
                    if cost + rest <= left:
                        letters.append(letter)
                        states.append([i + used, role, left - cost, cost, moves(i + used, role), inf])
                        break
                    state[5] = min(state[5], cost + rest)
                else:
                    failed[i, last] = state[5]
                    states.pop()
                    if states:
                        letters.pop()
                        states[-1][5] = min(states[-1][5], paid + state[5])
            limit = failed[first, before]

    solved = {(n, last): (0, "") for last in ENDINGS}
    end = n
    for first in range((n - 1) // PIECE * PIECE, -1, -PIECE):  # from the end, so that no search is long
        for i in reversed(range(first, end)):
            least[i] = least[i + 1] + _least_cost(roles[i], faults[i])
        for last in FOLLOWING if first else ("",):
            solved[first, last] = search(first, last)
            failed[first, last] = solved[first, last][0]
        end, least[first] = first, min(failed[first, last] for last in (FOLLOWING if first else ("",)))
    return solved[0, ""]


def edited(messages: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """``messages`` after the edits that the letters of ``audit`` name."""
    left, kept = iter(messages), []
    for letter in audit:
        role, text = (None, "") if letter == INSERT else next(left)
        if letter != DELETE:
            needed = ROLES[FOLLOWING[kept[-1][0][0] if kept else ""][-1]]
            kept.append((role if letter == KEEP else needed, text))
    return kept


def repair(turns: Sequence[int | None], messages: Sequence[tuple[str, str]]) -> dict:
    """The faults of one conversation in order, its cheapest edits and the messages after them."""
    known = {t for t in turns if t is not None}
    faults, roles = faults_of(messages), tuple(role[:1] for role, _ in messages)
    cost, audit = cheapest_edits(roles, faults)
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit,
            "messages": [{"role": role, "text": text} for role, text in edited(messages, audit)]}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``); one row for each.

    Messages are in the order of ``turn``, those without one first, and then of ``role`` and ``text``.
    A message's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and text
    stand earlier) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``gaps`` are turns missing
    in between, and ``illegal`` are neighbours whose roles may not follow each other. ``audit`` has a
    letter for each edit in order: Delete, Insert an empty message, Keep, or Rerole to user or
    assistant. ``messages`` are those after the edits.

    A null role or text is taken as one space. Rows without a ``conv_id`` belong to no conversation
    and are left out, as are other columns. A task holds one conversation at a time.
    """
    ship_package(rows.sparkSession)
    columns = ["conv_id", "turn", "role", "text"]

    def read(batches):
        lines = (line for batch in batches for line in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        repaired = ({"conv_id": conv_id, **repair(*zip(*((turn, (role, text)) for _, turn, role, text in found), strict=True))}
                    for conv_id, found in groupby(lines, key=lambda line: line[0]))
        for some in batched(repaired, 64):
            yield pa.RecordBatch.from_pylist(some, _RESULT)

    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = (rows.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", *filled)
               .repartition("conv_id").sortWithinPartitions(*columns))
    counts = ", ".join(f"{name} bigint" for name in ["conv_id", *_COUNTS])
    return ordered.mapInArrow(read, f"{counts}, audit string, messages array<struct<role:string,text:string>>")
