"""Repair conversations whose turns went missing, repeated or broke.

A sound conversation is empty, or alternates between user and assistant from a
user's turn to an assistant's, after at most one system turn.  The repair is the
cheapest list of edits that gives such an order.  An iterative-deepening A* search
finds it: it follows edits depth-first, in the order of their initials, as far as a
cost bound allows, and raises the bound to the least cost that went beyond it.  What
a place in the conversation costs at least is remembered from one search to the next.
As no bound skips a cost, the first path that ends well is the cheapest, and of
equally cheap ones the first in the alphabet.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an edit costs; a truncated turn that stays costs its own price on top.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 4, 3, 0, 3, 3

#: Neighbouring role initials of a sound conversation; ``^`` and ``$`` are its ends.
SOUND = frozenset(("^s", "^u", "^$", "su", "ua", "au", "a$"))

#: The six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\f\r"

_NAMES = {"u": "user", "a": "assistant"}


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each ``(role, text)``: blank, duplicate, truncated, or none."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _least_costs(roles: str, faults: list[str]):
    """A function of a place and the role before it: what the rest costs at least.

    Turns that must go cost a deletion each, and truncated ones their price.  Of the
    turns that may stay, an edit mends at most two wrong neighbours in a row, so a run of
    them needs an edit for every two.  Deleting a truncated turn costs little more than
    its price.
    """
    n = len(roles)
    price, broken, head = [0] * (n + 1), [0] * (n + 1), ["$"] * (n + 1)
    # Wrong neighbours in a row from a place on, and edits that all runs from there need.
    run, edits = [0] * (n + 1), [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        cut = faults[i] == "truncated"
        broken[i] = broken[i + 1] + cut
        if faults[i] in ("blank", "duplicate"):
            price[i], head[i], run[i], edits[i] = price[i + 1] + DELETE, head[i + 1], run[i + 1], edits[i + 1]
            continue
        price[i], head[i], edits[i] = price[i + 1] + (TRUNCATED if cut else 0), roles[i], edits[i + 1]
        if roles[i] + head[i + 1] not in SOUND:
            run[i] = run[i + 1] + 1
            edits[i] += run[i] % 2

    def least(place: int, before: str) -> int:
        more = before + head[place] not in SOUND and run[place] % 2 == 0
        cheap = min(edits[place] + more, broken[place])
        return price[place] + cheap * (DELETE - TRUNCATED) + (edits[place] + more - cheap) * min(INSERT, REROLE)

    return least


def cheapest_edits(roles: str, faults: list[str]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole) of a conversation.

    ``roles`` holds one initial per turn.  Blank and duplicate turns must be deleted.
    """
    least, n = _least_costs(roles, faults), len(roles)
    known: dict[tuple[int, str], int] = {}
    needs = lambda state: known.get(state) or least(*state)

    def steps(place: int, before: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        expected = "a" if before == "u" else "u"
        if place < n:
            yield "D", DELETE, (place + 1, before)
        yield "I", INSERT, (place, expected)
        if place < n and faults[place] not in ("blank", "duplicate"):
            price = TRUNCATED if faults[place] else 0
            if before + roles[place] in SOUND:
                yield "K", KEEP + price, (place + 1, roles[place])
            yield "R", REROLE + price, (place + 1, expected)

    start = (0, "^")
    bound = needs(start)
    while True:
        # Each entry: state, budget left, untried steps, and the least cost seen among the tried ones.
        path, edits = [[start, bound, steps(*start), None]], []
        while path:
            state, budget, untried, cost = path[-1]
            if state[0] == n and state[1] + "$" in SOUND:
                return bound, "".join(edits)
            for name, price, after in untried:
                total = price + needs(after)
                if total <= budget:
                    edits.append(name)
                    path.append([after, budget - price, steps(*after), None])
                    break
                path[-1][3] = cost = total if cost is None else min(cost, total)
            else:
                # No way on within the budget: the state costs more than was thought.
                known[state] = max(cost, needs(state))
                path.pop()
                if path:
                    edits.pop()
                    above = path[-1]
                    total = above[1] - budget + known[state]
                    above[3] = total if above[3] is None else min(above[3], total)
        bound = known[start]


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits that ``audit`` names."""
    repaired, place, before = [], 0, "^"
    for edit in audit:
        expected = "a" if before == "u" else "u"
        if edit == "I":
            repaired.append((_NAMES[expected], ""))
        elif edit == "R":
            repaired.append((_NAMES[expected], turns[place][1]))
        elif edit == "K":
            repaired.append(turns[place])
        before = before if edit == "D" else turns[place][0][:1] if edit == "K" else expected
        place += edit != "I"
    return repaired


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SCHEMA = (
    f"conv_id bigint, {', '.join(f'{name} bigint' for name in _COUNTS)}, audit string,"
    " repaired array<struct<role: string, text: string>>"
)


def _repair(rows: list[dict]) -> dict:
    turns = [(r["role"] or " ", " " if r["text"] is None else r["text"]) for r in rows]
    roles, faults = "".join(role[0] for role, _ in turns), find_faults(turns)
    numbers = {r["turn"] for r in rows} - {None}
    cost, audit = cheapest_edits(roles, faults)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the edits that mend it and the ``repaired`` turns.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken by number, those without
    one first, and equal numbers by role and text.  A null or empty role and a null text
    count as one space, which is no known role and a blank text.  ``conversations``
    (``conv_id``) names conversations to report even if they have no turn left: without
    turns all counts are 0, and ``audit`` and ``repaired`` are empty.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (same role and text as
    an earlier turn) and ``truncated`` (no closing mark) count turns by their first fault;
    ``illegal`` counts neighbours in a wrong order.  The edits of one conversation are
    worked out in one place, so its turns must fit a task, as a training example must.
    """
    rows = turns.select("conv_id", F.struct("turn", "role", "text").alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    grouped = rows.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{"conv_id": x["conv_id"], **_repair(x["rows"])} for x in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(found, _arrow_schema())

    return grouped.mapInArrow(repair, _SCHEMA)


def _arrow_schema() -> pa.Schema:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()), ("repaired", pa.list_(turn))])
