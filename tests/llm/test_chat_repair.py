"""Conversation repair against an exhaustive search, on short made-up conversations."""

import itertools
import random

from ladderlake.llm.chat_repair import SOUND, apply_edits, cheapest_edits, find_faults, repair_conversations

PRICES = {"D": 4, "I": 3, "K": 0, "R": 3}


def best_of_all(roles, faults, most):
    """The cheapest audit of up to ``most`` edits, the first in the alphabet among equals, by trying them all."""
    found = []
    for length in range(most + 1):
        for audit in itertools.product("DIKR", repeat=length):
            place, before, cost, fine = 0, "^", 0, True
            for edit in audit:
                expected = "a" if before == "u" else "u"
                if edit != "I":
                    if place == len(roles) or edit != "D" and faults[place] in ("blank", "duplicate"):
                        fine = False
                        break
                    cost += 3 if edit != "D" and faults[place] == "truncated" else 0
                after = before if edit == "D" else roles[place] if edit == "K" else expected
                if edit == "K" and before + after not in SOUND:
                    fine = False
                    break
                cost, before, place = cost + PRICES[edit], after, place + (edit != "I")
            if fine and place == len(roles) and before + "$" in SOUND:
                found.append((cost, "".join(audit)))
    return min(found)


def test_cheapest_edits_match_an_exhaustive_search():
    choose = random.Random(3)
    for _ in range(150):
        n = choose.randint(0, 4)
        roles = "".join(choose.choice("uuaas ") for _ in range(n))
        faults = [choose.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(roles, faults) == best_of_all(roles, faults, 6)


def test_long_conversations_end_soundly():
    choose = random.Random(4)
    roles = "".join(choose.choice("ua") if choose.random() < 0.1 else "ua"[i % 2] for i in range(600))
    faults = [choose.choice(["truncated", "blank"]) if choose.random() < 0.1 else "" for _ in roles]
    cost, audit = cheapest_edits(roles, faults)
    repaired = "".join(role[0] for role, _ in apply_edits([({"u": "user", "a": "assistant"}[r], "x.") for r in roles], audit))
    assert repaired == "ua" * (len(repaired) // 2) and cost > 0


def test_faults():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \t"), ("assistant", "Hi."), ("user", "and so"), ("user", "Why? \n")]
    assert find_faults(turns) == ["", "duplicate", "blank", "", "truncated", ""]


def test_repair(spark):
    # Made-up conversations: a missing turn, a repeated one, unknown roles, nulls, and turns without a number.
    rows = [
        (1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hi.", 9), (1, 2, "assistant", "Yes?", 9), (1, 4, "assistant", "Fine.", 9),
        (2, 0, "user", "Hi.", 9), (2, 0, "user", "Hi.", 9), (2, 1, "assistant", "Well", 9),
        (3, None, None, None, 9), (3, None, "user", "é" * 5000 + "!", 9),
        (4, None, "", "", 9),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (5,), (5,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(table, ids).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    assert (found[1].gaps, found[1].illegal, found[1].cost, found[1].audit) == (1, 1, 3, "KKKIK")
    assert [tuple(t) for t in found[1].repaired][3] == ("user", "")
    assert (found[2].duplicate, found[2].truncated, found[2].cost, found[2].audit) == (1, 1, 7, "KDK")
    # The blank turn goes, and an empty answer is cheaper than deleting the question too.
    assert (found[3].blank, found[3].gaps, found[3].audit, found[3].cost) == (1, 0, "DKI", 7)
    assert (found[4].blank, found[4].audit, found[4].repaired) == (1, "D", [])
    assert tuple(found[5]) == (5, 0, 0, 0, 0, 0, 0, "", [])


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).collect() == []
