"""Repeated lines against a comparison of every line with all earlier ones."""

import random

from ladderlake.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, version int, line string, removed string"


def within_one_word(x, y):
    if x == y:
        return True
    if min(len(x), len(y)) < 8 or abs(len(x) - len(y)) > 1:
        return False
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    short, long = sorted((x, y), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(documents):
    """Numbers of the repeated lines of every text, equal rows counted once."""
    lines = [
        ((doc_id, i), text.split("\n")[i].lower().split())
        for doc_id, text in sorted(set(documents), key=lambda d: (d[0], d[1] or "")) if text for i in range(len(text.split("\n")))
    ]
    removed = {doc_id: [] for doc_id, _ in documents}
    for n, (place, words) in enumerate(lines):
        if words and any(within_one_word(words, earlier) for _, earlier in lines[:n]):
            removed[place[0]].append(place[1])
    return removed


def changed(choose, words):
    """A made-up near copy: one or two words changed, added or left out."""
    words = list(words)
    for _ in range(choose.choice([1, 1, 1, 2])):
        at = choose.randrange(len(words))
        words[at : at + choose.randint(0, 1)] = choose.choice([[], ["new"], ["other"]])
    return words


def test_repeated_lines_match_brute_force(spark):
    choose = random.Random(11)
    lines, documents = [["a", "b", "c", "d", "e", "f", "g", "h"]], []
    for doc_id in range(150):
        for _ in range(3):
            old = choose.choice(lines)
            fresh = [choose.choice("abcdefghij") for _ in range(choose.choice([1, 3, 7, 8, 9, 12, 13, 30]))]
            lines.append(choose.choice([old, changed(choose, old) or fresh, fresh]))
        case = choose.choice([str.lower, str.upper])
        documents.append((doc_id, "\n".join(case("  ".join(line)) for line in lines[-3:])))
    documents += [(900, None), (901, ""), (902, " \n\t\n "), (903, "x\n" * 500), (150, "only here"), (150, "only here")]
    table = spark.createDataFrame([(*d, 1, "l", "r") for d in documents], SCHEMA)
    found = drop_repeated_lines(table).collect()
    want = brute_force(documents)
    assert len(found) == len(documents)
    for row in found:
        assert row["removed"] == want[row["doc_id"]], row
        text = dict(documents)[row["doc_id"]]
        kept = text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in row["removed"])
        assert row["text"] == kept and (row["version"], row["line"]) == (1, "l")


def test_texts_with_the_same_id_stay_apart(spark):
    table = spark.createDataFrame([(1, "one line of its own"), (1, "shared\nnothing else"), (2, "shared\nnothing else")], "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in drop_repeated_lines(table).collect())
    assert found == [(1, "one line of its own"), (1, "shared\nnothing else"), (2, "")]
