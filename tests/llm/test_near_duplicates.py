"""Near duplicates among many texts from one template, against a comparison of all pairs."""

import random

import numpy as np

from ladderlake.llm import near_duplicates
from ladderlake.llm.components import connected_components


def template_texts(count, slots, words, seed=5):
    """Made-up texts that share a template; every tenth is an earlier one with some slots filled anew."""
    rng = random.Random(seed)
    fill = lambda: f"v{rng.randrange(words)}"
    filled = []
    for i in range(count):
        values = [fill() for _ in range(slots)]
        if i % 10 == 9:
            values = list(rng.choice(filled))
            for at in rng.sample(range(slots), rng.randint(1, slots // 2)):
                values[at] = fill()
        filled.append(values)
    return [" ".join(f"a{k} b{k} c{k} d{k} e{k} f{k} g{k} {v}" for k, v in enumerate(values)) for values in filled]


def brute_force_links(texts):
    """All pairs of texts that share at least four fifths of their word pairs."""
    pairs = [set(zip(t.split(), t.split()[1:])) for t in texts]
    number = {}
    sets = [np.array([number.setdefault(p, len(number)) for p in s]) for s in pairs]
    sizes = np.array([len(s) for s in sets])
    holders = [[] for _ in number]
    for i, members in enumerate(sets):
        for member in members:
            holders[member].append(i)
    holders = [np.array(h) for h in holders]
    for i, members in enumerate(sets):
        shared = np.zeros(len(sets), np.int64)
        for member in members:
            shared[holders[member]] += 1
        union = sizes + sizes[i] - shared
        yield from ((i, int(j)) for j in np.flatnonzero(100 * shared >= 80 * union) if j > i)


def test_no_link_is_lost_among_texts_from_one_template(spark):
    texts = template_texts(2000, slots=10, words=4000)
    links = list(brute_force_links(texts))
    assert 50 < len(links) < 1000
    expected = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    rows = near_duplicates.find_near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), shingle_words=2)
    assert {r["doc_id"]: r["component_id"] for r in rows.collect()} == {i: expected.get(i, i) for i in range(len(texts))}
