"""Near-duplicate groups against plain sets, on texts made up for the test."""

import random

import pytest

from cellarflow.llm.near_duplicates import near_duplicate_groups


def edited(words, share, rng):
    """Words with about `share` of them replaced, left out or followed by a new one."""
    out = []
    for word in words:
        if rng.random() < share:
            out += rng.choice([[f"w{rng.randrange(5000)}"], [], [word, f"w{rng.randrange(5000)}"]])
        else:
            out.append(word)
    return out


def plain_components(texts, size):
    sets = [frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset() for w in map(str.split, texts)]
    least = list(range(len(texts)))

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                x, y = sorted((top(i), top(j)))
                least[y] = x
    return [top(i) for i in range(len(texts))]


@pytest.mark.parametrize("length", [40, 150])
def test_large_groups_of_edited_texts(spark, scratch_dir, length):
    """Copies at every distance around one text, and closer families around some of the copies, which only differences from the centre tell apart."""
    rng = random.Random(length)
    centre = [f"w{rng.randrange(5000)}" for _ in range(length)]
    texts = [centre] + [edited(centre, rng.uniform(0, 0.2), rng) for _ in range(300)]
    for far in [edited(centre, 0.12, rng) for _ in range(6)]:
        texts += [edited(far, rng.uniform(0, 0.08), rng) for _ in range(25)]
    texts += [[f"w{rng.randrange(5000)}" for _ in range(length)] for _ in range(50)] + [[], centre, ["one"]]
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(rows, scratch_dir, shingle_words=2).collect()}
    assert [found[i] for i in range(len(texts))] == plain_components(texts, 2)
