"""Spelling variants against comparing every pair of words. All words are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riverbend.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _grouped(words, min_length=5, min_count=3):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("abcdef", 2), ("aé漢𝒳bc", 3)])
def test_groups_equal_comparing_every_pair(spark, letters, seed):
    rng = random.Random(seed)
    words = []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.choice([4, 5, 6, 7, 9, 14])))
        for _ in range(rng.randint(1, 8)):
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]])
            words += [word] * rng.choice([1, 3, 3, 4, 6, 12, 25])
    words += [None, "", "aaaaaaaaa", "a" * 3000, "a" * 3000, "a" * 3000, "a" * 3001, "a" * 3001, "a" * 3001]
    rng.shuffle(words)
    got = spelling.group_variants(spark.createDataFrame([(w, "x") for w in words], "word string, form string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == _grouped(words)


def test_pivots_are_the_rarest_two_that_do_not_overlap():
    rng = random.Random(4)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 8)))
        costs = [rng.randint(1, 9) for _ in places]
        cost = dict(zip(places, costs))
        first, second = spelling.choose_pivots(places, costs)
        assert second - first >= 2
        assert cost[first] + cost[second] == min(cost[a] + cost[b] for a, b in combinations(places, 2) if b - a >= 2)


def test_near_words_share_a_key():
    rng = random.Random(8)
    for _ in range(4000):
        letters = rng.choice(["ab", "abc", "abcdef"])
        frequency = np.zeros(spelling.GRAM_CLASSES, np.int64)
        for a in letters:
            for b in letters:
                frequency[spelling.bigram_classes(a + b)] = rng.randint(1, 3)
        one = "".join(rng.choices(letters, [5, *[1] * (len(letters) - 1)], k=rng.randint(5, 16)))
        i = rng.randrange(len(one))
        two = rng.choice([one[:i] + one[i + 1 :], one[:i] + rng.choice(letters) + one[i:], one[:i] + rng.choice(letters) + one[i + 1 :]])
        if one == two or len(two) < 5:
            continue
        ends = {w: spelling.prefix_and_pivots(w, frequency) for w in (one, two)}
        lower, upper = sorted((one, two), key=lambda w: ends[w][0])
        first, second = ends[lower][2]
        asked = {*spelling.side_keys(lower, first, len(upper), True), *spelling.side_keys(lower, second, len(upper), False)}
        assert asked & {k for p in ends[upper][1] for left in (True, False) for k in spelling.side_keys(upper, p, len(upper), left)}


def test_prefix_of_a_repeated_letter_is_short():
    frequency = np.ones(spelling.GRAM_CLASSES, np.int64)
    assert spelling.prefix_and_pivots("a" * 1000, frequency)[1:] == ([0, 1, 2, 3, 4, 5], (0, 2))


def test_words_of_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "The ÉCOLE, don't-x1y\nß×"), (2, None), (3, "")], "doc_id long, text string")
    # The multiplication sign lies within the range of letters that the words are made of.
    assert [r.word for r in spelling.document_words(docs).collect()] == ["the", "École", "don", "t", "x", "y", "ß×"]
    assert spelling.group_variants(spelling.document_words(docs.limit(0))).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(spelling.document_words(docs), min_length=3)


def test_keys_of_a_small_vocabulary_are_not_broadcast(spark):
    # The keys are many times larger than the vocabulary that Spark guesses their size from.
    vocabulary = spark.createDataFrame([("castle", 3), ("cattle", 4)], "word string, n long")
    plan = spelling.near_words(vocabulary)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
