"""Words one edit apart and their usual forms, against comparing all pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattcast.llm.spelling_variants import count_words, group_spellings, neighbourhood, spelling_links


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(vocabulary: dict[str, int]) -> dict:
    near = {w: [o for o in vocabulary if one_edit(w, o)] for w in vocabulary}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-vocabulary[o], o), default=None)
        if best and vocabulary[best] >= 5 * vocabulary[word]:
            form[word] = best
    found = {}
    for word, n in vocabulary.items():
        root = word
        while root in form:
            root = form[root]
        found[word] = (n, len(near[word]), form.get(word), vocabulary.get(form.get(word)), root)
    return found


def test_groups_equal_all_pairs(spark):
    """The words are made up from few letters, so that many are one edit apart."""
    chance = random.Random(3)
    vocabulary = {"".join(chance.choices("abcé", k=chance.randint(5, 8))): 5 ** chance.randint(1, 6) for _ in range(400)}
    vocabulary |= {"z" * 3000: 5, "z" * 2999: 100}
    vocabulary |= {"y" * n: 5 ** (n - 5) for n in range(6, 16)}  # one long chain of forms
    found = group_spellings(spark.createDataFrame([*vocabulary.items()], "word string, n bigint")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected(vocabulary)


@pytest.mark.parametrize("symbols", [1, 2, 5])
def test_links_do_not_depend_on_the_number_of_symbols(spark, symbols):
    words = ["planet", "planets", "plante", "plane", "planed", "Planet", "öplanet", "plänet"]
    found = spelling_links(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint"), symbols).collect()
    assert sorted((r.word, r.other) for r in found) == sorted((a, b) for a, b in itertools.permutations(words, 2) if one_edit(a, b))


def test_neighbourhood_is_full():
    word, symbols = (1, 3, 3, 2), 3
    near = {word} | {word[:i] + word[i + 1:] for i in range(4)}
    near |= {word[:i] + (s,) + word[i + k:] for s in (1, 2, 3) for i in range(5) for k in (0, 1) if i + k <= 4}
    own, hashes = neighbourhood(np.array([word]), symbols)
    assert set(hashes[0]) == {neighbourhood(np.array([w]), 0)[0][0] for w in near}
    assert own[0] in hashes[0]


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 34", "Straße straße STRASSE", "abc-defghi abcDEFGHI'x", "é" * 7 + " É" + "é" * 6, "word " * 50_000]
    rows = [(t, "clash") for t in texts]
    found = count_words(spark.createDataFrame(rows, "text string, word string"), least_length=4, least_count=1)
    assert {r.word: r.n for r in found.collect()} == Counter(
        {"straße": 2, "strasse": 1, "defghi": 1, "abcdefghi": 1, "é" * 7: 1, "É" + "é" * 6: 1, "word": 50_000})
    assert group_spellings(count_words(spark.createDataFrame(rows, "text string, word string").where(F.lit(False)))).collect() == []
