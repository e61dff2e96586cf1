"""Spelling variants against a comparison of all word pairs, on words made up for the test."""

import itertools
import random
import re
from collections import Counter

import pytest

from farebox.llm.spelling_variants import Acceptors, group_spellings, near_pairs, roots

DOCS = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def made_up_words(seed, n, letters="abé"):
    r = random.Random(seed)
    return sorted({"".join(r.choice(letters) for _ in range(r.randrange(6, 10))) for _ in range(n)})


def expected(texts):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(text)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(((-counts[o], o) for o in others), default=None) for w, others in near.items()}
    form = {w: b[1] if b and -b[0] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_equals_comparison_of_all_pairs(spark):
    r = random.Random(3)
    texts = [None, "", "12 345 -- \n", "short of words", "É".join(["x"] * 9) + "×÷ÿ " * 7]
    for word in made_up_words(1, 500):
        texts += [f"{word.upper() if r.random() < 0.2 and word.isascii() else word}, "] * r.choice([1, 5, 6, 25, 130, 700])
    r.shuffle(texts)
    rows = [(i % 90, text, "clash", i) for i, text in enumerate(texts)]
    found = group_spellings(spark.createDataFrame(rows, DOCS).repartition(7)).collect()
    assert len(found) > 300 and any(row.form and row.root != row.form for row in found)
    assert {tuple(row) for row in found} == expected(texts)


def test_very_long_words_and_texts(spark):
    r = random.Random(4)
    long = "".join(r.choice("abcdefgh") for _ in range(30_000))
    variants = [long] * 25 + [long[:9_000] + "x" + long[9_001:]] * 5 + [long[:-5] + long[-4:]] * 5 + ["z" + long] * 5
    texts = [*variants, "lorem ipsum " * 200_000]
    found = group_spellings(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    assert {row.n_near for row in found if row.word == long} == {3}
    assert sum(row.root == long for row in found) == 4


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], DOCS)).collect() == []
    assert group_spellings(spark.createDataFrame([(1, None, None, None), (2, "", None, None)], DOCS)).collect() == []
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], DOCS), form_ratio=1)


def test_acceptor_is_minimal_and_composition_exact():
    words = made_up_words(5, 400, "ab")
    acceptors = Acceptors()
    start = acceptors.accept(words)
    assert sorted(acceptors.common(start, start)) == words
    # Equal states would have equal endings.
    endings = [tuple(sorted(acceptors.common(state, state))) for state in range(len(acceptors.arcs))]
    assert len(set(endings)) == len(endings)
    same = [w for w in words if len(w) in (7, 8)]
    pairs = list(near_pairs(same, 7))
    wanted = {frozenset(p) for p in itertools.combinations(same, 2) if one_edit(*p) and min(map(len, p)) == 7}
    assert len(pairs) == len(wanted) and {frozenset(p) for p in pairs} == wanted


def test_roots_follow_long_chains(spark):
    chain = spark.range(40).selectExpr("string(id) word", "string(id + 1) form")
    assert {row.root for row in roots(chain).collect()} == {"40"}
