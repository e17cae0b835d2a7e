"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from starspark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words):
    n = {w: c for w, c in Counter(words).items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: f for w in n if near[w] and n[f := min(near[w], key=lambda v: (-n[v], v))] >= 10 * n[w]}
    root = lambda w: root(form[w]) if w in form else w
    return sorted((w, str(form.get(w)), root(w), n[w], len(near[w]), n.get(form.get(w), 0)) for w in n)


def variants(spark, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    return sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_variants(docs).collect())


def test_equals_a_comparison_of_all_pairs(spark):
    r = random.Random(5)
    base = ["".join(r.choices("abcé", k=k)) for k in (7, 8, 8, 9, 10, 13, 14) for _ in range(3)]
    words = []
    for word in base:
        words += [word] * 60
        for _ in range(12):
            at, letter = r.randrange(len(word) + 1), r.choice("abcdé")
            edited = word[:at] + r.choice(["", letter]) + word[at + r.randrange(2):]
            words += [edited] * r.choice([1, 2, 5])
    # A chain of forms: each is ten times as frequent as the one before.
    words += ["straight"] * 400 + ["straigth"] * 3 + ["straigh"] * 40 + ["straih"] * 9 + ["traigh"] * 3 + ["sraigh"] * 2
    words += ["kettles"] * 200 + ["kettlez"] * 20 + ["kettlezz"] * 2
    r.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    assert variants(spark, texts) == plain_variants(words)


def test_only_latin_capitals_are_lowered(spark):
    assert variants(spark, ["ÉCLAIRS-Éclairs", None, "", "1234567 short", "x" * 100000 + " " + "x" * 100000]) == [
        ("x" * 100000, "None", "x" * 100000, 2, 0, 0), ("Éclairs", "None", "Éclairs", 2, 0, 0)]


def test_no_documents(spark):
    assert variants(spark, []) == []
