import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from rafline.llm import spelling


def edits(word, letters):
    """All texts one edit away from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters} - {word}


def brute_variants(texts, min_length, min_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in seen.items() if len(w) >= min_length and c >= min_count}
    letters = {c for w in n for c in w}
    near = {w: [x for x in edits(w, letters) if x in n and x != w] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts(rng, words):
    """Invented words, some misspelled again and again."""
    texts = []
    for _ in range(400):
        line = []
        for _ in range(40):
            word = words[int(len(words) * rng.random() ** 3)]
            for _ in range(rng.choice((0, 0, 0, 0, 1, 2))):
                i = rng.randrange(len(word))
                word = word[:i] + rng.choice(("", "é", "b", "ab")) + word[i + 1 :]
            line.append(word.upper() if rng.random() < 0.1 else word)
        texts.append(rng.choice((" ", ", ", "1", "\n")).join(line))
    return texts + [None, "", "short", "É" * 9 + " " + "é" * 9]


def test_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéÿs") for _ in range(rng.randint(4, 9))) for _ in range(120)]
    texts = made_up_texts(rng, words)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    want = brute_variants(texts, 4, 2, 3)
    assert len({w[2] for w in want if w[1] and w[2] != w[1]}) > 0
    for size in (spelling.SUBTREE_WORDS, 30):
        monkeypatch.setattr(spelling, "SUBTREE_WORDS", size)
        got = spelling.spelling_variants(docs, 4, 2, 3).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_one_edit():
    long = "abcdefghij" * 4
    pairs = [("colour", "color", 1), ("abc", "abd", 1), ("bc", "abc", 1), ("aab", "ab", 1), ("abcd", "badc", 0), ("abc", "acb", 0), ("abc", "abcde", 0)]
    pairs += [(long, long + "a", 1), (long, long[:20] + "x" + long[21:], 1), (long, long[:20] + "xx" + long[22:], 0), (long[:24], long[:25], 1), (long[:24], "x" + long[:24], 1)]
    letters = spelling.Letters(pa.array([w for pair in pairs for w in pair[:2]]))
    first = np.arange(0, 2 * len(pairs), 2)
    for a, b in ((first, first + 1), (first + 1, first)):
        assert letters.one_edit(a, b).astype(int).tolist() == [near for *_, near in pairs]
