"""Spelling variants: groups of words that differ by one letter from a more frequent word.

Words are arranged in a trie by how often they use each group of letters, one group a level. A
word and another one edit away differ by one letter too many in one group, one too few in
another, or neither, so the search goes down the trie with a budget of one surplus and one
deficit letter. The few words that it reaches are compared letter by letter.

The top levels of the trie are dealt over the cluster: a word visits its own subtree and those
within the budget that come after it, so each pair meets once. A subtree with more than
``SUBTREE_WORDS`` words is cut into blocks, all of which its visitors search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm import hashing, tables

#: Letters of words: A-Z and the letters U+00C0 to U+00FF, accents and all.
BETWEEN_WORDS = "[^a-zÀ-ÿ]+"
#: Levels of the trie: letters from the most frequent one on, then six groups of accented ones.
LEVELS = "etaoinsrhldcumfpgwybvkxjqz"
LETTER_GROUPS = len(LEVELS) + 6
_GROUP = np.array([LEVELS.find(chr(c)) if chr(c) in LEVELS else len(LEVELS) + c % 6 for c in range(256)])
#: Words with more letters of one group than this are told apart by comparison only.
MOST_COUNTED = 1000
SUBTREE_WORDS = 2_000
LEAF_WORDS = 32
ROWS_PER_TASK = 200_000
#: Letters compared at each end of a word at once; longer words are compared one by one.
COMPARED_LETTERS = 24
_LEVEL_KEYS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, LETTER_GROUPS, np.uint64)


def _count_words(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            for row, _, bounds in hashing.chunks(texts):
                lower = pc.ascii_lower(pc.fill_null(texts.slice(row, len(bounds) - 1), ""))
                words = pc.split_pattern_regex(lower, BETWEEN_WORDS).flatten()
                counts = words.filter(pc.greater_equal(pc.utf8_length(words), min_length)).value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])

    return run


def frequent_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Words of at least ``min_length`` letters, with A-Z in lower case, that occur ``min_count`` times or more."""
    counts = docs.select("text").mapInArrow(_count_words(max(1, min_length)), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def letter_counts(words: pa.Array) -> np.ndarray:
    """How many letters of each group every word has."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = _GROUP[np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)]
    cells = np.repeat(np.arange(len(words)) * LETTER_GROUPS, lengths) + letters
    counts = np.bincount(cells, minlength=len(words) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS)
    return np.minimum(counts, MOST_COUNTED).astype(np.int16)


def _visits(depth: int):
    """Subtrees that a word must visit: its own one, where it lives, and later ones within the budget."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch["word"])
            own = (counts[:, :depth].astype(np.uint64) * _LEVEL_KEYS[:depth]).sum(1, dtype=np.uint64)
            everyone = np.arange(len(own))
            found = [(everyone, own, True)] + [(everyone, own + _LEVEL_KEYS[more], False) for more in range(depth)]
            for less in range(depth):
                has = np.flatnonzero(counts[:, less])
                found += [(has, own[has] + _LEVEL_KEYS[more] - _LEVEL_KEYS[less], False) for more in range(less)]
            for rows, keys, lives in found:
                words = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([words["word"], words["n"], pa.array(keys.view(np.int64)), pa.array(np.full(len(rows), lives))], ["word", "n", "subtree", "lives"])

    return run


def within_budget(words: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, word) whose letter counts differ by at most one surplus and one deficit letter.

    ``words`` are rows of letter counts in lexical order, which makes every node of the trie a
    range of rows. All queries go down together, each as far as its budget allows.
    """
    words, queries = np.ascontiguousarray(words.T), np.ascontiguousarray(queries.T)
    budget = np.ones(queries.shape[1], np.int16)
    stack = [(0, 0, words.shape[1], np.arange(len(budget)), budget, budget)]
    while stack:
        level, low, high, active, surplus, deficit = stack.pop()
        if high - low <= LEAF_WORDS or level == len(words):
            for at in range(0, len(active), 20_000):
                part = slice(at, at + 20_000)
                more, less = np.zeros((2, len(active[part]), high - low), np.int16)
                for asked, has in zip(queries[level:, active[part]], words[level:, low:high]):
                    change = asked[:, None] - has
                    extra = np.maximum(change, 0)
                    more += extra
                    less += extra - change
                query, word = np.nonzero((more <= surplus[part, None]) & (less <= deficit[part, None]))
                yield active[part][query], low + word
            continue
        column = words[level, low:high]
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1), high - low]
        change = queries[level, active]
        for a, b in zip(cuts[:-1], cuts[1:]):
            more = change - column[a]
            fits = (more <= surplus) & (-more <= deficit)
            if fits.any():
                more = more[fits]
                stack.append((level + 1, low + a, low + b, active[fits], surplus[fits] - np.maximum(more, 0), deficit[fits] - np.maximum(-more, 0)))


class Letters:
    """Words side by side from their first and from their last letters, to compare many pairs at once."""

    def __init__(self, words: pa.Array):
        self.words = words
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
        row = np.repeat(np.arange(len(words)), self.lengths)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.ends = []
        for at in (place, self.lengths[row] - 1 - place):
            table, near = np.zeros((len(words), COMPARED_LETTERS), np.uint8), at < COMPARED_LETTERS
            table[row[near], at[near]] = letters[near]
            self.ends.append(table)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether different words become equal by one inserted, deleted or replaced letter.

        They do if the letters they share at both ends are all but one of the longer word's.
        """
        shared = sum(np.argmin(table[a] == table[b], 1) for table in self.ends)
        longer = np.maximum(self.lengths[a], self.lengths[b])
        found = (shared >= longer - 1) & (np.abs(self.lengths[a] - self.lengths[b]) <= 1)
        for i in np.flatnonzero(longer > COMPARED_LETTERS):
            x, y = sorted((self.words[int(k)].as_py() for k in (a[i], b[i])), key=len)
            same = next((k for k, (u, v) in enumerate(zip(x, y)) if u != v), len(x))
            found[i] = x[same + (len(x) == len(y)) :] == y[same + 1 :]
        return found


def _near_in_subtrees(block: pa.Table) -> pa.Table:
    """Both directions of each pair of near words that meets in some subtrees."""
    block = block.combine_chunks().sort_by([("subtree", "ascending"), ("block", "ascending"), ("word", "ascending")])
    words = block["word"].combine_chunks()
    lives, home = block["lives"].to_numpy(), block["home"].to_numpy()
    counts, letters = letter_counts(words), Letters(words)
    keys = np.stack([block["subtree"].to_numpy(), block["block"].to_numpy()], 1)
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
    near = [np.zeros((2, 0), np.int64)]
    for a, b in zip([0, *cuts], [*cuts, len(words)]):
        living = a + np.flatnonzero(lives[a:b])
        living = living[np.lexsort(counts[living].T[::-1])]
        for query, word in within_budget(counts[living], counts[a:b]):
            query, word = a + query, living[word]
            # Words of one subtree would meet twice, so only the first one counts as a visitor.
            once = ~home[query] | (query < word)
            query, word = query[once], word[once]
            near.append(np.stack([query, word])[:, letters.one_edit(query, word)])
    left, right = np.concatenate(near, 1)
    ends, others = np.concatenate([left, right]), np.concatenate([right, left])
    return pa.table({"word": words.take(pa.array(ends)), "other": words.take(pa.array(others)), "other_n": block["n"].to_numpy()[others]})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``words`` (``word``, ``n``) that are one edit apart: ``word, other, other_n``."""
    depth = min(LETTER_GROUPS, max(0, words.count() // SUBTREE_WORDS).bit_length())
    visits = words.mapInArrow(_visits(depth), "word string, n long, subtree long, lives boolean")
    sizes = visits.filter("lives").groupBy("subtree").agg(F.ceil(F.count("*") / SUBTREE_WORDS).alias("blocks"))
    placed = visits.join(sizes, "subtree").select(
        "word", "n", "subtree", F.col("lives").alias("home"), F.pmod(F.xxhash64("word"), "blocks").alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    )
    placed = tables.cut(placed.select("word", "n", "subtree", "block", "home", (F.col("home") & (F.col("own") == F.col("block"))).alias("lives")))
    tasks = placed.count() // ROWS_PER_TASK * 2 + 24
    return placed.groupBy(F.pmod(F.xxhash64("subtree", "block"), F.lit(tasks))).applyInArrow(_near_in_subtrees, "word string, other string, other_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the end; each round doubles the distance covered."""
    roots = tables.cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = F.col("next").isNotNull().alias("moved")
        roots = tables.cut(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), moved))
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The likely correct form of every word that has one, found by spelling and frequency.

    Reads ``text`` only; null and empty texts have no words, and no words give no rows. Returns for each
    frequent word: its count ``n``; the number ``n_near`` of words one edit away; the most
    frequent of them as ``form`` with its count ``form_n``, if that is ``ratio`` times ``n`` or more (else
    null; among equals the first in code-point order); and ``root``, the last word that forms lead to.
    """
    words = tables.cut(frequent_words(docs, min_length, min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rank")
    trusted = F.coalesce(form_n >= ratio * F.col("n"), F.lit(False))
    found = tables.cut(
        words.join(near, "word", "left").select(
            "word", F.when(trusted, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(trusted, form_n).alias("form_n")
        )
    )
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
