"""Runs of repeating words against a comparison of all stretches, for texts made up of few words."""

import random

import numpy as np

from tickvault.llm import repetitions
from tickvault.llm.repetitions import SquareCatchers, collapse_runs, runs_by_comparison, word_runs


def runs_by_definition(words, least):
    """Every stretch with its smallest period, kept if it is long enough and can't grow."""

    def repeats(first, last, period):
        return all(words[i] == words[i - period] for i in range(first + period, last))

    found = []
    for first in range(len(words)):
        for last in range(first + least, len(words) + 1):
            period = next((p for p in range(1, (last - first) // 2 + 1) if repeats(first, last, p)), None)
            if period is None:
                continue
            longer = (first and repeats(first - 1, last, period)) or (last < len(words) and repeats(first, last + 1, period))
            if not longer:
                found.append([first, last, period])
    return found


def made_up_text(rng, most):
    words = [rng.randint(0, rng.randint(0, 2)) for _ in range(rng.randint(0, most))]
    if len(words) > 3 and rng.random() < 0.6:
        period, first = rng.randint(1, len(words) // 2), rng.randint(0, len(words) - 1)
        for i in range(first + period, len(words)):
            words[i] = words[i - period]
    return words


def test_runs_equal_their_definition(monkeypatch):
    rng = random.Random(3)
    for _ in range(150):
        texts = [made_up_text(rng, 24) for _ in range(3)]
        starts = np.cumsum([0, *map(len, texts)])
        flat = np.array(sum(texts, []), np.int64)
        least = rng.choice([2, 6, 12])
        monkeypatch.setattr(repetitions, "PIECE", rng.choice([1, 8, 256]))
        expected = [[a + s, b + s, q] for text, s in zip(texts, starts.tolist()) for a, b, q in runs_by_definition(text, least)]
        assert word_runs(flat, starts, least).tolist() == expected
        assert [r for t, s in zip(texts, starts.tolist()) for r in (runs_by_comparison(np.array(t), least) + [s, s, 0]).tolist()] == expected


def test_long_periods_and_pieces():
    rng = np.random.default_rng(4)
    once = rng.integers(0, 1000, 700)
    words = np.concatenate([rng.integers(0, 1000, 333), once, once, once[:100], rng.integers(1000, 2000, 500)])
    assert word_runs(words, np.array([0, len(words)]), 12).tolist() == runs_by_comparison(words, 12).tolist()


def test_squares_are_caught_while_the_text_grows():
    words = np.array([5, 1, 2, 3, 1, 2, 3, 1, 9, 9, 9, 9, 7, 8])
    catchers = SquareCatchers(words, np.array([0, len(words)]), 2)
    catchers.append(6)
    assert catchers.finish().tolist() == []
    catchers.append(9)
    assert catchers.finish().tolist() == [[1, 8, 3]]
    catchers.append(14)
    assert catchers.finish().tolist() == [[1, 8, 3], [8, 12, 1]]


def test_a_wrong_hash_changes_no_result(monkeypatch):
    words = np.array([0, 1, 2, 0, 1, 2, 0, 1, 2, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9] * 2)
    expected = runs_by_comparison(words, 12).tolist()
    monkeypatch.setattr(repetitions, "BASE", 0)
    assert word_runs(words, np.array([0, len(words)]), 12).tolist() == expected


def test_odd_rows(table):
    again = "na " * 20
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, f"a b {again}\x0bbat", 0), (4, f"a b {again}\x0bbat", 0), (5, "x y " * 30_000, 0)]
    found = collapse_runs(table(rows, "doc_id int, text string, runs int")).collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found) == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(1, 20, 1)], "a b na bat"), (4, [(1, 20, 1)], "a b na bat"), (5, [(0, 60_000, 2)], "x y")
    ]
    assert collapse_runs(table([], "doc_id int, text string")).isEmpty()
