"""Frequent phrases of long and overlapping repeats against plain Python."""

import random
from collections import Counter

from tessera.operators.ngrams import frequent_phrases


def test_long_repeats(spark, monkeypatch):
    """Made-up lines: a long one copied and cut at many places, one word over and over, blanks."""
    rng = random.Random(5)
    long = [f"w{rng.randrange(60)}" for _ in range(130)]
    lines = [" ".join(long)] * 4 + ["  ".join(long[i : i + 70]) for i in range(0, 60, 7)] + ["a " * 37, "a\ta", "", " ", " ".join(long[::-1])] + ["once"] * 4
    want = Counter()
    for line in lines:
        words = line.split()
        want.update((n, " ".join(words[i : i + n])) for n in range(1, len(words) + 1) for i in range(len(words) - n + 1))
    want = {phrase: c for phrase, c in want.items() if c >= 4}
    frame = type(spark.range(1))
    rounds, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    found = frequent_phrases(spark.createDataFrame([("p", i, x) for i, x in enumerate(lines)], "path string, line_no long, line string"), 4).collect()
    assert max(n for n, _ in want) == 130 and len(found) == len(want)
    assert {(r.n, r.ngram): r.occurrences for r in found} == want
    assert 0 < len(rounds) <= 9


def test_nothing_is_frequent(spark):
    rows = spark.createDataFrame([("p", 1, "one two")], "path string, line_no long, line string")
    assert frequent_phrases(rows, 2).count() == 0 and frequent_phrases(rows.limit(0), 1).count() == 0
