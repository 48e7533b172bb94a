"""Matching outside names to titles, by hand and against comparing every pair."""

import random

from pyspark.sql import functions as F

from reelcat.functions.text import normalise_value
from reelcat.operators.matching import entry_keys, match_titles

TITLES = "tconst string, primaryTitle string, originalTitle string, startYear int"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def matched(spark, entries, titles, votes):
    rows = match_titles(spark.createDataFrame(entries, "entry_id string, name string, year int"),
                        spark.createDataFrame(titles, TITLES),
                        spark.createDataFrame(votes, "tconst string, numVotes int")).collect()
    assert len(rows) == len(entries)
    return {r.entry_id: (r.tconst, r.distance) for r in rows}


def test_choice_between_titles(spark):
    # Made-up titles.
    titles = [("t1", "The Harbour", "Der Hafen", 2001), ("t2", "The Harbour", "The Harbour", 2001),
              ("t3", "The Harbor", "The Harbor", 2001), ("t4", "The Harbour", "The Harbour", 2002), ("t5", "Up", "Up", 2001)]
    entries = [("votes", "the  HARBOUR", 2001), ("nearest", "The Harbr", 2001), ("original", "Der Hafn", 2001), ("year", "The Harbour", 2003),
               ("short", "U", 2001), ("far", "The Hrbxxr", 2001), ("null name", None, 2001), ("null year", "Up", None)]
    assert matched(spark, entries, titles, [("t2", 9), ("t1", 5)]) == {
        "votes": ("t2", 0), "nearest": ("t3", 1), "original": ("t1", 1), "year": (None, None), "short": ("t5", 1),
        "far": (None, None), "null name": (None, None), "null year": (None, None)}


def test_equals_comparing_every_pair(spark):
    draw = random.Random(4)
    letters = "abé漢\U0001f600"
    name = lambda: "".join(draw.choices(letters, k=draw.randrange(1, 9)))
    titles = [(f"t{i:03}", name(), name(), 2000 + i % 2) for i in range(120)]
    votes = [(t[0], draw.randrange(4)) for t in titles[::2]]
    entries = [(f"e{i}", name(), 2000 + i % 2) for i in range(150)]
    counted, expected = dict(votes), {}
    for entry, wanted, year in entries:
        near = [(min(distance(normalise_value(wanted), normalise_value(n)) for n in t[1:3]), -counted.get(t[0], -1), t[0])
                for t in titles if t[3] == year]
        best = min(near)
        expected[entry] = (best[2], best[0]) if best[0] <= 2 else (None, None)
    assert matched(spark, entries, titles, votes) == expected


def test_few_keys_per_entry(spark):
    name = F.lit("abcdefghijklmnopqrstuvwxyz")
    sizes = spark.range(1).select(*(F.size(entry_keys(name, slips)).alias(str(slips)) for slips in (1, 2))).first()
    assert sizes["1"] <= 6 and sizes["2"] <= 19
