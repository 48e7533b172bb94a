"""Cast similarity against an exhaustive computation."""

import random
from collections import defaultdict

from reelcat import jobs
from reelcat.operators.similarity import similar_titles_by_cast
from tests.conftest import data_root


def _exact(credits):
    cast = defaultdict(set)
    for r in credits.select("tconst", "nconst").collect():
        cast[r.tconst].add(r.nconst)
    by_person = defaultdict(set)
    for t, people in cast.items():
        for p in people:
            by_person[p].add(t)
    ranked = {}
    for a, people in cast.items():
        others = set().union(*(by_person[p] for p in people)) - {a}
        ranked[a] = sorted(((len(people & cast[b]) / len(people | cast[b]), b) for b in others),
                           key=lambda x: (-x[0], x[1]))
    return cast, ranked


def _check(got, cast, ranked, k=10):
    """Every title has exactly its ``k`` best partners, in order."""
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.tconst, r.rank)):
        assert r.shared == len(cast[r.tconst] & cast[r.similar_tconst])
        assert r.rank == len(found[r.tconst]) + 1
        found[r.tconst].append((r.jaccard, r.similar_tconst))
    assert found == {title: others[:k] for title, others in ranked.items() if others}


def test_similar_titles_on_snapshot(spark):
    credits = jobs.Snapshot(spark, data_root("sf0.001")).clean("title_principals").persist()
    cast, ranked = _exact(credits)
    _check(similar_titles_by_cast(credits).collect(), cast, ranked)


def test_prolific_people_paths(spark):
    from reelcat.schema import SPECS
    # Made-up credits: p1 and p2 are on every title, so with hot_titles=2 they are prolific.
    rows = []
    for i in range(8):
        people = ["p1", "p2"] + [f"x{i}"] * (i % 3) + [f"y{j}" for j in range(i % 4)]
        for k, p in enumerate(dict.fromkeys(people)):
            rows.append((f"t{i}", k + 1, p, "actor", None, None))
    credits = spark.createDataFrame(rows, SPECS["title_principals"].schema)
    cast, ranked = _exact(credits)
    got = similar_titles_by_cast(credits, k=3, hot_titles=2).collect()
    _check(got, cast, ranked, k=3)


def test_titles_that_share_only_prolific_people(spark):
    from reelcat.schema import SPECS
    # Made-up credits: eight people fill most casts, so many titles share three or more of them and nobody else.
    draw = random.Random(5)
    rows = [(f"t{i}", k, person, "actor", None, None) for i in range(150)
            for k, person in enumerate([*draw.sample([f"p{n}" for n in range(8)], draw.randrange(1, 7)), *(f"x{i}-{n}" for n in range(draw.randrange(5)))])]
    credits = spark.createDataFrame(rows, SPECS["title_principals"].schema)
    cast, ranked = _exact(credits)
    for hot_titles in (1, 12, 1000):
        _check(similar_titles_by_cast(credits, k=4, hot_titles=hot_titles).collect(), cast, ranked, k=4)


def test_more_pairs_are_ranked_by_more_tasks(spark, monkeypatch):
    from reelcat.operators import similarity
    # Made-up credits: 60 titles share one person and make 3540 ordered pairs, 20 more titles share another.
    rows = [(f"t{i}", "p1" if i < 60 else "p2") for i in range(80)] + [(f"t{i}", f"x{i % 7}") for i in range(80)]
    credits = spark.createDataFrame(rows, "tconst string, nconst string")
    cast, ranked = _exact(credits)
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 100)
    got = similar_titles_by_cast(credits)
    assert got.rdd.getNumPartitions() >= 35
    _check(got.collect(), cast, ranked)
