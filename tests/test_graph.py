"""Co-credit graph jobs against brute-force computations in plain Python."""

from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.operators import graph
from tests.conftest import data_root


@pytest.fixture(scope="module")
def credits(spark):
    return jobs.Snapshot(spark, data_root("sf0.001")).clean("title_principals").persist()


@pytest.fixture(scope="module")
def adjacency(credits):
    cast = defaultdict(set)
    for r in credits.select("tconst", "nconst").collect():
        cast[r.tconst].add(r.nconst)
    weights = defaultdict(lambda: defaultdict(int))
    nodes = set()
    for people in cast.values():
        nodes |= people
        for a in people:
            for b in people:
                if a != b:
                    weights[a][b] += 1
    return nodes, weights


def test_components(credits, adjacency):
    nodes, weights = adjacency
    got = {r.nconst: r.component for r in graph.co_credit_components(credits).collect()}
    want = {}
    for n in sorted(nodes):
        if n in want:
            continue
        seen, queue = {n}, deque([n])
        while queue:
            for m in weights[queue.popleft()]:
                if m not in seen:
                    seen.add(m)
                    queue.append(m)
        label = min(seen)
        for m in seen:
            want[m] = label
    assert got == want


def test_degrees_of_separation(credits, adjacency):
    nodes, weights = adjacency
    got = {r.nconst: r.distance for r in graph.degrees_of_separation(credits).collect()}
    counts = defaultdict(int)
    for r in credits.select("nconst").collect():
        counts[r.nconst] += 1
    source = min(counts, key=lambda n: (-counts[n], n))
    want, queue = {source: 0}, deque([source])
    while queue:
        n = queue.popleft()
        for m in weights[n]:
            if m not in want:
                want[m] = want[n] + 1
                queue.append(m)
    assert got == want
    assert graph.degrees_of_separation(credits, source="nobody").count() == 0


def test_pagerank_matches_linear_solve(credits, adjacency):
    nodes, weights = adjacency
    order = sorted(nodes)
    index = {n: i for i, n in enumerate(order)}
    n = len(order)
    m = np.zeros((n, n))
    dangling = np.zeros(n)
    for j in order:
        total = sum(weights[j].values())
        if total == 0:
            dangling[index[j]] = 1.0
        for i, w in weights[j].items():
            m[index[i], index[j]] = w / total
    # rank = 0.15/N + 0.85 (M rank + (d . rank)/N)  =>  (I - 0.85 (M + 1 d^T / N)) rank = 0.15/N
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = {r.nconst: r.rank for r in graph.person_pagerank(credits).collect()}
    assert set(got) == set(order)
    rel = max(abs(got[k] - exact[index[k]]) / exact[index[k]] for k in order)
    assert rel < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_pagerank_of_hardly_linked_groups_takes_few_iterations(spark):
    # Made-up credits: two groups of casts that one title links, and a person who is always alone.
    rows = [(f"{g}{(i * step) % 40}", f"{g}t{i}") for g, people in (("a", 2), ("b", 6)) for i in range(60) for step in range(1, people + 1)]
    rows += [("a1", "link"), ("b1", "link"), ("alone", "solo")]
    credits = spark.createDataFrame(rows, "nconst string, tconst string")
    got = {r.nconst: r.rank for r in graph.person_pagerank(credits, max_iterations=25).collect()}
    order = sorted({n for n, _ in rows})
    titles = sorted({t for _, t in rows})
    member = np.zeros((len(order), len(titles)))
    for n, t in rows:
        member[order.index(n), titles.index(t)] = 1
    weight = member @ member.T
    np.fill_diagonal(weight, 0)
    total = weight.sum(0)
    moves = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / len(order))
    exact = np.linalg.solve(np.eye(len(order)) - 0.85 * moves, np.full(len(order), 0.15 / len(order)))
    assert max(abs(got[n] / e - 1) for n, e in zip(order, exact)) < 1e-5


def test_components_on_a_long_chain(spark):
    from reelcat.schema import SPECS
    # Made-up credits forming one path: title i links person i and person i + 1.
    rows = [(f"t{i:03d}", 1, f"p{i:03d}", "actor", None, None) for i in range(64)] + \
           [(f"t{i:03d}", 2, f"p{i + 1:03d}", "actor", None, None) for i in range(64)]
    chain = spark.createDataFrame(rows, SPECS["title_principals"].schema)
    got = {r.nconst: r.component for r in graph.co_credit_components(chain).collect()}
    assert len(got) == 65 and set(got.values()) == {"p000"}


def test_hot_person_and_hot_title_are_spread_over_tasks(spark):
    # Made-up credits: one person on a third of them, one title with another third.
    rows = ([("hot", f"t{i}") for i in range(1000)] + [(f"p{i}", "big") for i in range(1000)]
            + [(f"q{i}", f"u{i % 500}") for i in range(1000)] + [("hot", "big")])
    edges = spark.createDataFrame(rows, "nconst string, tconst string")
    with graph.colocated_edges(edges, part_credits=50) as spread:
        for side in spread:
            buckets = side.edges.groupBy(F.input_file_name()).count().collect()
            assert max(r["count"] for r in buckets) < 1000
            messages = edges.select(side.key).distinct().withColumn("m", F.upper(side.key))
            got = sorted((r.nconst, r.tconst) for r in side.join(messages).where(F.col("m") == F.upper(side.key)).collect())
            assert got == sorted(rows)
