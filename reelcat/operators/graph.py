"""Co-credit graph jobs, computed on the person-title bipartite graph.

The co-credit graph links two people credited on the same title.  Its edges
are never materialised: a title with one very prolific person would otherwise
expand into pairs with everyone that person ever worked with.  Instead every
step passes messages person -> title -> person over the distinct credits,
which is linear in the credits.  Iterations run as DataFrame jobs; lineage is
cut with reliable checkpoints in the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.session import checkpoint_dir

DAMPING = 0.85
# Edges of one person or title that are kept together.
PART_CREDITS = 100_000


def credit_edges(credits: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst) credits: the bipartite edges."""
    return credits.select("tconst", "nconst").where(F.col("tconst").isNotNull() & F.col("nconst").isNotNull()).distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class SpreadEdges:
    """Edges stored by one end (``key``), the edges of a much-credited key dealt over several parts."""

    key: str
    edges: DataFrame
    parts: DataFrame

    def join(self, messages: DataFrame) -> DataFrame:
        """Edges with the message of their key; only the messages are shuffled, one copy per part.

        The edges stay in stored order, by their other end, so messages sent on to that end compress well.
        """
        last = F.coalesce(F.col("_parts"), F.lit(1)) - 1
        copies = messages.join(self.parts, self.key, "left").withColumn(
            "_part", F.explode(F.sequence(F.lit(0), last))).drop("_parts")
        return self.edges.join(copies.hint("shuffle_hash"), [self.key, "_part"]).drop("_part")


@contextmanager
def colocated_edges(edges: DataFrame, part_credits: int = PART_CREDITS):
    """The edges written twice as bucketed tables, by person and by title.

    Joins of per-person or per-title messages with these tables need no
    shuffle of the edges, so each iteration moves only the messages.  A person
    or title with more than ``part_credits`` edges is dealt over enough parts
    that no bucket has to hold them all.  The tables are managed tables of the
    session catalog; they are dropped when the block ends.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffix = uuid.uuid4().hex[:12]
    names, spread = [], []
    try:
        for key, other in (("nconst", "tconst"), ("tconst", "nconst")):
            stored, parts = f"reelcat_edges_by_{key}_{suffix}", f"reelcat_parts_of_{key}_{suffix}"
            names += [stored, parts]
            (edges.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / part_credits).cast("int").alias("_parts"))
             .where(F.col("_parts") > 1).write.saveAsTable(parts))
            part = F.pmod(F.xxhash64(other), F.coalesce(F.col("_parts"), F.lit(1))).cast("int")
            # Hashed like the buckets, so each bucket is written by one task as one file.
            (edges.join(spark.table(parts), key, "left").select("nconst", "tconst", part.alias("_part"))
             .repartition(buckets, key, "_part")
             .write.bucketBy(buckets, key, "_part").sortBy(other).saveAsTable(stored))
            spread.append(SpreadEdges(key, spark.table(stored), spark.table(parts)))
        yield tuple(spread)
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def co_credit_components(credits: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """Each person's component, named by its smallest nconst.

    Min-label propagation: a title takes the smallest label of its people,
    a person the smallest label of its titles and then the label of that
    label, until no label changes.
    """
    edges = _cut(credit_edges(credits))
    labels = _cut(edges.select("nconst").distinct().select("nconst", F.col("nconst").alias("label")))
    with colocated_edges(edges) as (by_person, by_title):
        held = None
        for i in count():
            title_label = by_person.join(labels).groupBy("tconst").agg(F.min("label").alias("tlabel"))
            offered = by_title.join(title_label).groupBy("nconst").agg(F.min("tlabel").alias("offer"))
            proposed = labels.join(offered, "nconst", "left").select(
                "nconst", "label", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("_prop"))
            # Pointer jumping: also take the label of one's label, so long chains
            # settle in a logarithmic number of rounds.
            via = proposed.select(F.col("nconst").alias("_via"), F.col("_prop").alias("_via_label"))
            new = proposed.join(via, proposed["_prop"] == via["_via"], "left").select(
                "nconst", "label", F.least(F.col("_prop"), F.coalesce(F.col("_via_label"), F.col("_prop"))).alias("_new"))
            new = _cut(new) if (i + 1) % checkpoint_every == 0 else new.persist()
            changed = new.where(F.col("_new") != F.col("label")).limit(1).count()
            labels = new.select("nconst", F.col("_new").alias("label"))
            if held is not None:
                held.unpersist()
            held = new
            if changed == 0:
                result = _cut(labels.select("nconst", F.col("label").alias("component")))
                held.unpersist()
                return result


def most_credited_person(credits: DataFrame) -> DataFrame:
    """One-row frame with the person holding the most credit rows (ties: smallest nconst)."""
    counts = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("nconst")).limit(1).select("nconst")


def degrees_of_separation(credits: DataFrame, source: str | None = None, checkpoint_every: int = 10) -> DataFrame:
    """Fewest co-credit steps from ``source`` (default: the most credited person) to every reachable person."""
    edges = _cut(credit_edges(credits))
    if source is None:
        start = most_credited_person(credits)
    else:
        start = edges.where(F.col("nconst") == source).select("nconst").distinct()
    frontier = _cut(start.select("nconst", F.lit(0).alias("distance")))
    visited = frontier
    seen_titles = _cut(edges.limit(0).select("tconst"))
    with colocated_edges(edges) as (by_person, by_title):
        for d in count(1):
            titles = by_person.join(frontier.select("nconst")).select("tconst").distinct()
            titles = _cut(titles.join(seen_titles, "tconst", "left_anti"))
            people = by_title.join(titles).select("nconst").distinct()
            people = _cut(people.join(visited.select("nconst"), "nconst", "left_anti")
                          .select("nconst", F.lit(d).alias("distance")))
            if people.isEmpty():
                break
            # Levels stay separate; now and then they are folded to keep the plan short.
            seen_titles, visited = seen_titles.unionByName(titles), visited.unionByName(people)
            if d % checkpoint_every == 0:
                seen_titles, visited = _cut(seen_titles), _cut(visited)
            frontier = people
    return visited.select("nconst", F.col("distance").cast("int").alias("distance"))


def person_pagerank(credits: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5,
                    max_iterations: int = 300, checkpoint_every: int = 5) -> DataFrame:
    """Stationary random-walk importance over the co-credit graph weighted by shared titles.

    With w(i, j) the titles two people share, a walker at j moves to i with
    probability w(j, i) / W(j), W(j) being the sum of j's weights.  People
    without co-credits spread their rank evenly, as do all walkers with
    probability 1 - damping; so each person receives the same ``base`` rank, which
    is all that people without co-credits have.  For the others s = rank / W solves

        W(i) s(i) - damping * sum_j w(i, j) s(j) = base

    whose matrix is symmetric and positive definite.  Conjugate gradients, scaled
    by W, need few iterations for it, also where groups of people are hardly
    linked.  The sum over j is that over i's titles t of (T(t) - s(i)) with T(t) the
    sum of s over t's people: two aggregations over the credits.  Iterates until
    the largest change of any rank, relative to that rank, is below ``tolerance``;
    raises an error if ``max_iterations`` do not get there.
    """
    edges = _cut(credit_edges(credits))
    sizes = edges.groupBy("tconst").agg(F.count(F.lit(1)).alias("_size"))
    shared = edges.join(sizes.where(F.col("_size") >= 2), "tconst")
    shared = _cut(shared.select("nconst", "tconst", "_size"))
    nodes = edges.select("nconst").distinct()
    degree = shared.groupBy("nconst").agg(F.sum(F.col("_size") - 1).alias("W"), F.count(F.lit(1)).alias("k"))
    nodes = _cut(nodes.join(degree, "nconst", "left").select(
        "nconst", F.coalesce("W", F.lit(0)).cast("double").alias("W"), F.coalesce("k", F.lit(0)).alias("k")))
    totals = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("W") > 0).alias("linked"), F.sum("W").alias("w")).first()
    n, linked, total_w = int(totals["n"]), int(totals["linked"]), float(totals["w"] or 0.0)
    if n == 0:
        return nodes.select("nconst", F.lit(0.0).alias("rank"))
    base = (1 - damping) / (n - damping * (n - linked))
    alone = nodes.where(F.col("W") == 0).select("nconst", F.lit(base).alias("rank"))
    if linked == 0:
        return alone
    # Start from the walk's stationary distribution without teleports: rank in
    # proportion to W, which makes s the same for everyone.
    start = linked * base / ((1 - damping) * total_w)
    residual = F.lit(base) - (1 - damping) * start * F.col("W")
    state = nodes.where(F.col("W") > 0).select("nconst", "W", "k", F.lit(start).alias("s"), residual.alias("r"), (residual / F.col("W")).alias("p"))
    size = state.agg(F.sum(F.col("r") * F.col("r") / F.col("W"))).first()[0]
    with colocated_edges(shared.select("nconst", "tconst")) as (by_person, by_title):
        held = None
        for i in range(max_iterations):
            # Messages in single precision: it is ample for a correction and takes less room.
            title_sum = by_person.join(state.select("nconst", F.col("p").cast("float").alias("_p"))).groupBy("tconst").agg(
                F.sum("_p").cast("float").alias("_T"))
            incoming = by_title.join(title_sum).groupBy("nconst").agg(F.sum("_T").alias("_in"))
            applied = F.col("W") * F.col("p") - damping * (F.col("_in") - F.col("k") * F.col("p"))
            new = state.join(incoming, "nconst").select("nconst", "W", "k", "s", "r", "p", applied.alias("q"))
            new = _cut(new) if (i + 1) % checkpoint_every == 0 else new.persist()
            curvature = new.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
            step = size / curvature if curvature else 0.0
            s, r = F.col("s") + step * F.col("p"), F.col("r") - step * F.col("q")
            stats = new.agg(F.max(F.abs(step * F.col("p") / s)).alias("delta"), F.sum(r * r / F.col("W")).alias("size")).first()
            turn = stats["size"] / size if size else 0.0
            size = stats["size"]
            state = new.select("nconst", "W", "k", s.alias("s"), r.alias("r"), (r / F.col("W") + turn * F.col("p")).alias("p"))
            if held is not None:
                held.unpersist()
            held = new
            if stats["delta"] < tolerance:
                result = _cut(state.select("nconst", (F.col("W") * F.col("s")).alias("rank")).unionByName(alone))
                held.unpersist()
                return result
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iterations} iterations")
