"""Every job with a DuckDB restatement gives the same rows as that statement."""

import pytest

from reelcat import jobs
from reelcat.operators.duckdb_sql import STATEMENTS
from tests.compare import duckdb_rows, normalise, same_rows
from tests.conftest import data_root

ORDERED = {"genre_ratings", "country_ratings", "actor_ratings", "director_ratings", "top_global_ratings",
           "weighted_rating_ranking", "most_credited_people", "vote_velocity_top_titles"}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_duckdb(spark, name, fresh_warehouse):
    root = data_root("sf0.01")
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_rows(STATEMENTS[name], root)
    ok, detail = same_rows(got, want)
    assert ok, detail
    if name in ORDERED:
        assert normalise(got) == normalise(want)
