"""Delivered-line parsing: quoting, field counts, headers and problem lists."""

import pytest

from reelcat.schema import LANDING_LINES_SCHEMA, SPECS
from reelcat.sources import landing

RATINGS = "d/2027-01-02/title.ratings.s0000.tsv.gz"
NAMES = "d/2027-01-02/name.basics.s0000.tsv.gz"
EPISODES = "d/2027-01-02/title.episode.s0000.tsv.gz"


@pytest.fixture()
def lines(spark):
    # Made-up delivery lines, some deliberately broken (repeated keys, bad numbers, extra fields).
    rows = [
        (RATINGS, 1, "tconst\taverageRating\tnumVotes"),
        (RATINGS, 2, "tt1\t7.5\t100"),
        (RATINGS, 3, ""),
        (RATINGS, 4, "tt1\t7.6\t12.0"),
        (RATINGS, 5, "tt2\tabc\t5"),
        (RATINGS, 6, "tt9\t6.0\t7"),
        (RATINGS, 7, "tt4\t6.0"),
        (RATINGS, 8, "tt2\t1\t2\t3"),
        (RATINGS, 9, '"tt3\tx"\t5.0\t3'),
        (RATINGS, 10, "tt3\t6.1\t3000000000"),
        (NAMES, 1, "nconst\tname\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles"),
        (NAMES, 2, 'nm1\t"Ann ""The"" B"\t1950\t\\N\tactor\ttt1'),
        (NAMES, 3, "nm2\tNA\t12.5\t\\N\t\\N\t\\N"),
        (EPISODES, 1, "tconst\tparentTconst\tseasonNumber\tepisodeNumber"),
        (EPISODES, 2, "tt5\ttt1\t1.0\t2"),
        (EPISODES, 3, "tt6\ttt404\t\\N\t\\N"),
    ]
    return spark.createDataFrame(rows, LANDING_LINES_SCHEMA)


@pytest.fixture()
def titles(spark):
    return spark.createDataFrame([(t, "movie", "x", "x", "0", "\\N", "\\N", "\\N", "\\N") for t in ("tt1", "tt2", "tt3", "tt4")],
                                 SPECS["title_basics"].raw_schema)


def test_ratings_rows_and_problems(lines, titles):
    got = {r.line_number: r for r in landing.typed_ratings_rows(lines, titles).collect()}
    assert sorted(got) == [2, 4, 5, 6, 7, 9, 10]
    assert got[2].problems == ["duplicate_key"] and got[4].problems == ["duplicate_key"]
    assert got[4].numVotes == 12
    assert got[5].problems == ["bad_number"] and got[5].averageRating is None
    assert got[6].problems == ["orphan"]
    assert got[7].problems == ["not_null"] and got[7].numVotes is None
    assert got[9].tconst == "tt3\tx" and got[9].problems == ["orphan"]
    assert got[10].problems == ["bad_number"]


def test_quarantine_and_line_accounting(lines, titles, spark):
    q = {(r.file_name, r.line_number): r.reason for r in landing.quarantine_landing_lines(lines).collect()}
    assert q == {(RATINGS, 8): "too_many_fields", (NAMES, 1): "bad_header"}
    kept = (landing.typed_ratings_rows(lines, titles).count() + landing.typed_name_rows(lines).count()
            + landing.typed_episode_rows(lines, titles).count())
    blank = 1
    good_headers = 2
    assert kept + len(q) + blank + good_headers == lines.count()


def test_names_unquote_doubled_quotes_and_fill(lines):
    got = {r.line_number: r for r in landing.typed_name_rows(lines).collect()}
    assert got[2].primaryName == 'Ann "The" B' and got[2].birthYear == 1950 and got[2].knownForTitles == ["tt1"]
    assert got[3].primaryName == "Unknown" and got[3].birthYear is None and got[3].problems == ["bad_number"]
    assert got[3].primaryProfession == []


def test_episodes_orphan_parent(lines, titles):
    got = {r.line_number: r for r in landing.typed_episode_rows(lines, titles).collect()}
    assert got[2].seasonNumber == 1 and got[2].problems == []
    assert got[3].problems == ["orphan"]


def test_reordered_header_is_read_by_name(spark, titles):
    # Made-up delivery whose header lists the votes first.
    rows = [(RATINGS, 1, "numVotes\ttconst\taverageRating"), (RATINGS, 2, "100\ttt1\t7.5")]
    row = landing.typed_ratings_rows(spark.createDataFrame(rows, LANDING_LINES_SCHEMA), titles).first()
    assert (row.tconst, float(row.averageRating), row.numVotes, row.problems) == ("tt1", 7.5, 100, [])
