"""Daily reports equal reports computed anew from the ratings that a title had on each day."""

import random
from datetime import date, datetime, timedelta

from reelcat.operators import reports
from reelcat.operators.report_days import rating_views_by_day
from reelcat.schema import RATING_FEED_SCHEMA, SPECS
from reelcat.streaming.report_stream import report_rows
from tests.compare import same_rows
from tests.test_report_upkeep import TITLES, made_tables

START = date(2024, 3, 1)


def made_feed(spark, draw):
    """Made-up feed rows: late, repeated, corrected, unusable and of unknown titles."""
    rows = []
    for number in range(150):
        day = draw.choice([0, 1, 3, 4])
        rows.append({"tconst": f"tt{draw.randrange(TITLES + 5)}", "averageRating": draw.choice(["6.5", "7.0", "8.1", "bad", r"\N"]),
                     "numVotes": draw.choice(["5", "40", "400", "9000", "1.5", r"\N"]), "snapshot_date": START + timedelta(day),
                     "received_at": datetime(2024, 3, 1 + day + draw.randrange(9), draw.randrange(3))})
    rows += rows[:20]
    rows.append({"tconst": "nobody", "averageRating": "1.0", "numVotes": "1", "snapshot_date": START + timedelta(6), "received_at": datetime(2024, 3, 8)})
    return rows, spark.createDataFrame([tuple(r[f.name] for f in RATING_FEED_SCHEMA.fields) for r in rows], RATING_FEED_SCHEMA)


def ratings_on(day, known, feed):
    latest = {t: (date.min, None, votes, rating) for t, (rating, votes) in known.items()}
    for row in feed:
        if row["snapshot_date"] <= day and row["tconst"][2:].isdigit() and int(row["tconst"][2:]) < TITLES \
                and row["averageRating"][0].isdigit() and row["numVotes"].isdigit():
            figures = (row["snapshot_date"], row["received_at"], int(row["numVotes"]), float(row["averageRating"]))
            if row["tconst"] not in latest or figures > latest[row["tconst"]]:
                latest[row["tconst"]] = figures
    return {t: (rating, votes) for t, (_, _, votes, rating) in latest.items()}


def test_each_day_equals_reports_of_its_ratings(spark):
    draw = random.Random(12)
    tables = made_tables(spark)
    known = {f"tt{i}": (draw.randrange(10, 100) / 10, draw.randrange(1, 900)) for i in draw.sample(range(TITLES), 30)}
    rated = lambda ratings: spark.createDataFrame([(t, *r) for t, r in ratings.items()], "tconst string, averageRating double, numVotes int").selectExpr(
        "tconst", "cast(averageRating as decimal(3,1)) averageRating", "numVotes")
    rows, feed = made_feed(spark, draw)
    found = rating_views_by_day(feed, {**tables, "title_ratings": rated(known)}).collect()
    days = sorted({r["snapshot_date"] for r in rows})
    assert {r.day for r in found} == set(days)
    for day in days:
        expected = report_rows(reports.all_views({**tables, "title_ratings": rated(ratings_on(day, known, rows))}))
        same, why = same_rows([r[1:] for r in found if r.day == day], expected.collect())
        assert same, (day, why)


def test_empty_feed_has_no_day(spark):
    tables = {**made_tables(spark), "title_ratings": spark.createDataFrame([], SPECS["title_ratings"].schema)}
    assert rating_views_by_day(spark.createDataFrame([], RATING_FEED_SCHEMA), tables).collect() == []
