"""Rating periods of one made-up title, worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

from reelcat.operators.feed import rating_history
from reelcat.schema import RATING_FEED_SCHEMA


def test_periods_end_when_the_rating_changes(spark):
    def row(day, rating, votes, hour):
        values = {"tconst": "t", "averageRating": rating, "numVotes": votes, "snapshot_date": date(2024, 1, day),
                  "received_at": datetime(2024, 2, 1, hour)}
        return tuple(values[f.name] for f in RATING_FEED_SCHEMA.fields)

    rows = [row(1, "7.0", "10", 1), row(3, "7.0", "12", 1), row(3, "6.0", "11", 0), row(4, "bad", "13", 1),
            row(5, "7.5", "14", 1), row(5, "7.5", "14", 1), row(8, "7.0", "15", 1)]
    got = sorted(map(tuple, rating_history(spark.createDataFrame(rows, RATING_FEED_SCHEMA)).collect()), key=lambda r: r[2])
    assert got == [("t", Decimal("7.0"), date(2024, 1, 1), date(2024, 1, 5), 12),
                   ("t", Decimal("7.5"), date(2024, 1, 5), date(2024, 1, 8), 14),
                   ("t", Decimal("7.0"), date(2024, 1, 8), None, 15)]
