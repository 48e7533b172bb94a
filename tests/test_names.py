"""Tables and reports open by name in later sessions, always as their newest copies."""

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.plans import names, refresh
from reelcat.schema import SPECS
from tests.compare import normalise
from tests.conftest import data_root

READ_BY_NAME = """
import json, sys
from reelcat.session import build_session
spark = build_session("local[2]", "reader", {"reelcat.warehouse.dir": sys.argv[1], "spark.sql.warehouse.dir": sys.argv[1] + "/sql"})
found = {n: [spark.table(n).columns, spark.table(n).count()] for n in sys.argv[2:]}
found["votes"] = spark.sql("SELECT sum(numVotes) FROM title_ratings").first()[0]
print("found" + json.dumps(found))
"""


def read_in_another_process(warehouse, *wanted):
    done = subprocess.run([sys.executable, "-c", READ_BY_NAME, warehouse, *wanted], capture_output=True, text=True, timeout=300,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert done.returncode == 0, done.stderr[-2000:]
    return json.loads(next(line for line in done.stdout.splitlines() if line.startswith("found"))[5:])


def test_names_last_and_follow_refresh_and_merge(spark, fresh_warehouse):
    root = data_root("sf0.001")
    jobs.full_refresh(spark, root)
    catalog = refresh.read_catalog(spark)
    votes = sum(r.numVotes for r in catalog["title_ratings"].collect())
    found = read_in_another_process(fresh_warehouse, *catalog)
    assert found.pop("votes") == votes
    assert found == {name: [df.columns, df.count()] for name, df in catalog.items()} and len(found) == 14
    merged = sum(r.numVotes for r in jobs.merge_feed_into_ratings(spark, root).collect())
    stored = refresh.read_catalog(spark)["genre_ratings"].orderBy(F.desc("avg_rating"), "genre")
    assert normalise(spark.newSession().table("genre_ratings").collect()) == normalise(stored.collect())
    assert read_in_another_process(fresh_warehouse, "genre_ratings")["votes"] == merged != votes


def test_moving_one_name_leaves_the_others(spark, fresh_warehouse):
    jobs.refresh_views(spark, data_root("sf0.001"))
    before = names.named_copies(spark)
    jobs.title_overview(spark, data_root("sf0.001"))
    after = names.named_copies(spark)
    assert {n: after[n] for n in before} == before and set(after) - set(before) == {"title_overview"}


def test_data_dictionary(spark, fresh_warehouse):
    rows = jobs.data_dictionary(spark, data_root("sf0.001")).collect()
    catalog = refresh.read_catalog(spark)
    assert len({r.object_name for r in rows}) == 14
    assert sorted((r.object_name, r.position, r.column_name, r.data_type) for r in rows) == sorted(
        (name, at, f.name, f.dataType.simpleString()) for name, df in catalog.items() for at, f in enumerate(df.schema.fields, 1))
    titles = {r.column_name: r for r in rows if r.object_name == "title_basics"}
    assert list(SPECS["title_basics"].columns) == sorted(titles, key=lambda c: titles[c].position)
    assert titles["endYear"].null_rows == catalog["title_basics"].where("endYear is null").count() > 0
    assert {r.row_count for r in titles.values()} == {catalog["title_basics"].count()}
