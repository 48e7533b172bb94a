"""Deliveries applied to a published catalogue, and how their files use quotes; all lines are made up."""

import pytest

from reelcat import jobs
from reelcat.plans import delivery, refresh, snapshot
from reelcat.schema import LANDING_LINES_SCHEMA, SPECS
from reelcat.sources import dumps, landing
from tests.conftest import data_root

HEADERS = {spec.file_stem: "\t".join(spec.columns) for spec in SPECS.values()}


def delivered(spark, **files):
    """Lines of files named by table stem and a number, each with its header unless the first line says otherwise."""
    rows = []
    for name, lines in files.items():
        stem, number = name.rsplit("_", 1)
        stem = stem.replace("_", ".")
        first = [] if lines and lines[0].startswith("tconst") else [HEADERS[stem]]
        rows += [(f"d/{stem}.{number}.tsv.gz", at, line) for at, line in enumerate(first + lines, 1)]
    return spark.createDataFrame(rows, LANDING_LINES_SCHEMA)


@pytest.fixture()
def catalog(spark, fresh_warehouse):
    jobs.full_refresh(spark, data_root("sf0.001"))
    return refresh.read_catalog(spark)


def test_valid_rows_are_applied_once(spark, catalog):
    rated = catalog["title_ratings"].orderBy("tconst").limit(3).collect()
    unrated = catalog["title_basics"].join(catalog["title_ratings"], "tconst", "left_anti").orderBy("tconst").first().tconst
    person = catalog["name_basics"].where("birthYear is not null and size(primaryProfession) > 1").orderBy("nconst").first()
    same = "\t".join([person.nconst, person.primaryName, str(person.birthYear), str(person.deathYear or "\\N"),
                      ",".join(person.primaryProfession), ",".join(person.knownForTitles)])
    lines = delivered(
        spark,
        title_ratings_1=[f"{rated[0].tconst}\t{rated[0].averageRating}\t{rated[0].numVotes}", f"{rated[1].tconst}\t9.9\t999999",
                         f"{unrated}\t5.0\t7", f"{rated[2].tconst}\tabc\t5", "tt-unknown\t5.0\t5", "a\tb\tc\td"],
        title_ratings_2=["tconst\tnumVotes\taverageRating", f"{rated[2].tconst}\t3\t1.0"],
        name_basics_1=[same, "nm-new\tNA\t\\N\t\\N\tactor\t\\N"])
    actions = {(r.table_name, r.id): r.action for r in delivery.apply_delivery(spark, lines).collect()}
    assert actions == {("title_ratings", rated[0].tconst): "unchanged", ("title_ratings", rated[1].tconst): "updated",
                       ("title_ratings", unrated): "inserted", ("name_basics", person.nconst): "unchanged", ("name_basics", "nm-new"): "inserted"}
    now = refresh.read_catalog(spark)
    ratings = {r.tconst: r for r in now["title_ratings"].collect()}
    assert len(ratings) == catalog["title_ratings"].count() + 1 and ratings[rated[1].tconst].numVotes == 999999
    assert ratings[rated[2].tconst] == rated[2] and now["title_ratings"].columns == SPECS["title_ratings"].columns
    assert now["name_basics"].where("nconst = 'nm-new'").first().primaryName == "Unknown"
    assert spark.table("title_overview").where("averageRating = 9.9 and numVotes = 999999").count() == 1
    review = snapshot.read_published(spark, delivery.REVIEW_AREA)
    assert [r.file_name for r in review["refused_files"].collect()] == ["d/title.ratings.2.tsv.gz"]
    assert review["rejected_lines"].count() == 1
    assert sorted((r.id, *r.problems) for r in review["bad_rows"].collect()) == [("tt-unknown", "orphan"), (rated[2].tconst, "bad_number")]
    assert {r.action for r in delivery.apply_delivery(spark, lines).collect()} == {"unchanged"}


def test_null_tokens_and_quotes_of_a_delivery(spark, catalog):
    lines = delivered(spark, name_basics_1=['nm-1\tNA\t\\N\t\\N\t\\N\t\\N', 'nm-2\t"Big" Al\t\\N\t\\N\t\\N\t\\N', 'nm-3\t"Al"\t\\N\t\\N\t\\N\t\\N'])
    delivery.apply_delivery(spark, lines, null_tokens=["\\N"], quoted=False)
    found = refresh.read_catalog(spark)["name_basics"].where("nconst like 'nm-_'").collect()
    assert {r.nconst: r.primaryName for r in found} == {"nm-1": "NA", "nm-2": '"Big" Al', "nm-3": '"Al"'}


def test_each_file_is_read_by_its_own_quoting(spark, catalog):
    lines = delivered(spark, name_basics_1=['nm-1\t"A\tB"\t\\N\t\\N\t\\N\t\\N'], name_basics_2=['nm-2\t"Al\t\\N\t\\N\tactor"\t\\N', ""],
                      title_episode_1=[])
    quoting = {r.file_name: tuple(r)[1:] for r in landing.delivery_quoting(lines).collect()}
    assert quoting == {"d/name.basics.1.tsv.gz": (1, 1, 0, True), "d/name.basics.2.tsv.gz": (1, 0, 1, False), "d/title.episode.1.tsv.gz": (0, 0, 0, True)}
    assert delivery.apply_delivery(spark, lines, quoted=None).count() == 2
    found = refresh.read_catalog(spark)["name_basics"].where("nconst like 'nm-_'").collect()
    assert {r.nconst: r.primaryName for r in found} == {"nm-1": "A\tB", "nm-2": '"Al'}


def test_dump_with_stray_quotes_loads_without_loss(spark, tmp_path):
    rows = [f'nm{i}\t"Al\t\\N\t\\N\tactor"\ttt{i}' for i in range(5)]
    (tmp_path / "name.basics.tsv").write_text("\n".join([HEADERS["name.basics"], *rows, ""]))
    table = dumps.read_dump_tables(spark, str(tmp_path), ".tsv")["name_basics"]
    assert table.rejected.count() == 0
    assert sorted(tuple(r) for r in table.rows.collect()) == sorted(tuple(r.split("\t")) for r in rows)
