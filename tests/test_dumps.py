"""Landing-folder dump reader on small files written here."""

import gzip

from reelcat.plans import refresh
from reelcat.schema import LOAD_ORDER
from reelcat.sources import dumps


def _write(path, text):
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)


def test_reads_routes_and_rejects(spark, tmp_path):
    # Made-up dump files with a blank line, a short line, an over-long line and CRLF endings.
    _write(tmp_path / "title.ratings.tsv.gz",
           "tconst\taverageRating\tnumVotes\r\ntt1\t7.5\t100\r\n\r\ntt2\t6.0\r\ntt3\t1\t2\t3\r\n")
    # A made-up name holding a quoted tab and doubled quotes.
    _write(tmp_path / "name.basics.tsv.gz",
           'nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles\n'
           'nm1\t"Ann\t""B"""\t1950\t\\N\tactor\ttt1\n')
    (tmp_path / "notes.txt").write_text("ignored")
    tables = dumps.read_dump_tables(spark, str(tmp_path))
    ratings = sorted(tuple(r) for r in tables["title_ratings"].rows.collect())
    assert ratings == [("tt1", "7.5", "100"), ("tt2", "6.0", None)]
    assert [r.line for r in tables["title_ratings"].rejected.collect()] == ["tt3\t1\t2\t3"]
    assert [tuple(r) for r in tables["name_basics"].rows.collect()] == [
        ("nm1", 'Ann\t"B"', "1950", "\\N", "actor", "tt1")]
    report = {r.table_name: r for r in dumps.dump_load_report(tables).collect()}
    assert (report["title_ratings"].files, report["title_ratings"].rows, report["title_ratings"].rejected_lines,
            report["title_ratings"].files_without_header) == (1, 2, 1, 0)
    assert report["title_basics"].files == 0 and report["title_basics"].rows == 0


def test_dump_with_reordered_columns_is_rejected(spark, tmp_path, fresh_warehouse):
    # Made-up dumps; the ratings name their columns in another order.
    for spec in LOAD_ORDER:
        columns = spec.columns[::-1] if spec.name == "title_ratings" else spec.columns
        _write(tmp_path / f"{spec.file_stem}.tsv.gz", "\t".join(columns) + "\n")
    status = {r.table_name: r.passed for r in refresh.refresh_from_dump_folder(spark, str(tmp_path)).collect()}
    assert status.pop("title_ratings") is False and all(status.values())
    assert refresh.read_catalog(spark) == {}
