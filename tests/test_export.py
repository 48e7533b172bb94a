"""TSV export: what is written reads back as the cleaned rows."""

from reelcat import jobs
from reelcat.sinks import tsv
from tests.compare import normalise
from tests.conftest import data_root


def test_export_round_trip(spark, fresh_warehouse):
    root = data_root("sf0.001")
    written = {r.table_name: r.rows_written for r in jobs.export_cleaned_tsv(spark, root).collect()}
    back = tsv.latest_export(spark)
    cleaned = jobs.Snapshot(spark, root).cleaned
    for name, df in cleaned.items():
        rows = df.collect()
        assert written[name] == len(rows)
        assert sorted(normalise(back[name].collect()), key=repr) == sorted(normalise(rows), key=repr), name


def test_export_encoding(spark, fresh_warehouse, tmp_path):
    from reelcat.schema import SPECS
    # Made-up rows with a tab, a quote, a newline and surrounding spaces.
    df = spark.createDataFrame([("t1", 'A\t"B"', "x\ny", " sp ", True, 1, None, 5, ["a", "b"]),
                                ("t2", "plain", "plain", "p", False, None, None, None, [])],
                               SPECS["title_basics"].schema)
    path = str(tmp_path / "out")
    tsv.write_tsv(df, SPECS["title_basics"], path)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted((tmp_path / "out").glob("part-*")))
    assert 't1\t"A\t""B"""\t"x\ny"\t sp \tt\t1\t\\N\t5\t{a,b}' in text
    assert "t2\tplain\tplain\tp\tf\t\\N\t\\N\t\\N\t{}" in text
    assert sorted(normalise(tsv.read_tsv_export(spark, path, SPECS["title_basics"]).collect())) == \
        sorted(normalise(df.collect()))
