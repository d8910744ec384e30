"""CSV files come back as the tables they were written from."""

from __future__ import annotations

from marquee.plans.prepare import import_csv_files
from marquee.sources.store import write_table
from marquee.sources.tables import SCHEMAS, read_csv

# Titles made up for the test, each with something that CSV text could lose.
TITLES = ['a "quoted", one', "back\\slash", "two\nlines", "\r\nedges \r\n", "  spaces  ", "NA", "null", "", None, "夜, é", '"', ","]


def test_values_survive(spark, tmp_path):
    rows = [(i, t, "Drama|War" if i % 2 else None) for i, t in enumerate(TITLES)]
    path = str(tmp_path / "movies.csv")
    write_table(spark.createDataFrame(rows, SCHEMAS["movies"]), path, "csv", "<none>")
    assert sorted(map(tuple, read_csv(spark, path, "movies", "<none>").collect())) == rows
    described = {r.column_name: r for r in import_csv_files(spark, str(tmp_path), ["movies"], "<none>").collect()}
    title = described["title"]
    assert (title.rows, title.nulls, title.distinct_values) == (12, 1, 11)
    assert title.characters == sum(len(t) for t in TITLES if t) and described["movie_id"].characters is None


def test_number_files_are_split(spark, tmp_path):
    rows = [(i, i * 3, i % 10 / 2, "2001-02-03 04:05:06") for i in range(20_000)]
    path = str(tmp_path / "ratings.csv")
    write_table(spark.createDataFrame(rows, SCHEMAS["ratings"]).coalesce(1), path, "csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        read = read_csv(spark, path, "ratings")
        assert read.rdd.getNumPartitions() > 3 and sorted(map(tuple, read.collect())) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_public_headers_and_bad_numbers(spark, tmp_path):
    (tmp_path / "links.csv").write_text("movieId,imdbId,tmdbId\n1,114709,862\n2,x,\n")
    assert list(map(tuple, read_csv(spark, str(tmp_path / "links.csv"), "links").collect())) == [(1, 114709, 862), (2, None, None)]
