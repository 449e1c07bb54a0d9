"""Parsing and validation of text deliveries, and residual triple files."""

import os
import tempfile

from pyspark.sql import functions as F

from cinerank.sources import dedupe_catalog, parse_movie_lines, parse_rating_lines, read_triples, write_triples


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_no bigint, value string")


def test_rating_line_rules(spark):
    # Made-up delivery lines, dirty on purpose.
    values = [
        "1::10::4.5::946684800",
        "1::10::4.5::946684800\r",
        " 2 :: 20 :: 4 :: 946684801 ",
        "3\t30\t3\t946684802",
        "4::40::3,5::946684803",
        "5::50::NA::946684804",
        "6::60::3.25::946684805",
        "7::70::0::946684806",
        "8::80::5.5::946684807",
        "9::90::4::946684808::1",
        "10::100",
        "",
        "11:: ::4::946684809",
        "12::120::4.5a::946684810",
        "13::130::5.0::946684811\r\r",
        "14::140::.5::946684812",
        "15::five::4::946684813",
    ]
    good, bad = parse_rating_lines(lines(spark, values))
    got = {r["line_no"]: (r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in good.collect()}
    assert got == {
        1: (1, 10, 4.5, 946684800),
        2: (1, 10, 4.5, 946684800),
        3: (2, 20, 4.0, 946684801),
        16: (14, 140, 0.5, 946684812),
    }
    quarantined = {r["line_no"]: r["value"] for r in bad.collect()}
    assert set(quarantined) == set(range(1, len(values) + 1)) - set(got)
    assert quarantined[15] == "13::130::5.0::946684811\r\r"


def test_movie_lines_split_at_first_two_separators(spark):
    values = ["1::a::b::c", "1::a", '2::"Q" Film: II (1999)::A|B', "3", "", "m4::Title::A", "5::T::\r", "6:: x ::y\r"]
    good, bad = parse_movie_lines(lines(spark, values))
    got = [(r["line_no"], r["movie_id"], r["title"], r["genres"]) for r in good.orderBy("line_no").collect()]
    assert got == [
        (1, 1, "a", "b::c"),
        (2, 1, "a", ""),
        (3, 2, '"Q" Film: II (1999)', "A|B"),
        (4, 3, "", ""),
        (7, 5, "T", ""),
        (8, 6, " x ", "y"),
    ]
    assert sorted(r["line_no"] for r in bad.collect()) == [5, 6]


def test_catalog_dedupe_keeps_last_line(spark):
    cat = spark.createDataFrame(
        [(1, 7, "A", "x"), (2, 7, "A", "y"), (3, 8, "B", "z"), (4, 7, "A", "w")],
        "line_no bigint, movie_id bigint, title string, genres string",
    )
    got = {r["movie_id"]: r["genres"] for r in dedupe_catalog(cat).collect()}
    assert got == {7: "w", 8: "z"}


def test_triples_round_trip_exact(spark):
    rows = [(1, 10, -0.25), (2, 20, 1e-17), (3, 30, 0.1 + 0.2), (4, 40, -123456.789012345), (1, 10, -0.25)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, residual double")
    folder = os.path.join(tempfile.mkdtemp(prefix="triples-"), "t")
    write_triples(df, folder)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert "1 10 -0.25" in text
    good, bad = read_triples(spark, folder)
    assert sorted(tuple(r) for r in good.collect()) == sorted(rows)
    assert bad.count() == 0


def test_triples_report_unparsable_lines(spark):
    folder = tempfile.mkdtemp(prefix="triples-bad-")
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("1 10 0.5\n2 20\nx 30 1.0\n3 30 abc\n4 40 1.5\n")
    good, bad = read_triples(spark, folder)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 10, 0.5), (4, 40, 1.5)]
    assert bad.count() == 3
    assert good.where(F.col("residual").isNull()).count() == 0
