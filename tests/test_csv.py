"""Reading delivered trip files: header names, missing-value tokens, order and malformed lines."""

import os
import tempfile

import pytest

from tripstar.sources.csv import read_trips_csv


HEADER_LINE = "region,origin_coord,destination_coord,datetime,datasource\n"


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tripstar-csv-")
    path = os.path.join(folder, "trips.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_columns_by_name_tokens_and_order(spark):
    # Invented trips: columns out of order, an extra column, quoted commas, tokens and a blank line.
    path = _file(
        "datasource,extra,region,datetime,destination_coord,origin_coord\n"
        'src_a,x,Alpha,2018-05-01 08:00:00,POINT (2 2),POINT (1 1)\n'
        "\n"
        '"src, ""b""",y,NA,N/A,POINT (3 3),POINT (4 4)\n'
        "null,z,,2018-05-03 10:00:00,POINT (5 5),POINT (6 6)\n"
        "NaN,w,Zélande-Nord, ,#N/A,<NA>\n"
    )
    rows = [tuple(r) for r in read_trips_csv(spark, path).orderBy("src_seq").collect()]
    assert rows == [
        (1, "Alpha", "POINT (1 1)", "POINT (2 2)", "2018-05-01 08:00:00", "src_a"),
        (2, None, "POINT (4 4)", "POINT (3 3)", None, 'src, "b"'),
        (3, None, "POINT (6 6)", "POINT (5 5)", "2018-05-03 10:00:00", None),
        (4, "Zélande-Nord", None, None, " ", None),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "Alpha,POINT (1 1),POINT (2 2),2018-05-01 08:00:00,src_a,surplus",
        "Alpha,POINT (1 1),POINT (2 2),2018-05-01 08:00:00",
    ],
)
def test_wrong_field_count_fails(spark, line):
    path = _file("region,origin_coord,destination_coord,datetime,datasource\n" + line + "\n")
    with pytest.raises(Exception):
        read_trips_csv(spark, path).collect()


def test_missing_column_fails(spark):
    path = _file("region,origin_coord,destination_coord,datetime\nA,POINT (1 1),POINT (2 2),x\n")
    with pytest.raises(ValueError):
        read_trips_csv(spark, path)


def test_line_order_kept_across_splits(spark):
    lines = [f"R{i},POINT ({i} {i}),POINT (0 0),2018-05-01 08:00:00,s" for i in range(1, 3001)]
    path = _file("region,origin_coord,destination_coord,datetime,datasource\n" + "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_trips_csv(spark, path).select("src_seq", "region").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.src_seq, r.region) for r in rows) == [(i, f"R{i}") for i in range(1, 3001)]


def test_quoted_line_breaks_need_multi_line(spark):
    # Invented trip whose region holds a line break inside quotes.
    path = _file(HEADER_LINE + '"North\nEnd",POINT (1 1),POINT (2 2),2018-05-01 08:00:00,src_a\nB,POINT (3 3),POINT (4 4),x,s\n')
    rows = [tuple(r) for r in read_trips_csv(spark, path, multi_line=True).orderBy("src_seq").collect()]
    assert rows == [
        (1, "North\nEnd", "POINT (1 1)", "POINT (2 2)", "2018-05-01 08:00:00", "src_a"),
        (2, "B", "POINT (3 3)", "POINT (4 4)", "x", "s"),
    ]
    with pytest.raises(Exception):
        read_trips_csv(spark, path).collect()


def test_token_list_is_a_parameter(spark):
    path = _file(HEADER_LINE + "NA,POINT (1 1),POINT (2 2),N/A,src_a\n")
    rows = [tuple(r) for r in read_trips_csv(spark, path, tokens=("N/A",)).collect()]
    assert rows == [(1, "NA", "POINT (1 1)", "POINT (2 2)", None, "src_a")]
