"""Loading raw inputs: CSV round trip, header checks and malformed records."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from conftest import data_dir
from marketlens.plans.warehouse import jobs as warehouse
from marketlens.sources.raw import read_raw
from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES

SNAPSHOT = "sf0.001"


def write_csv(df: pd.DataFrame, path: str, line_end: str = "\r\n") -> None:
    """Header line, UTF-8 byte order mark, CRLF line ends, quotes doubled inside quoted fields."""
    df.to_csv(path, index=False, encoding="utf-8-sig", lineterminator=line_end,
              date_format="%Y-%m-%d %H:%M:%S.%f")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_csv_round_trip_keeps_values_and_types(spark, scratch_dir, line_end):
    src = f"{scratch_dir}/csv"
    os.makedirs(src)
    for name in RAW_TABLES:
        write_csv(pd.read_parquet(f"{data_dir(SNAPSHOT)}/{name}.parquet", dtype_backend="numpy_nullable"),
                  f"{src}/{name}.csv", line_end)
    counts = {r.table_name: r.nb_rows
              for r in warehouse.load_raw_sources(spark, src, f"{scratch_dir}/raw", fmt="csv").collect()}
    for name in RAW_TABLES:
        original = read_raw(spark, data_dir(SNAPSHOT), name)
        stored = spark.read.parquet(f"{scratch_dir}/raw/{name}")
        assert stored.schema == RAW_SCHEMAS[name]
        assert counts[name] == original.count()
        assert sorted_rows(stored) == sorted_rows(original), name


def test_parquet_load_counts(spark, scratch_dir):
    counts = {r.table_name: r.nb_rows
              for r in warehouse.load_raw_sources(spark, data_dir(SNAPSHOT), f"{scratch_dir}/raw").collect()}
    assert counts == {n: read_raw(spark, data_dir(SNAPSHOT), n).count() for n in RAW_TABLES}


def test_wrong_header_fails(spark, scratch_dir):
    df = pd.read_parquet(f"{data_dir(SNAPSHOT)}/shop_sellers.parquet").rename(columns={"seller_city": "city"})
    write_csv(df, f"{scratch_dir}/shop_sellers.csv")
    from marketlens.sources.raw import read_raw_csv
    with pytest.raises(Exception):
        read_raw_csv(spark, f"{scratch_dir}/shop_sellers.csv", "shop_sellers").collect()


def test_malformed_record_fails(spark, scratch_dir):
    # a made-up line whose order_item_id is not a number
    path = f"{scratch_dir}/order_lines.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\r\n")
        f.write("a1,1,p1,s1,2018-01-01 00:00:00,10.00,1.00\r\n")
        f.write("a2,two,p1,s1,2018-01-01 00:00:00,10.00,1.00\r\n")
    from marketlens.sources.raw import read_raw_csv
    with pytest.raises(Exception):
        read_raw_csv(spark, path, "order_lines").collect()


def test_quoted_header_is_accepted(spark, scratch_dir):
    path = f"{scratch_dir}/order_reviews.csv"
    df = pd.read_parquet(f"{data_dir(SNAPSHOT)}/order_reviews.parquet", dtype_backend="numpy_nullable")
    import csv
    df.to_csv(path, index=False, encoding="utf-8-sig", lineterminator="\r\n", quoting=csv.QUOTE_NONNUMERIC,
              date_format="%Y-%m-%d %H:%M:%S.%f")
    from marketlens.sources.raw import read_raw_csv
    got = read_raw_csv(spark, path, "order_reviews")
    # this writer quotes missing texts too, and a quoted empty field is an empty text
    expected = read_raw(spark, data_dir(SNAPSHOT), "order_reviews").fillna("", ["review_comment_title", "review_comment_message"])
    assert sorted_rows(got) == sorted_rows(expected)


def test_folder_of_csv_parts(spark, scratch_dir):
    """Inputs delivered as several files, each with its own header line."""
    folder = f"{scratch_dir}/order_reviews.csv"
    os.makedirs(folder)
    df = pd.read_parquet(f"{data_dir(SNAPSHOT)}/order_reviews.parquet", dtype_backend="numpy_nullable")
    step = len(df) // 3 + 1
    for i in range(3):
        write_csv(df.iloc[i * step:(i + 1) * step], f"{folder}/part-{i}.csv")
    from marketlens.sources.raw import read_raw_csv
    got = read_raw_csv(spark, folder, "order_reviews")
    assert sorted_rows(got) == sorted_rows(read_raw(spark, data_dir(SNAPSHOT), "order_reviews"))


def test_parquet_with_wrong_type_fails(spark, scratch_dir):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq
    raw = f"{scratch_dir}/raw_in"
    os.makedirs(raw)
    for name in RAW_TABLES:
        shutil.copyfile(f"{data_dir(SNAPSHOT)}/{name}.parquet", f"{raw}/{name}.parquet")
    lines = pq.read_table(f"{raw}/order_lines.parquet")
    # made-up corruption: prices stored as text
    i = lines.schema.get_field_index("price")
    as_text = lines.set_column(i, "price", pa.array([str(v) for v in lines.column(i).to_pylist()]))
    pq.write_table(as_text, f"{raw}/order_lines.parquet")
    with pytest.raises(Exception):
        warehouse.load_raw_sources(spark, raw, f"{scratch_dir}/out").collect()


def test_swapped_header_in_a_later_review_file_fails(spark, scratch_dir):
    # made-up reviews; the second file swaps title and message
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
    swapped = header.replace("title", "x").replace("message", "title").replace("comment_x", "comment_message")
    os.makedirs(f"{scratch_dir}/order_reviews.csv")
    for i, names in enumerate((header, swapped)):
        with open(f"{scratch_dir}/order_reviews.csv/{i}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(f'{names}\r\nr{i},o{i},5,"",,2018-01-01 00:00:00,2018-01-02 00:00:00\r\n')
    from marketlens.sources.raw import read_raw_csv
    with pytest.raises(ValueError, match="1.csv"):
        read_raw_csv(spark, f"{scratch_dir}/order_reviews.csv", "order_reviews")
    row = read_raw_csv(spark, f"{scratch_dir}/order_reviews.csv/0.csv", "order_reviews").first()
    assert (row.review_comment_title, row.review_comment_message) == ("", None)
