"""Tests for header normalization and for reading and writing worksheet exports."""

import csv

import pytest
from pyspark.sql.functions import col

from sheettrail.entities import FUNCTIONS
from sheettrail.functions.text import clean_header, cleaned_header
from sheettrail.sources import landing
from sheettrail.sources.landing import FORMATS, read_export, write_export
from sheettrail.sources.pulls import Pull
from tests.support import to_multiset, day, make_df

HEADER = (' "UUID" ', "CN Unique\nKey", "Function,\t Name")
# Synthetic cell values that a misconfigured CSV dialect would corrupt.
CELLS = [
    " padded ",
    " ",
    "007",
    "N/A",
    "null",
    "#REF!",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "ends\\",
]
CELLS += [
    "line\nfeed",
    "\n",
    "both\r\nbreaks",
    "\r",
    "\t",
    "é é \U0001f600",
    "﻿mark",
    "long " * 20_000,
]


def read(spark, path, file_format="csv", **options):
    return read_export(spark, str(path), "functions", day(1), file_format, **options)


@pytest.mark.parametrize(
    "header, name",
    [
        (" Service ER&D ", "service_erd"),
        ("Région (Süd)", "région_süd"),
        ("Tab\tIn  Two", "tabin__two"),
        (" Account\nName\n", "account_name"),
        ("?!", ""),
        (None, ""),
    ],
)
def test_clean_header_normalizes_to_column_name(header, name):
    assert clean_header(header) == name == clean_header(name)


def test_spark_and_python_header_cleaning_match(spark):
    characters = [
        *map(chr, range(0x530)),
        *map(chr, range(0x2000, 0x2190)),
        "　",
        "漢",
        "\U0001d400",
    ]
    headers = [f"{character} a{character}B {character}" for character in characters]
    cleaned_df = make_df(spark, "header string", zip(headers)).select(
        "header", cleaned_header(col("header"))
    )
    assert to_multiset(cleaned_df) == to_multiset(
        (header, clean_header(header)) for header in headers
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_multi_file_export_round_trips_all_cells(spark, tmp_path, file_format):
    rows = [[cell, "c1", cell] for cell in CELLS] + [list(HEADER)]
    source_df = make_df(
        spark, "cells array<string>", zip([*rows, ["short"], [None, ""], None])
    ).repartition(3)
    write_export(
        Pull(1, "functions", day(1), HEADER, source_df),
        str(tmp_path / "export"),
        file_format,
    )
    pull = read(spark, tmp_path / "export", file_format, line_separator="\n")
    assert sorted(pull.header) == sorted(HEADER)
    assert to_multiset(pull.as_table(FUNCTIONS.columns)) == to_multiset(
        [*rows, ["short", "nan", "nan"]]
    )


def test_reads_csv_with_byte_order_mark_and_ragged_rows(spark, tmp_path):
    with open(tmp_path / "download.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [
                ["UUID", "Function Name"],
                ["a", 'two\nlines, "quoted"'],
                ["b"],
                ["c", "x", "y"],
            ]
        )
    df = read(spark, tmp_path / "download.csv").as_table(FUNCTIONS.columns)
    assert to_multiset(df) == to_multiset(
        [("a", None, 'two\nlines, "quoted"'), ("b", None, "nan"), ("c", None, "x")]
    )


def test_configured_placeholders_are_read_as_blank(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "uuid,function_name\na,#N/A\n#N/A,#N/A\nb,N/A\n"
    )
    pull = read(spark, tmp_path, blank_texts=["#N/A"])
    assert to_multiset(pull.as_table(["uuid", "function_name"])) == to_multiset(
        [("a", "nan"), ("b", "N/A")]
    )


def test_empty_and_duplicate_headers_are_preserved_for_validation(spark, tmp_path):
    (tmp_path / "export.csv").write_text("uuid,,UUID\na,b,c\n")
    pull = read(spark, tmp_path)
    assert (pull.names, pull.colliding_names) == (["uuid", "", "uuid"], ["uuid"])
    assert to_multiset(pull.rows) == to_multiset([(["a", "b", "c"],)])


def test_mismatched_file_headers_raise_instead_of_shifting_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("uuid,function_name\na,HR\n")
    (tmp_path / "two.csv").write_text("function_name,uuid\nIT,b\n")
    with pytest.raises(Exception, match="header does not conform"):
        read(spark, tmp_path).rows.collect()


def test_malformed_json_line_raises(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "export.json").write_text('{"uuid": "a"}\n{"uuid": "b\n')
    with pytest.raises(Exception, match="not a JSON object"):
        read(spark, tmp_path, "json")


def test_typed_parquet_columns_are_read_as_strings(spark, tmp_path):
    spark.range(7, 8).select(col("id").alias("UUID")).write.parquet(
        str(tmp_path / "export")
    )
    assert to_multiset(
        read(spark, tmp_path / "export", "parquet").as_table(["uuid"])
    ) == to_multiset(["7"])


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_embedded_newlines_are_preserved_for_any_line_ending(spark, tmp_path, ending):
    (tmp_path / "export.csv").write_bytes(
        f'"Two\nLines",B{ending}"x\r\ny","x\ny\rz"{ending}'.encode()
    )
    pull = read(spark, tmp_path / "export.csv", "csv")
    assert (pull.header, pull.rows.first().cells) == (
        ("Two\nLines", "B"),
        ["x\r\ny", "x\ny\rz"],
    )


def test_exceeding_column_limit_raises_instead_of_truncating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "MOST_COLUMNS", 2)
    (tmp_path / "export.json").write_text('{"a": "1", "b": "2"}\n{"c": "3"}\n')
    with pytest.raises(ValueError, match="more than 2 columns"):
        read(spark, tmp_path / "export.json", "json")
