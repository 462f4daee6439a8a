"""Test text file imports. All malformed lines are synthetic."""

import csv
import io

import pytest
from hypothesis import settings

from tests.helpers import create_df, collect_sorted_rows
from tests.shops import numbered
from topicrec.plans.import_exports import import_exports
from topicrec.sources import schemas


def create_lines_df(spark, lines):
    return create_df(spark, schemas.FILE_LINES_SCHEMA, numbered(lines, "orders.csv"))


EXPORTS = {
    "a.csv": [
        "",
        "isbn,note,title,category,uid,UID",
        '007,"x, ""y""",A,인문,+1,u',
        "1,,B,요리,2,",
    ],
    "b.csv": [
        '"uid",title,isbn,category,a.`b c',
        "3,C,,종교,",
        "three,C,,종교,",
        '3,"C,,종교,',
    ],
    "c.csv": ["uid,title,title,category,", "4,D,D,인문,"],
}


def create_export_lines_df(spark):
    rows = [(file_name, line) for file_name, lines in EXPORTS.items() for line in lines]
    return create_df(
        spark,
        schemas.FILE_LINES_SCHEMA,
        [(line_id, *row) for line_id, row in enumerate(rows)],
    )


def test_parses_each_export_with_its_own_header(spark, tmp_path):
    result = import_exports(create_export_lines_df(spark), f"{tmp_path}/imported")
    null_fields = (None,) * 6
    assert collect_sorted_rows(result.by_line()) == [
        (2, "kept", 1, "A", "007", "인문", ["UID", "note"], ["u", 'x, "y"']),
        (3, "other_category", *null_fields),
        (5, "kept", 3, "C", None, "종교", ["a.`b c"], [None]),
        (6, "bad_value", *null_fields),
        (7, "bad_shape", *null_fields),
        (9, "bad_header", *null_fields),
    ]
    assert result.snapshot.columns[-3:] == ["UID_", "a.`b c", "note"]
    invalid_headers_df = result.headers.where("not fit").select(
        "file_name", "missing", "repeated"
    )
    assert collect_sorted_rows(invalid_headers_df) == [
        ("c.csv", ["isbn"], ["title", ""])
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/imported/quarantine/malformed")
    assert [row[:2] for row in collect_sorted_rows(quarantined_df)] == [
        (6, "b.csv"),
        (7, "b.csv"),
        (9, "c.csv"),
    ]
