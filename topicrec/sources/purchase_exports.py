"""Parse a shop's CSV exports, where each file has its own header.

A valid header contains all ``REQUIRED_COLUMNS`` and any extra columns, in any order, with no empty
or duplicate names. Fields are split as in ``purchase_csv``. Each line gets the first matching
status:

``bad_header``      the file's header is invalid
``bad_shape``       a quote is unclosed or the field count does not match the header
``bad_value``       the uid is not a 64-bit integer
``other_category``  the category is not one of those selected
``kept``            all remaining lines
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicrec.operators.joins import skew_join
from topicrec.sources.purchase_csv import split_fields, typed

REQUIRED_COLUMNS = {
    "uid": "bigint",
    "title": "string",
    "isbn": "string",
    "category": "string",
}
KEPT, OTHER_CATEGORY = "kept", "other_category"


def read_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` (first non-empty line) and its column ``names`` for each file_name.

    ``missing`` lists absent required columns, ``repeated`` lists empty or duplicate names, and
    ``fit`` is true when both lists are empty.
    """
    sort_key = F.struct(
        *(name for name in ("part_start", "line_id") if name in lines.columns)
    )
    lines_by_file = lines.where(F.col("line") != "").groupBy("file_name")
    names = F.col("names")
    invalid_names = F.filter(
        names, lambda name, i: (name == "") | (F.array_position(names, name) <= i)
    )
    return (
        lines_by_file.agg(F.min_by("line", sort_key).alias("header"))
        .withColumn("names", F.coalesce(split_fields(F.col("header")), F.array()))
        .withColumn("missing", F.array_except(F.lit(list(REQUIRED_COLUMNS)), names))
        .withColumn("repeated", F.array_distinct(invalid_names))
        .withColumn("fit", F.size("missing") + F.size("repeated") == 0)
    )


def parse_export_lines(
    lines: DataFrame, headers: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Parse lines, skipping empty lines and headers, and return line_id, file_name and status.

    Rows with status ``kept`` also populate ``REQUIRED_COLUMNS`` and ``extras``, a map of the
    remaining fields. Empty fields become null. Rows with a ``bad_*`` status retain the raw ``line``.
    """
    line = F.col("line")
    status = F.col("status")
    record = F.col("record")
    fields = F.transform("fields", lambda field: F.nullif(field, F.lit("")))
    is_well_formed = F.col("fit") & (F.array_size("fields") == F.array_size("names"))
    status_expr = (
        F.when(~F.col("fit"), "bad_header")
        .when(record.isNull(), "bad_shape")
        .when(
            record["uid"].isNotNull() & typed(record["uid"], "bigint").isNull(),
            "bad_value",
        )
        .when(record["category"].isin(*categories), KEPT)
        .otherwise(OTHER_CATEGORY)
    )
    columns = {
        name: typed(record[name], dtype) for name, dtype in REQUIRED_COLUMNS.items()
    }
    columns["extras"] = F.map_filter(
        record, lambda name, _: ~name.isin(*REQUIRED_COLUMNS)
    )
    return (
        skew_join(lines, headers, "file_name")
        .where((line != "") & (line != F.col("header")))
        .withColumn("fields", split_fields(line))
        .withColumn(
            "record", F.when(is_well_formed, F.map_from_arrays("names", fields))
        )
        .withColumn("status", status_expr)
        .select(
            "line_id",
            "file_name",
            status,
            F.when(~status.isin(KEPT, OTHER_CATEGORY), line).alias("line"),
            *(
                F.when(status == KEPT, column).alias(name)
                for name, column in columns.items()
            ),
        )
    )
