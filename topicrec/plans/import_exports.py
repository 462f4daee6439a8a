"""Import job for CSV files whose columns are resolved by header name.

The job writes the following under one directory:

    snapshot/              accepted records: line_id, file_name, and one column per header name
    columns.json           mapping from each extra header name to its snapshot column
    headers/               each file's header, with its missing and duplicate names
    quarantine/malformed/  lines that could not be parsed, with file name and status
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.operators.joins import skew_join
from topicrec.plans.intake import set_aside
from topicrec.settings import CATEGORIES
from topicrec.sources import files
from topicrec.sources.purchase_csv import HEADER, split_fields
from topicrec.sources.purchase_exports import (
    KEPT,
    REQUIRED_COLUMNS,
    parse_export_lines,
    read_headers,
)
from topicrec.sources.scratch import materialize, write_and_reload

log = logging.getLogger(__name__)

# Capped because column names are collected to the driver to build the snapshot schema.
MAX_COLUMNS = 2_000
_MAX_FILES_IN_ERROR = 20


class HeaderError(ValueError):
    """Raised when an invalid header prevents a CSV file from being read."""


@dataclass(frozen=True)
class ImportResult:
    """The job's outputs and the ``statuses`` (line_id, status) of all input lines."""

    snapshot: DataFrame
    headers: DataFrame
    columns: dict[str, str]
    statuses: DataFrame

    def by_line(self) -> DataFrame:
        """Return each line's status and stored record, with extra_names and extra_values."""
        extras_map = F.map_from_arrays(
            F.lit(list(self.columns)).cast("array<string>"),
            F.array(*map(_quote_column, self.columns.values())).cast("array<string>"),
        )
        extra_names = F.sort_array(
            F.array_except("names", F.lit(list(REQUIRED_COLUMNS)))
        )
        records = skew_join(
            self.snapshot.select(
                "line_id", "file_name", *REQUIRED_COLUMNS, extras_map.alias("stored")
            ),
            self.headers.select("file_name", extra_names.alias("extra_names")),
            "file_name",
        )
        extra_values = F.transform("extra_names", lambda name: F.col("stored")[name])
        return self.statuses.join(records, "line_id", "left").select(
            "line_id",
            "status",
            *REQUIRED_COLUMNS,
            "extra_names",
            extra_values.alias("extra_values"),
        )


def import_exports(
    lines: DataFrame,
    path: str,
    categories: Sequence[str] = CATEGORIES,
    strict: bool = False,
) -> ImportResult:
    """Import CSV lines into ``path``. If ``strict``, fail fast on an invalid header."""
    spark = lines.sparkSession
    files.require_paths_absent(spark, path)
    headers = materialize(read_headers(lines), "headers")
    if (
        invalid_headers := headers.where(~F.col("fit"))
        .orderBy("file_name")
        .take(_MAX_FILES_IN_ERROR)
    ):
        error_details = "; ".join(
            f"{row.file_name} lacks {row.missing} and repeats or leaves empty {row.repeated}"
            for row in invalid_headers
        )
        if strict:
            raise HeaderError(f"Unfit headers: {error_details}")
        log.warning("Unfit headers, all listed in %s/headers: %s", path, error_details)

    parsed = materialize(parse_export_lines(lines, headers, categories), "parsed")
    malformed = parsed.dropna(subset="line").select(
        "line_id", "file_name", "line", "status"
    )
    set_aside(malformed, f"{path}/quarantine/malformed", "malformed lines")

    column_mapping = _resolve_extra_column_names(headers)
    extra_cols = (
        F.col("extras")[F.lit(name)].alias(column)
        for name, column in column_mapping.items()
    )
    accepted = parsed.where(F.col("status") == KEPT)
    records = accepted.select("line_id", "file_name", *REQUIRED_COLUMNS, *extra_cols)
    files.write_json(spark, f"{path}/columns.json", column_mapping)
    outputs = write_and_reload(records, f"{path}/snapshot"), write_and_reload(
        headers, f"{path}/headers"
    )
    return ImportResult(*outputs, column_mapping, parsed.select("line_id", "status"))


def validate_header_layout(lines: DataFrame) -> DataFrame:
    """Raise ``HeaderError`` if any header differs from the layout a positional reader expects."""
    mismatched_headers = read_headers(lines).where(
        F.col("names") != split_fields(F.lit(HEADER))
    )
    if file_names := [
        row.file_name for row in mismatched_headers.take(_MAX_FILES_IN_ERROR)
    ]:
        raise HeaderError(
            f"The header of {', '.join(sorted(file_names))} is not {HEADER}"
        )
    return lines


def _resolve_extra_column_names(headers: DataFrame) -> dict[str, str]:
    """Map extra header names to columns, appending underscores on collision (Spark ignores case)."""
    header_names = (
        headers.where("fit").select(F.explode("names").alias("name")).distinct()
    )
    extra_names = header_names.where(~F.col("name").isin(*REQUIRED_COLUMNS)).take(
        MAX_COLUMNS + 1
    )
    if len(extra_names) > MAX_COLUMNS:
        raise HeaderError(f"The headers name more than {MAX_COLUMNS} different columns")
    used_names = {"line_id", "file_name", *REQUIRED_COLUMNS}
    column_mapping = {}
    for (name,) in sorted(extra_names):
        column_mapping[name] = name
        while column_mapping[name].lower() in used_names:
            column_mapping[name] += "_"
        used_names.add(column_mapping[name].lower())
    return column_mapping


def _quote_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
