"""Queries that read, write and update the shop's files and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicrec.functions.strings import clean_isbn, trim_spaces_and_controls
from topicrec.operators.descriptions import get_latest_records
from topicrec.operators.joins import skew_join
from topicrec.plans import prepare, updates
from topicrec.plans.import_exports import import_exports
from topicrec.plans.intake import parse_once
from topicrec.queries.shared_sql import (
    CATEGORY_LIST_SQL,
    FILTERED_PURCHASES_SQL,
    SEPARATOR_SQL,
    TEXTS_SQL,
    trim_sql,
)
from topicrec.queries.shop import ShopDataset
from topicrec.sources import delimited, purchase_csv
from topicrec.sources.lines import read_lines
from topicrec.sources.scratch import write_and_reload


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV line's status and typed fields. Malformed lines are also quarantined."""
    shop = ShopDataset(spark, data_dir)
    parsed = parse_once(shop.table("purchase_csv"))
    write_and_reload(purchase_csv.malformed_lines(parsed), shop.new_path("quarantine"))
    return parsed.drop("file_name", "line")


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'


def _split_csv_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN [
        nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] END"""


_CSV_FIELDS_SQL = f"""(
    SELECT line_id, if(len(fields) = 8, fields, NULL) AS f
    FROM (
        SELECT line_id, {_split_csv_sql("line")} AS fields
        FROM purchase_csv WHERE line NOT IN ('', '{purchase_csv.HEADER}')
    )
)"""


def _parse_integer_sql(expr: str, type_name: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {type_name}), NULL)"


def _parse_timestamp_sql(expr: str) -> str:
    cast_expr = f"try_cast({expr} AS timestamp)"
    return f"if(strftime({cast_expr}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({cast_expr}) > 0, {cast_expr}, NULL)"


CSV_SCAN_SQL = f"""
WITH typed AS (
    SELECT line_id, f, {{
        order_id: {_parse_integer_sql("f[1]", "bigint")}, uid: {_parse_integer_sql("f[2]", "bigint")},
        title: f[3], isbn: f[4], category: f[5],
        quantity: {_parse_integer_sql("f[6]", "int")}, price: {_parse_integer_sql("f[7]", "int")},
        ordered_at: {_parse_timestamp_sql("f[8]")}
    }} AS r
    FROM {_CSV_FIELDS_SQL}
), judged AS (
    SELECT line_id, r, CASE
        WHEN f IS NULL THEN 'bad_shape'
        WHEN (f[1] IS NULL) <> (r.order_id IS NULL) OR (f[2] IS NULL) <> (r.uid IS NULL)
            OR (f[6] IS NULL) <> (r.quantity IS NULL) OR (f[7] IS NULL) <> (r.price IS NULL)
            OR (f[8] IS NULL) <> (r.ordered_at IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, status, unnest(if(status = 'ok', r, NULL)) FROM judged
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each CSV column and report its value counts by type."""
    return purchase_csv.infer_column_types(
        ShopDataset(spark, data_dir).table("purchase_csv")
    )


CSV_TYPE_INFERENCE_SQL = f"""
WITH counts AS (
    SELECT position, count(f) - count(v) AS n_null, count(v) AS n_values,
        count({_parse_integer_sql("v", "int")}) AS n_int,
        count({_parse_integer_sql("v", "bigint")}) AS n_integer,
        count({_parse_timestamp_sql("v")}) AS n_timestamp
    FROM range(8) header(position)
    LEFT JOIN (SELECT f, unnest(range(len(f))) AS position, unnest(f) AS v FROM {_CSV_FIELDS_SQL})
        USING (position)
    GROUP BY position
)
SELECT string_split('{purchase_csv.HEADER}', ',')[position + 1] AS column_name,
    position::int AS position, n_null, n_integer, n_timestamp,
    n_values - n_integer - n_timestamp AS n_other,
    CASE n_values WHEN 0 THEN 'string' WHEN n_int THEN 'int' WHEN n_integer THEN 'bigint'
        WHEN n_timestamp THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM counts
"""


def category_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the filtered purchases and read it back."""
    shop = ShopDataset(spark, data_dir)
    return prepare.write_snapshot(shop.table("purchases"), shop.new_path("snapshot"))


CATEGORY_SNAPSHOT_SQL = f"SELECT * FROM {FILTERED_PURCHASES_SQL}"


def _split_lines_sql(table: str, extra_condition: str = "true") -> str:
    return rf"""(
    SELECT line_id, f, CASE
        WHEN len(f) < 2 THEN 'short'
        WHEN regexp_full_match(f[1], '[0-9]{{1,18}}') AND {extra_condition} THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM (
        SELECT line_id, string_split(regexp_replace(line, '(\x1b\[31m)+$', ''), {SEPARATOR_SQL}) AS f
        FROM {table}
    )
)"""


def user_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an imported user dictionary, flagging malformed lines."""
    parsed = delimited.parse_user_lines(
        ShopDataset(spark, data_dir).table("user_index_lines")
    )
    return parsed.drop("line")


USER_INDEX_SCAN_SQL = f"""
SELECT line_id, status, if(status = 'ok', f[1], NULL)::bigint AS user_id,
    if(status = 'ok', f[2], NULL)::bigint AS uid
FROM {_split_lines_sql("user_index_lines", _parse_integer_sql("f[2]", "bigint") + " IS NOT NULL")}
"""


def item_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an imported item dictionary, trimming titles and flagging malformed lines."""
    parsed = delimited.parse_item_lines(
        ShopDataset(spark, data_dir).table("item_index_lines")
    )
    return parsed.select(
        "line_id", "status", "item_id", trim_spaces_and_controls("title").alias("title")
    )


ITEM_INDEX_SCAN_SQL = f"""
SELECT line_id, status, if(status = 'ok', f[1], NULL)::bigint AS item_id,
    if(status = 'ok', {trim_sql("f[2]")}, NULL) AS title
FROM {_split_lines_sql("item_index_lines")}
"""


def item_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched description lines, falling back to the title when the intro is missing."""
    parsed = delimited.parse_description_lines(
        ShopDataset(spark, data_dir).table("description_lines")
    )
    return parsed.drop("line")


ITEM_TEXT_SCAN_SQL = f"""
SELECT line_id, status, if(status = 'ok', f[1], NULL)::bigint AS item_id,
    if(status = 'ok', if(len(f) = 5, f[5], f[2]), NULL) AS text,
    if(status = 'ok', if(len(f) = 5, 'intro', 'title'), NULL) AS source
FROM {_split_lines_sql("description_lines")}
"""

FETCHED_TEXTS_SQL = f"""
SELECT max(line_id) AS record_id, item_id, arg_max(text, line_id) AS text
FROM ({ITEM_TEXT_SCAN_SQL}) WHERE status = 'ok' GROUP BY item_id
"""


def delimited_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both dictionaries as delimited text and read back the lines, labelled by folder."""
    shop = ShopDataset(spark, data_dir)
    path = shop.new_path("export")
    prepare.export_dictionaries(shop.dictionaries(), path, shop.new_path("quarantine"))
    user_lines, item_lines = (
        read_lines(spark, f"{path}/{folder}").select(
            F.lit(folder).alias("folder"), "line"
        )
        for folder in ("users", "items")
    )
    return user_lines.unionByName(item_lines)


DELIMITED_SINK_SQL = rf"""
SELECT 'users' AS folder, concat(user_id, {SEPARATOR_SQL}, uid) AS line FROM user_index
UNION ALL
SELECT 'items', concat(item_id, {SEPARATOR_SQL}, title, {SEPARATOR_SQL}, isbn) FROM item_index
WHERE NOT regexp_matches(concat(title, ' ', isbn), '\x1b\[31m|\r|\n')
"""


def upsert_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched descriptions into the item text table and return the result."""
    shop = ShopDataset(spark, data_dir)
    text_table = updates.open_text_table(spark, shop.new_path("texts"))
    text_table.upsert(get_latest_records(shop.texts()))
    return updates.upsert_texts(
        text_table, shop.table("description_lines"), shop.new_path("quarantine")
    )


UPSERT_DESCRIPTIONS_SQL = f"""
SELECT item_id, coalesce(fetched.text, kept.text) AS text,
    CASE WHEN kept.text IS NULL THEN 'inserted' WHEN fetched.text <> kept.text THEN 'updated'
        ELSE 'unchanged' END AS action
FROM (SELECT item_id, arg_max(text, record_id) AS text FROM {TEXTS_SQL} GROUP BY item_id) kept
FULL JOIN ({FETCHED_TEXTS_SQL}) fetched USING (item_id)
"""


def merge_purchase_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a CSV batch into the ownership table, keyed by uid and title, and return the result."""
    shop = ShopDataset(spark, data_dir)
    ownership_table = updates.open_ownership_table(spark, shop.new_path("owners"))
    ownership_table.upsert(updates.build_ownership_rows(shop.table("purchases")))
    return updates.upsert_purchase_batch(
        ownership_table, shop.table("purchase_csv"), shop.new_path("quarantine")
    )


MERGE_PURCHASE_DELIVERY_SQL = f"""
SELECT uid, {trim_sql("title")} AS title,
    min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
    CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'matched'
        ELSE 'untouched' END AS action
FROM (
    SELECT uid, title, category, ordered_at, false AS delivered FROM purchases
    UNION ALL SELECT uid, title, category, ordered_at, true FROM ({CSV_SCAN_SQL})
)
WHERE category IN {CATEGORY_LIST_SQL} AND uid IS NOT NULL AND title IS NOT NULL
GROUP BY 1, 2
"""


def prepare_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the CSV log and return the snapshot with IDs from the exported text dictionaries."""
    shop = ShopDataset(spark, data_dir)
    path = shop.new_path("prepared")
    snapshot = prepare.prepare_csv(shop.table("purchase_csv"), path).snapshot
    dictionaries = prepare.import_dictionaries(
        spark, f"{path}/text/users", f"{path}/text/items"
    )
    purchases = snapshot.withColumn("isbn", clean_isbn("isbn"))
    with_user_ids = skew_join(purchases, dictionaries.users, "uid", "left")
    return skew_join(
        with_user_ids, dictionaries.items, ["title", "isbn"], "left"
    ).select("line_id", "uid", "title", "isbn", "category", "user_id", "item_id")


PREPARE_PURCHASE_LOG_SQL = rf"""
SELECT *,
    if(uid IS NULL, NULL, dense_rank() OVER (ORDER BY uid NULLS LAST) - 1) AS user_id,
    if(title IS NULL, NULL, dense_rank() OVER (ORDER BY title NULLS LAST, isbn) - 1) AS item_id
FROM (
    SELECT line_id, uid, title, coalesce({trim_sql("r.isbn")}, '') AS isbn, category
    FROM ({CSV_SCAN_SQL}) r
    WHERE category IN {CATEGORY_LIST_SQL}
        AND NOT regexp_matches(concat(title, ' ', r.isbn), '\x1b\[31m|\r|\n')
)
"""


def import_purchase_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV files using per-file headers and return each line's status and stored record."""
    shop = ShopDataset(spark, data_dir)
    return import_exports(
        shop.table("purchase_csv"), shop.new_path("imported")
    ).by_line()


IMPORT_PURCHASE_EXPORTS_SQL = f"""
WITH headers AS (
    SELECT *, {_split_csv_sql("header")} AS names, ['uid', 'title', 'isbn', 'category'] AS required
    FROM (
        SELECT file_name, arg_min(line, line_id) AS header
        FROM purchase_csv WHERE line <> '' GROUP BY file_name
    )
), split AS (
    SELECT line_id, names, required, {_split_csv_sql("line")} AS f,
        list_sort([name FOR name IN names IF NOT list_contains(required, name)]) AS extras
    FROM purchase_csv JOIN headers USING (file_name) WHERE line NOT IN ('', header)
), picked AS (
    SELECT *, [f[list_position(names, name)] FOR name IN required] AS r,
        [f[list_position(names, name)] FOR name IN extras] AS others
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN names IS NULL OR NOT list_has_all(names, required) OR list_unique(names) < len(names)
            THEN 'bad_header'
        WHEN len(f) IS DISTINCT FROM len(names) THEN 'bad_shape'
        WHEN r[1] IS NOT NULL AND {_parse_integer_sql("r[1]", "bigint")} IS NULL THEN 'bad_value'
        WHEN r[4] IN {CATEGORY_LIST_SQL} THEN 'kept' ELSE 'other_category' END AS status
    FROM picked
)
SELECT line_id, status, uid, title, isbn, category, extra_names, extra_values
FROM judged LEFT JOIN (
    SELECT line_id, try_cast(r[1] AS bigint) AS uid, r[2] AS title, r[3] AS isbn, r[4] AS category,
        extras AS extra_names, others AS extra_values
    FROM judged WHERE status = 'kept'
) USING (line_id)
"""
