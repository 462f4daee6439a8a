"""SQL expressions and subqueries shared across the query modules."""

SEPARATOR_SQL = "(chr(27) || '[31m')"
CATEGORY_LIST_SQL = "['인문', '자기계발', '국내문학', '해외문학', '종교']"


def trim_sql(expr: str) -> str:
    """Build SQL that strips characters U+0000 to U+0020 from both ends of ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def hash_sql(*values: object) -> str:
    """Build SQL for the first eight hex digits of the colon-joined values' MD5 hash, as a bigint."""
    return f"('0x' || md5(concat_ws(':', {', '.join(map(str, values))}))[:8])::bigint"


FILTERED_PURCHASES_SQL = (
    f"(SELECT * FROM purchases WHERE category IN {CATEGORY_LIST_SQL})"
)

PURCHASES_WITH_IDS_SQL = f"""(
    SELECT p.*, u.user_id, i.item_id
    FROM {FILTERED_PURCHASES_SQL} p
    LEFT JOIN (SELECT uid, max(user_id) AS user_id FROM user_index GROUP BY uid) u USING (uid)
    LEFT JOIN (
        SELECT {trim_sql("title")} AS book, max(item_id) AS item_id FROM item_index GROUP BY book
    ) i ON i.book = {trim_sql("p.title")}
)"""

RATINGS_SQL = f"""(
    SELECT DISTINCT user_id, item_id FROM {PURCHASES_WITH_IDS_SQL}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

TEXTS_SQL = f"""(
    SELECT record_id, item_id,
        CASE WHEN intro IS NULL OR intro = '' OR contains(intro, {SEPARATOR_SQL}) THEN title ELSE intro END
            AS text
    FROM item_descriptions
)"""
