"""DDL schemas for the shop's source tables."""

ORDER_LINE_SCHEMA = (
    "order_id bigint, uid bigint, title string, isbn string, category string, "
    "quantity int, price int, ordered_at timestamp_ntz"
)
PURCHASES_SCHEMA = f"{ORDER_LINE_SCHEMA}, loaded_at timestamp_ntz"
USER_INDEX_SCHEMA = "user_id bigint, uid bigint"
ITEM_INDEX_SCHEMA = "item_id bigint, title string, isbn string"
ITEM_DESCRIPTIONS_SCHEMA = "record_id bigint, item_id bigint, title string, isbn string, store_id string, intro string"
TEXT_LINES_SCHEMA = "line_id bigint, line string"
FILE_LINES_SCHEMA = "line_id bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "purchase_csv": FILE_LINES_SCHEMA,
    "user_index": USER_INDEX_SCHEMA,
    "item_index": ITEM_INDEX_SCHEMA,
    "item_descriptions": ITEM_DESCRIPTIONS_SCHEMA,
    "description_lines": TEXT_LINES_SCHEMA,
    "user_index_lines": TEXT_LINES_SCHEMA,
    "item_index_lines": TEXT_LINES_SCHEMA,
    "text_rules": "rule_no bigint, old_text string, new_text string",
    "lexicon": "surface string, lemma string, pos string",
    "suffixes": "suffix string",
    "korean_descriptions": "record_id bigint, item_id bigint, title string, intro string",
    "korean_dictionary": "entry_id bigint, word string, pos string, conjugation string",
}
