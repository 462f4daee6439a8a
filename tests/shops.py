"""Small shop datasets for tests. All buyers, books and malformed lines are synthetic."""

import random
import unicodedata
from datetime import datetime, timedelta

DAY = datetime(2023, 5, 1, 12)
BULK_BUYER = 2**40


def make_purchase(uid, title, isbn="1", category="인문", days=0):
    ordered_at = None if days is None else DAY + timedelta(days)
    return (1, uid, title, isbn, category, 1, None, ordered_at, DAY)


def make_csv_line(
    uid, title, category="인문", isbn="001", ordered_at="2024-01-31 09:05:00"
):
    return f"7,{uid},{title},{isbn},{category},1,9900,{ordered_at}"


def numbered(lines, *constants):
    return [
        (line_number, *constants, line) for line_number, line in enumerate(lines, 1)
    ]


def _normalize_nfd(text):
    return unicodedata.normalize("NFD", text)


LANGUAGE = {
    "text_rules": [
        (30, "<b>", ""),
        (10, "&lt;", "<"),
        (20, "&gt;", ">"),
        (25, "", "never"),
        (40, "(.*)", "\\1$"),
        (50, "햇다", "했다"),
    ],
    "lexicon": [
        ("읽었다", "읽다", "Verb"),
        ("했다", "하다", "Verb"),
        ("고양이", "고양이", "Noun"),
        ("books", "book", "Noun"),
        ("lower", "lower", "noun"),
    ],
    "suffixes": [("은",), ("를",), ("이",), ("로",), ("으로",), ("",)],
}
