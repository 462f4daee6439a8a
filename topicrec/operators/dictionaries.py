"""Dictionaries that map the shop's natural keys (uid, title, ISBN) to the models' surrogate ids.

Ids are assigned to editions by title and ISBN, but purchases are looked up by trimmed title alone.
A lookup key shared by several entries resolves to the highest id, so all editions of a book map
to one item.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicrec.functions.strings import clean_isbn, trim_spaces_and_controls
from topicrec.operators.joins import skew_join
from topicrec.operators.ranking import add_row_number
from topicrec.sources.scratch import materialize

# Output placeholder for an id that is missing from its dictionary.
UNKNOWN = "-"


@dataclass(frozen=True)
class Dictionaries:
    """The id dictionaries for ``users`` (user_id, uid) and ``items`` (item_id, title, isbn)."""

    users: DataFrame
    items: DataFrame


def select_natural_keys(purchases: DataFrame) -> DataFrame:
    """Select the buyer and edition keys of each purchase: uid, title and cleaned ISBN."""
    return purchases.select("uid", "title", clean_isbn("isbn").alias("isbn"))


def _get_distinct_buyers(df: DataFrame) -> DataFrame:
    return df.select("uid").dropna().distinct()


def _get_distinct_editions(df: DataFrame) -> DataFrame:
    return df.select("title", clean_isbn("isbn").alias("isbn")).dropna().distinct()


def _get_next_id(dictionary: DataFrame, id_column: str) -> int:
    return dictionary.agg(F.coalesce(F.max(id_column) + 1, F.lit(0))).first()[0]


def build_user_dictionary(purchases: DataFrame) -> DataFrame:
    """Build a dictionary of buyers, assigning ids from 0 in uid order."""
    return add_row_number(_get_distinct_buyers(purchases), ["uid"], "user_id").select(
        "user_id", "uid"
    )


def build_item_dictionary(purchases: DataFrame) -> DataFrame:
    """Build a dictionary of purchased editions, assigning ids from 0 in title and ISBN order."""
    numbered = add_row_number(
        _get_distinct_editions(purchases), ["title", "isbn"], "item_id"
    )
    return numbered.select("item_id", "title", "isbn")


def build_new_user_entries(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Build entries for buyers not in ``users``, numbered in uid order after its highest id."""
    new_buyers = _get_distinct_buyers(purchases).join(
        _get_distinct_buyers(users), "uid", "left_anti"
    )
    return add_row_number(
        new_buyers, ["uid"], "user_id", start=_get_next_id(users, "user_id")
    )


def build_new_item_entries(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Build entries for editions not in ``items``, numbered in key order after its highest id."""
    new_editions = _get_distinct_editions(purchases).join(
        _get_distinct_editions(items), ["title", "isbn"], "left_anti"
    )
    return add_row_number(
        new_editions, ["title", "isbn"], "item_id", start=_get_next_id(items, "item_id")
    )


def resolve_keys(dictionaries: Dictionaries) -> DataFrame:
    """Return each entry with its resolved id and the number of entries sharing its lookup key."""

    def select_entries(df: DataFrame, dictionary: str, key: Column) -> DataFrame:
        return df.select(
            F.lit(dictionary).alias("dictionary"),
            F.col(f"{dictionary}_id").alias("id"),
            key.alias("lookup_key"),
        )

    entries = select_entries(
        dictionaries.users, "user", F.col("uid").cast("string")
    ).unionByName(
        select_entries(dictionaries.items, "item", trim_spaces_and_controls("title"))
    )
    resolved = entries.groupBy("dictionary", "lookup_key").agg(
        F.max("id").alias("resolved_id"), F.count("*").alias("n_entries")
    )
    return skew_join(entries, resolved, ["dictionary", "lookup_key"]).select(
        *entries.columns, "resolved_id", "n_entries"
    )


@dataclass(frozen=True)
class Lookup:
    """Lookup tables with one id per key: ``users`` by uid and ``items`` by trimmed title."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, dictionaries: Dictionaries) -> "Lookup":
        """Build lookup tables from both dictionaries, keeping the highest id per key."""
        items_by_title = dictionaries.items.groupBy(
            trim_spaces_and_controls("title").alias("_book")
        )
        return cls(
            dictionaries.users.groupBy("uid").agg(F.max("user_id").alias("user_id")),
            items_by_title.agg(F.max("item_id").alias("item_id")),
        )

    def stored(self) -> "Lookup":
        """Return a materialized lookup, for reuse in jobs that encode many batches."""
        return Lookup(
            materialize(self.users, "user-ids"), materialize(self.items, "item-ids")
        )

    def attach_item_ids(self, purchases: DataFrame) -> DataFrame:
        """Add ``item_id``, null where the title is null or unknown."""
        with_join_key = purchases.withColumn("_book", trim_spaces_and_controls("title"))
        return skew_join(with_join_key, self.items, "_book", "left").drop("_book")

    def encode(self, purchases: DataFrame) -> DataFrame:
        """Add ``user_id`` and ``item_id``, null where the key is null or unknown."""
        encoded = skew_join(self.attach_item_ids(purchases), self.users, "uid", "left")
        return encoded.select(*purchases.columns, "user_id", "item_id")


def encode(purchases: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``user_id`` and ``item_id`` without dropping or duplicating purchases."""
    return Lookup.of(dictionaries).encode(purchases)


def has_both_ids() -> Column:
    """Return a predicate for encoded purchases that matched both dictionaries."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def decode(ranked: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Map ranked ids back to natural keys, returning uid (string), rank, trimmed title, score."""
    with_uids = skew_join(
        ranked, dictionaries.users.select("user_id", "uid"), "user_id", "left"
    )
    with_titles = skew_join(
        with_uids, dictionaries.items.select("item_id", "title"), "item_id", "left"
    )
    return with_titles.select(
        F.coalesce(F.col("uid").cast("string"), F.lit(UNKNOWN)).alias("uid"),
        "rank",
        F.coalesce(trim_spaces_and_controls("title"), F.lit(UNKNOWN)).alias("title"),
        "score",
    )
