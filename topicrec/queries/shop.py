"""Access to the shop's source tables and the derived inputs shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicrec.operators import documents
from topicrec.operators.descriptions import get_latest_records, extract_record_texts
from topicrec.operators.dictionaries import Dictionaries, Lookup, encode
from topicrec.operators.joins import skew_join
from topicrec.operators.ratings import get_distinct_pairs, filter_by_category
from topicrec.operators.text import LanguageResources
from topicrec.sources.parquet import read_table, read_text_table, stream_table
from topicrec.sources.schemas import TABLE_SCHEMAS
from topicrec.sources.scratch import materialize, new_scratch_path

_TEXT_TABLES = {
    "purchase_csv",
    "item_descriptions",
    "description_lines",
    "korean_descriptions",
}


@dataclass(frozen=True)
class ShopDataset:
    """Reader for tables stored as ``<name>.parquet`` files or directories under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table defined in ``schemas.TABLE_SCHEMAS``."""
        reader = read_text_table if name in _TEXT_TABLES else read_table
        return reader(
            self.spark, f"{self.data_dir}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_table(
            self.spark, f"{self.data_dir}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def new_path(self, label: str) -> str:
        """Return a unique scratch path for query output, outside ``data_dir``."""
        return new_scratch_path(self.spark, label)

    def kept_purchases(self) -> DataFrame:
        """Return purchases filtered to the five default categories."""
        return filter_by_category(self.table("purchases"))

    def dictionaries(self) -> Dictionaries:
        """Load the stored user and item dictionaries."""
        return Dictionaries(self.table("user_index"), self.table("item_index"))

    def encoded_purchases(self) -> DataFrame:
        """Return filtered purchases with user and item IDs, which are null for unmatched keys."""
        return encode(self.kept_purchases(), self.dictionaries())

    def ratings(self) -> DataFrame:
        """Return the distinct (user_id, item_id) pairs."""
        return get_distinct_pairs(self.encoded_purchases())

    def stored_ratings(self) -> DataFrame:
        """Materialize the ratings to avoid recomputing them on repeated reads."""
        return materialize(self.ratings(), "ratings")

    def newcomer_ratings(self) -> DataFrame:
        """Return ratings for users missing from the user dictionary, using uid as ``user_id``."""
        known_uids = self.table("user_index").select("uid").distinct()
        new_user_purchases = skew_join(
            self.kept_purchases(), known_uids, "uid", "left_anti"
        )
        encoded = Lookup.of(self.dictionaries()).attach_item_ids(new_user_purchases)
        return get_distinct_pairs(encoded.withColumnRenamed("uid", "user_id"))

    def language(self) -> LanguageResources:
        """Load the text normalization rules, lexicon and suffixes."""
        return LanguageResources(
            self.table("text_rules"), self.table("lexicon"), self.table("suffixes")
        )

    def texts(self) -> DataFrame:
        """Return the text of each description record."""
        return extract_record_texts(self.table("item_descriptions"))

    def nouns(self) -> DataFrame:
        """Return one row per noun occurrence in each description record."""
        return self.language().find_nouns(self.texts())

    def item_terms(self) -> DataFrame:
        """Return term counts (item_id, term, n) for each item's latest record, without term IDs."""
        nouns = self.language().find_nouns(get_latest_records(self.texts()))
        return materialize(
            documents.count_terms_per_record(nouns).drop("record_id"), "terms"
        )

    def corpus(self) -> documents.Corpus:
        """Build the vocabulary and per-item term counts."""
        return documents.build_corpus(self.texts(), self.nouns())
