"""Small test corpora. All texts are synthetic."""

import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "\x00",
    "12 345 ?!",
    "Ünïcode İ straße ΣΑΣ 한국어 𝒳 🙂\u00a0wide\u2003 \u3000spaces \u0085 ",
    "  two  spaces,\ttabs \n\n and it's   'quoted' ",
    "x" * 30_000,
    "again and " * 20_000,
]
# Column names that the operators also use for their own columns.
CONFLICTING_COLUMN_NAMES = "size count score row keys bucket identity component kept host rule start line".split()


def table(spark, **columns):
    """Create a DataFrame with the given columns plus dummy ``CONFLICTING_COLUMN_NAMES`` columns."""
    arrays = {
        name: pa.array(values, pa.int64() if name.endswith("_id") else pa.string())
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).withColumns(
        {c: F.lit("x") for c in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark, texts, ids=None, **columns):
    return table(
        spark, doc_id=range(len(texts)) if ids is None else ids, text=texts, **columns
    )


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def generate_random_words(rng, n):
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(nodes, has_edge):
    """Map each key of ``nodes`` to the smallest key in its connected component."""
    labels = {key: key for key in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(nodes[left], nodes[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if value == high else value for key, value in labels.items()
            }
    return labels


def track_comparison_counts(monkeypatch, module):
    """Patch ``module.cut_into_tiles`` and return a list recording each call's candidate pair count."""
    counts, cut_into_tiles = [], module.cut_into_tiles

    def cut_into_tiles_spy(members, load):
        pair_counts_df = members.groupBy("bucket").agg(
            (F.count_if("active") * F.count("*")).alias("n")
        )
        counts.append(pair_counts_df.agg(F.sum("n")).first()[0] or 0)
        return cut_into_tiles(members, load)

    monkeypatch.setattr(module, "cut_into_tiles", cut_into_tiles_spy)
    return counts
