"""Command-line interface. Each command runs one job and prints its summary as a line of JSON."""

import json
import logging
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from functools import partial
from importlib import import_module
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicrec.models.topics import TopicModel
from topicrec.operators.descriptions import extract_record_texts
from topicrec.operators.dictionaries import Dictionaries, encode
from topicrec.operators.documents import build_corpus
from topicrec.operators.korean import find_korean_nouns
from topicrec.operators.ratings import get_distinct_pairs, filter_by_category
from topicrec.operators.text import MIN_TERM_LENGTH, LanguageResources, NounFinder
from topicrec.operators.validation import validate_inputs
from topicrec.plans.all_jobs import RunSettings, run_all
from topicrec.plans.describe import describe_clusters
from topicrec.plans.evaluate import evaluate
from topicrec.plans.import_exports import HeaderError, validate_header_layout
from topicrec.plans.prepare import (
    DamagedLinesError,
    import_dictionaries,
    import_texts,
    prepare,
    prepare_csv,
    prepare_exports,
    read_snapshot,
)
from topicrec.plans.recommend import (
    RecommendSummary,
    current_text,
    recommend,
    recommend_per_category,
    refresh,
)
from topicrec.session import create_session_builder
from topicrec.settings import (
    CATEGORIES,
    CLUSTER_FACTOR_SETTINGS,
    GLOBAL_FACTOR_SETTINGS,
    HoldoutSettings,
    HybridSettings,
    TopicSettings,
)
from topicrec.sources import schemas
from topicrec.sources.files import require_paths_absent
from topicrec.sources.lines import read_lines
from topicrec.sources.parquet import read_table, read_text_table
from topicrec.sources.scratch import scratch_scope, write_and_reload

Settings = TypeVar("Settings")
Summary = dict[str, Any]

_OPTIONS = {
    "purchases": {
        "required": True,
        "help": "Parquet purchase log, or a snapshot of it",
    },
    "log": {
        "required": True,
        "help": "CSV files whose headers name uid, title, isbn, category",
    },
    "declared-log": {
        "action": "store_true",
        "help": "demand and check the eight usual columns",
    },
    "parquet-log": {"action": "store_true", "help": "the log is a Parquet table"},
    "delivery": {"required": True, "help": "CSV files with the new purchases"},
    "users": {"required": True, "help": "Parquet user dictionary"},
    "items": {"required": True, "help": "Parquet item dictionary"},
    "text-dictionaries": {
        "action": "store_true",
        "help": "the dictionaries are delimited text",
    },
    "descriptions": {"required": True, "help": "Parquet description records"},
    "text-descriptions": {
        "action": "store_true",
        "help": "the descriptions are delimited text",
    },
    "damaged-lines": {
        "help": "new folder for damaged text lines, which otherwise stop the job"
    },
    "korean-dictionary": {"help": "Parquet dictionary that helps to find Korean nouns"},
    "language": {
        "help": "folder with text_rules.parquet, lexicon.parquet and suffixes.parquet; "
        "without it, Korean nouns are found from the descriptions alone"
    },
    "min-term-length": {
        "type": int,
        "default": MIN_TERM_LENGTH,
        "help": "shortest noun to keep",
    },
    "categories": {"nargs": "+", "default": CATEGORIES, "help": "categories to keep"},
    "per-category": {"action": "store_true", "help": "model each category on its own"},
    "model": {"required": True, "help": "folder of the fitted model"},
    "topic-model": {
        "required": True,
        "help": "a saved topic model, such as MODEL/topics",
    },
    "progress": {
        "help": "folder in which the fits save their progress, and from which they go on"
    },
    "output": {"required": True, "help": "folder of the results"},
    "quarantine": {
        "required": True,
        "help": "new folder for the rows that cannot be used",
    },
    "single-file": {
        "action": "store_true",
        "help": "write each text output as one file",
    },
}
# Each numeric field in these settings becomes a CLI option, such as --cluster-n-factors.
_HYBRID_SETTINGS = [
    ("", HybridSettings()),
    ("lda_", TopicSettings()),
    ("cluster_", CLUSTER_FACTOR_SETTINGS),
]
_BASELINE_SETTINGS = [("", HoldoutSettings()), ("baseline_", GLOBAL_FACTOR_SETTINGS)]


def _numbers(settings: object) -> dict[str, type]:
    return {
        field.name: field.type
        for field in fields(settings)
        if field.type in (int, float)
    }


def _settings_from_args(args: Namespace, prefix: str, defaults: Settings) -> Settings:
    return replace(
        defaults, **{name: getattr(args, prefix + name) for name in _numbers(defaults)}
    )


def _build_hybrid_settings(args: Namespace) -> HybridSettings:
    hybrid, topics, factors = (
        _settings_from_args(args, *group) for group in _HYBRID_SETTINGS
    )
    return replace(hybrid, topics=topics, factors=factors)


def _load_filtered_purchases(spark: SparkSession, args: Namespace) -> DataFrame:
    purchases = read_snapshot(spark, args.purchases)
    known_columns = {
        "line_id",
        "file_name",
        *StructType.fromDDL(schemas.PURCHASES_SCHEMA).names,
    }
    return filter_by_category(
        purchases.select(*filter(known_columns.__contains__, purchases.columns)),
        args.categories,
    )


def _load_dictionaries(spark: SparkSession, args: Namespace) -> Dictionaries:
    if args.text_dictionaries:
        return import_dictionaries(spark, args.users, args.items, args.damaged_lines)
    users = read_table(spark, args.users, schemas.USER_INDEX_SCHEMA)
    return Dictionaries(users, read_table(spark, args.items, schemas.ITEM_INDEX_SCHEMA))


def _load_texts(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.text_descriptions:
        return import_texts(spark, args.descriptions, args.damaged_lines)
    return extract_record_texts(
        read_text_table(spark, args.descriptions, schemas.ITEM_DESCRIPTIONS_SCHEMA)
    )


def _build_noun_finder(spark: SparkSession, args: Namespace) -> NounFinder:
    if not args.language:
        path = args.korean_dictionary
        schema = schemas.TABLE_SCHEMAS["korean_dictionary"]
        dictionary = read_table(spark, path, schema) if path else None
        return partial(
            find_korean_nouns, dictionary=dictionary, min_length=args.min_term_length
        )
    tables = [
        read_table(
            spark, f"{args.language}/{name}.parquet", schemas.TABLE_SCHEMAS[name]
        )
        for name in ("text_rules", "lexicon", "suffixes")
    ]
    return partial(
        LanguageResources(*tables).find_nouns, min_length=args.min_term_length
    )


def _prepare(spark: SparkSession, args: Namespace) -> Summary:
    """Filter the purchase log, store it, and write the user and item dictionaries."""
    options = args.output, args.categories, args.single_file
    if args.parquet_log:
        prepared = prepare(
            read_table(spark, args.log, schemas.PURCHASES_SCHEMA), *options
        )
    elif args.declared_log:
        prepared = prepare_csv(
            validate_header_layout(read_lines(spark, args.log)), *options
        )
    else:
        prepared = prepare_exports(read_lines(spark, args.log), *options)
    return {
        "n_kept": prepared.snapshot.count(),
        "n_users": prepared.dictionaries.users.count(),
        "n_items": prepared.dictionaries.items.count(),
    }


def _validate(spark: SparkSession, args: Namespace) -> Summary:
    """Count the purchases, dictionary entries and descriptions that do not fit together."""
    inputs = (
        _load_filtered_purchases(spark, args),
        _load_dictionaries(spark, args),
        _load_texts(spark, args),
    )
    return {
        check.check_name: check.n_failed for check in validate_inputs(*inputs).collect()
    }


def _recommend(spark: SparkSession, args: Namespace) -> Summary:
    """Fit the topic-clustered recommender and write every user's list."""
    options = args.model, args.output, _build_hybrid_settings(args), args.single_file
    purchases = _load_filtered_purchases(spark, args)
    dictionaries = _load_dictionaries(spark, args)
    texts = _load_texts(spark, args)
    corpus = build_corpus(texts, _build_noun_finder(spark, args)(texts))
    if args.per_category:
        recommendations = recommend_per_category(
            purchases, dictionaries, corpus, *options, args.categories
        )
        return {
            "n_recommendations": dict(
                recommendations.groupBy("category").count().collect()
            )
        }
    recommend(purchases, dictionaries, corpus, *options, args.progress)
    return asdict(RecommendSummary.load(spark, args.output))


def _refresh(spark: SparkSession, args: Namespace) -> Summary:
    """Renew the stored lists of the users who bought something new in a delivery."""
    inputs = validate_header_layout(
        read_lines(spark, args.delivery)
    ), _load_dictionaries(spark, args)
    recommendations = refresh(
        *inputs, args.model, args.output, args.quarantine, args.categories
    )
    user_counts = dict(
        recommendations.where(recommendations["rank"] == 1)
        .groupBy("refreshed")
        .count()
        .collect()
    )
    return {
        "n_recommended_users": sum(user_counts.values()),
        "n_refreshed_users": user_counts.get(True, 0),
        "text": current_text(spark, args.output),
    }


def _describe(spark: SparkSession, args: Namespace) -> Summary:
    """Report each reader cluster of a saved topic model: its size, terms and bestsellers."""
    require_paths_absent(spark, args.output)
    model = TopicModel.load(spark, args.topic_model)
    dictionaries = _load_dictionaries(spark, args)
    ratings = get_distinct_pairs(
        encode(_load_filtered_purchases(spark, args), dictionaries)
    )
    report = write_and_reload(
        describe_clusters(model, ratings, dictionaries.items), args.output
    )
    return {
        "n_members": [row.n_members for row in report.orderBy("topic_id").collect()]
    }


def _evaluate(spark: SparkSession, args: Namespace) -> Summary:
    """Measure one global factor model by its mean per-user AUC on held-out ratings."""
    holdout, baseline = (
        _settings_from_args(args, *group) for group in _BASELINE_SETTINGS
    )
    inputs = _load_filtered_purchases(spark, args), _load_dictionaries(spark, args)
    return asdict(evaluate(*inputs, args.output, baseline, holdout))


def _run_all(spark: SparkSession, args: Namespace) -> Summary:
    """Prepare, recommend and evaluate. Run it again to go on after a stop."""
    holdout, baseline = (
        _settings_from_args(args, *group) for group in _BASELINE_SETTINGS
    )
    settings = RunSettings(
        args.categories, _build_hybrid_settings(args), baseline, holdout
    )
    purchases = read_table(spark, args.purchases, schemas.PURCHASES_SCHEMA)
    records = read_text_table(
        spark, args.descriptions, schemas.ITEM_DESCRIPTIONS_SCHEMA
    )
    return asdict(
        run_all(
            purchases, records, _build_noun_finder(spark, args), args.output, settings
        )
    )


def _query(spark: SparkSession, args: Namespace) -> Summary:
    """Run one of the ready-made queries and write its result as Parquet."""
    require_paths_absent(spark, args.output)
    return {
        "n_rows": write_and_reload(args.query(spark, args.data), args.output).count()
    }


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"topicrec.queries.{module_name}"), function_name)
    except (ImportError, AttributeError) as exc:
        raise ArgumentTypeError(f"topicrec.queries has no query {name}") from exc


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="topicrec", description="Book recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, options: list[str], settings: Sequence[tuple] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(job=job)
        for option in [*options, "categories"]:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        for prefix, defaults in settings:
            for field, field_type in _numbers(defaults).items():
                subparser.add_argument(
                    f"--{prefix}{field}".replace("_", "-"),
                    type=field_type,
                    default=getattr(defaults, field),
                    metavar="N",
                    help=f"see {type(defaults).__name__}.{field}",
                )

    dictionary_opts = ["users", "items", "text-dictionaries", "damaged-lines"]
    input_opts = ["purchases", *dictionary_opts, "descriptions", "text-descriptions"]
    noun_opts = ["language", "korean-dictionary", "min-term-length"]
    recommend_opts = ["model", "output", "progress", "per-category", "single-file"]
    add_command(
        "prepare",
        _prepare,
        ["log", "declared-log", "parquet-log", "output", "single-file"],
    )
    add_command("validate", _validate, input_opts)
    add_command(
        "recommend",
        _recommend,
        [*input_opts, *noun_opts, *recommend_opts],
        _HYBRID_SETTINGS,
    )
    add_command(
        "refresh",
        _refresh,
        ["delivery", *dictionary_opts, "model", "output", "quarantine"],
    )
    add_command(
        "describe", _describe, ["purchases", *dictionary_opts, "topic-model", "output"]
    )
    add_command(
        "evaluate",
        _evaluate,
        ["purchases", *dictionary_opts, "output"],
        _BASELINE_SETTINGS,
    )
    all_settings = _HYBRID_SETTINGS + _BASELINE_SETTINGS
    add_command(
        "run-all",
        _run_all,
        ["purchases", "descriptions", *noun_opts, "output"],
        all_settings,
    )
    query_parser = subparsers.add_parser("query", help=_query.__doc__)
    query_parser.set_defaults(job=_query)
    query_parser.add_argument(
        "query", type=_find_query, help="module and name, as in text.vocabulary"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the shop's Parquet tables"
    )
    query_parser.add_argument("--output", **_OPTIONS["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on the active Spark session, creating a session if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topicrec").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    try:
        with scratch_scope(spark):
            summary = args.job(spark, args)
    except (FileExistsError, FileNotFoundError, HeaderError, DamagedLinesError) as exc:
        raise SystemExit(f"topicrec: {exc}") from exc
    print(json.dumps(summary, ensure_ascii=False))
