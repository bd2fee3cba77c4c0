"""Run a job of the social-listening pipeline.

Jobs read their input from --tables and publish into --warehouse. A failed job publishes nothing.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.functions.file_names import parse_file_tags
from chatterloom.jobs import (
    clean,
    daily,
    export,
    features,
    full_run,
    language,
    load_csv,
    profile,
    reports,
    sentiment,
    serving,
    topics,
    unify,
    weekly,
)
from chatterloom.operators import search
from chatterloom.operators.boolean_search import SearchSyntaxError, find_posts
from chatterloom.operators.cleaning import ARRIVAL_ORDER_COLUMN, Cleaner
from chatterloom.operators.features import with_post_features, with_sentiment
from chatterloom.operators.pools import pool_to_posts
from chatterloom.operators.tallies import (
    ALL_FACETS,
    POST_FACETS,
    materialize_post_counts,
)
from chatterloom.operators.text import filter_non_blank
from chatterloom.operators.trends import TREND_WEEKS, latest_day, filter_recent
from chatterloom.session import build_session
from chatterloom.sources.csv_files import read_csv_or_parquet
from chatterloom.sources.files import HadoopPath
from chatterloom.sources.schemas import (
    COLLECTED_SOURCES,
    EDA_POOL,
    IMAGE,
    SHORT,
    SOURCES,
    VIDEO,
    Source,
)
from chatterloom.sources.tables import BYTES_PER_TRIGGER, Tables, create_small_table
from chatterloom.sources.warehouse import MissingTableError, Warehouse
from chatterloom.streaming import ingest, trends


@dataclass(frozen=True)
class RunContext:
    """The Spark session, parsed arguments and data accessors for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self.args.tables)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def models(self) -> Warehouse:
        return Warehouse(self.spark, self.args.models or self.args.warehouse)

    def posts(self) -> DataFrame:
        if self.args.pool:
            return pool_to_posts(self.warehouse.read(self.args.pool))
        return self.tables.read_spread("posts")

    def short_posts(self) -> DataFrame:
        return Cleaner.of(SHORT).clean(self.tables.read(SHORT.table))

    def mart_tally(self) -> DataFrame:
        return materialize_post_counts(self.warehouse.read(features.MART), *ALL_FACETS)

    def input_table(self) -> tuple[DataFrame, str, str]:
        """Return the `input` table, with the platform and stage parsed from its file name."""
        df = read_csv_or_parquet(self.spark, self.args.input, self.args.charset)
        tags = parse_file_tags(F.lit(self.args.input.rstrip("/")))
        platform, stage = (
            self.spark.range(1).select(tags["platform"], tags["stage"]).first()
        )
        return df, self.args.platform or platform, stage

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame to --output if set, otherwise show its first rows."""
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(truncate=60)


def _detect_source(df: DataFrame) -> Source | None:
    return next(
        (source for source in SOURCES if source.columns.keys() <= set(df.columns)), None
    )


def _boolean_option(description: str, default: bool = True) -> dict:
    return {
        "action": argparse.BooleanOptionalAction,
        "default": default,
        "help": description,
    }


_OPTIONS = {
    "input": {"help": "a Parquet table, or a file or folder whose name ends in .csv"},
    "name": {},
    "phrases": {"nargs": "+"},
    "expression": {
        "help": 'such as: platform:image AND (pric* OR "cash flow") NOT scam'
    },
    "job": {
        "choices": ["master", "pool", "refetches", "lateness", "volume", "sentiment"]
    },
    "--tables": {
        "required": True,
        "help": "folder of the input tables, each as NAME.parquet",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the published tables and reports",
    },
    "--models": {"help": "warehouse of the saved classifier, if it is kept apart"},
    "--pool": {
        "help": "read this pool of the warehouse instead of the input table 'posts'"
    },
    "--output": {"help": "write the rows to this new folder instead of showing them"},
    "--charset": {"default": "utf-8", "help": "charset of a CSV input"},
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "help": "such as DD.MM.YYYY, tried in order",
    },
    "--sheets": {
        "nargs": "+",
        "help": "filled CSV sheets; default: the table 'sentiment_gold'",
    },
    "--to": {
        "required": True,
        "help": "folder of the exports, apart from the warehouse",
    },
    "--keep": {
        "type": int,
        "default": 10,
        "help": "how many of the latest releases stay readable",
    },
    "--batch-bytes": {
        "type": int,
        "default": BYTES_PER_TRIGGER,
        "help": "most input per batch",
    },
    "--platform": {},
    "--keyword": {},
    "--sentiment-label": {},
    "--engagement-tier": {},
    "--dominant-topic-id": {"type": int},
    "--since": {"type": date.fromisoformat},
    "--until": {"type": date.fromisoformat},
    "--field": {"choices": search.INDEXED_FIELDS, "default": "clean_text"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day to run; default: every open day",
    },
    "--run-id": {
        "required": True,
        "help": "names the run; give it again to resume after a stop",
    },
    "--weeks": {
        "type": int,
        "default": TREND_WEEKS,
        "help": "length of the trend period",
    },
    "--allowed-days": {
        "type": int,
        "default": 7 * TREND_WEEKS,
        "help": "allowed lateness",
    },
    "--once": {"action": "store_true", "help": "take in what has landed, then stop"},
    "--drop-repeats": _boolean_option("drop repeated rows"),
    "--strip-tags": _boolean_option("delete markup tags from texts"),
    "--scrub-social": _boolean_option(
        "delete links, mentions and hashtag signs from texts"
    ),
    "--drop-repeats-after": _boolean_option(
        "also drop rows that cleaning makes equal", default=False
    ),
}

Command = Callable[[RunContext], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


@_command("history", "--tables", "--warehouse")
def _load_history(run: RunContext) -> None:
    """Bootstrap the master tables and the pool from previously fetched rows."""
    daily.load_history(
        run.warehouse, {s: run.tables.read(s.table) for s in COLLECTED_SOURCES}
    )


@_command("daily", "--tables", "--warehouse", "--run-date")
def _daily(run: RunContext) -> None:
    """Ingest, clean and unify a day's API responses."""
    responses = run.tables.read("api_responses")
    if run.args.run_date:
        daily.run_day(run.warehouse, responses, run.args.run_date)
    else:
        daily.run_all_days(run.warehouse, responses)


@_command("load-csv", "--tables", "--warehouse")
def _load_csv(run: RunContext) -> None:
    """Load the CSV drops into raw tables."""
    with run.warehouse.release() as release:
        load_csv.load_csv_files(release, run.tables.read_spread("csv_exports"))


@_command("csv-to-pools", "--tables", "--warehouse")
def _csv_to_pools(run: RunContext) -> None:
    """Load, clean and unify the CSV drops."""
    files = run.tables.read_spread("csv_exports")
    keywords = run.tables.read("tracked_keywords")
    with run.warehouse.release() as release:
        load_csv.build_pools_from_csv(release, files, keywords)


@_command("profile", "input", "--warehouse", "--charset", "--platform")
def _profile(run: RunContext) -> None:
    """Write a data-quality report for any table or CSV file."""
    df, platform, stage = run.input_table()
    if _detect_source(df):
        df = df.drop(ARRIVAL_ORDER_COLUMN)
    with run.warehouse.release() as release:
        profile.profile_table(release, platform, stage, df)


@_command(
    *("clean", "input", "--warehouse", "--charset", "--platform", "--date-formats"),
    *("--drop-repeats", "--strip-tags", "--scrub-social", "--drop-repeats-after"),
)
def _clean(run: RunContext) -> None:
    """Clean any table or CSV file, inferring column roles unless it is a known source."""
    df, platform, _ = run.input_table()
    names = (
        "drop_repeats",
        "strip_tags",
        "scrub_social",
        "drop_repeats_after",
        "date_formats",
    )
    options = {name: getattr(run.args, name) for name in names}
    source = _detect_source(df)
    with run.warehouse.release() as release:
        if source:
            clean.clean_source(release, source, df, **options)
        else:
            clean.clean_unknown_table(release, platform, df, **options)


@_command("unify", "--tables", "--warehouse")
def _unify(run: RunContext) -> None:
    """Build the modelling and exploration pools from the cleaned sources."""
    with run.warehouse.release() as release:
        unify.build_pools(release, run.tables.read("tracked_keywords"))


@_command("features", "--tables", "--warehouse", "--pool")
def _features(run: RunContext) -> None:
    """Fit the topic models and build the feature mart."""
    with run.warehouse.release() as release:
        features.build_mart(release, run.posts(), run.tables.lists)


@_command("merge", "--tables", "--warehouse", "--pool")
def _merge(run: RunContext) -> None:
    """Merge a batch of posts into the rolling mart and recompute engagement ranks."""
    with run.warehouse.release() as release:
        features.merge_posts(
            release, with_post_features(filter_non_blank(run.posts()), run.tables.lists)
        )


@_command("topics", "--tables", "--warehouse", "--pool")
def _topics(run: RunContext) -> None:
    """Select, fit and save the topic model, and write topics and embeddings."""
    with run.warehouse.release() as release:
        topics.run_topic_job(release, run.posts(), run.tables.lists)


@_command("assign-topics", "--tables", "--warehouse", "--pool", "--output")
def _assign_topics(run: RunContext) -> None:
    """Assign topics to posts using the saved topic model."""
    run.deliver(
        topics.assign_topics_with_saved_model(
            run.warehouse.snapshot(), run.posts(), run.tables.lists
        )
    )


@_command("learn-languages", "--tables", "--warehouse")
def _learn_languages(run: RunContext) -> None:
    """Train and save trigram language profiles from the short posts."""
    with run.warehouse.release() as release:
        language.learn_profiles(release, run.short_posts())


@_command("detect-languages", "--tables", "--warehouse", "--pool", "--output")
def _detect_languages(run: RunContext) -> None:
    """Detect each post's language using the saved trigram profiles."""
    run.deliver(language.detect_post_languages(run.warehouse.snapshot(), run.posts()))


@_command("benchmark", "--tables", "--warehouse", "--models")
def _benchmark(run: RunContext) -> None:
    """Compare the sentiment models on held-out short posts and save the best classifier."""
    lexicon = run.tables.lists.lexicon
    with run.warehouse.release() as release:
        sentiment.run_benchmark(release, run.short_posts(), lexicon, run.models).show()


@_command("classify", "--tables", "--warehouse", "--models", "--pool", "--output")
def _classify(run: RunContext) -> None:
    """Label the posts with the saved sentiment classifier."""
    run.deliver(
        sentiment.score_posts(run.models.snapshot(), filter_non_blank(run.posts()))
    )


@_command("gold-sample", "--warehouse")
def _sample_gold(run: RunContext) -> None:
    """Sample posts from the mart into a blind labelling sheet."""
    with run.warehouse.release() as release:
        sentiment.sample_gold_sheet(release, release.read(features.MART))


@_command("gold-eval", "--tables", "--warehouse", "--models", "--sheets")
def _evaluate_gold(run: RunContext) -> None:
    """Select the production scorer by evaluating on the hand-labelled sheets."""
    lexicon = run.tables.lists.lexicon
    models = run.models.snapshot()
    with run.warehouse.release() as release:
        previous_version = release.tables.get(sentiment.GOLD_RANKING)
        if run.args.sheets:
            sentiment.evaluate_sheet_files(release, run.args.sheets, lexicon, models)
        else:
            sheets = run.tables.read_spread("sentiment_gold")
            sentiment.evaluate_on_gold(release, sheets, lexicon, models)
    if release.tables.get(sentiment.GOLD_RANKING) != previous_version:
        release.read(sentiment.GOLD_RANKING).show()


@_command("trends", "--warehouse", "--weeks")
def _trends(run: RunContext) -> None:
    """Write the weekly trend tables from the mart."""
    mart = run.warehouse.read(features.MART)
    counts = materialize_post_counts(
        filter_recent(mart, latest_day(mart), run.args.weeks), *ALL_FACETS
    )
    with run.warehouse.release() as release:
        reports.publish_trends(release, counts, run.args.weeks)


@_command("summaries", "--warehouse")
def _summaries(run: RunContext) -> None:
    """Write the marketing summaries from the mart."""
    with run.warehouse.release() as release:
        reports.publish_summaries(release, run.mart_tally())


@_command("insights", "--warehouse")
def _insights(run: RunContext) -> None:
    """Write the key insights from the mart, the trends and the model results."""
    with run.warehouse.release() as release:
        gold_ranking = release.read_if_present(sentiment.GOLD_RANKING)
        reports.publish_insights(release, run.mart_tally(), gold_ranking).show(
            100, truncate=False
        )


@_command("dashboard", "--tables", "--warehouse", "--pool", "--weeks")
def _dashboard(run: RunContext) -> None:
    """Rescore the posts and write the dashboard's headline and panels."""
    counts = materialize_post_counts(
        with_sentiment(filter_non_blank(run.posts()), run.tables.lists), *POST_FACETS
    )
    with run.warehouse.release() as release:
        reports.publish_dashboard(release, counts, run.args.weeks)


@_command("explore", "--tables", "--warehouse", "--pool")
def _explore(run: RunContext) -> None:
    """Write the EDA tables for the posts and the exploration pool."""
    with run.warehouse.release() as release:
        reports.publish_exploration(
            release, run.posts(), unify.read_pool(release, EDA_POOL)
        )


@_command("weekly", "--tables", "--warehouse", "--pool", "--run-id")
def _weekly(run: RunContext) -> None:
    """Refresh features, summaries, trends and insights, and publish them together."""
    weekly.refresh(run.warehouse, run.args.run_id, run.posts(), run.tables.lists)


@_command("run-all", "--tables", "--warehouse")
def _run_all(run: RunContext) -> None:
    """Build the mart, feature store, all reports and the dashboard from the raw sources."""
    full_run.run_full_pipeline(run.warehouse, run.tables)


@_command("export", "name", "--warehouse", "--to")
def _export(run: RunContext) -> None:
    """Export a warehouse table, such as video_cleaned or feature_mart, as CSV."""
    if (
        HadoopPath(run.spark, run.args.to).address()
        == HadoopPath(run.spark, run.args.warehouse).address()
    ):
        sys.exit(
            "chatterloom: an export into the warehouse would replace the table itself"
        )
    with Warehouse(run.spark, run.args.to).release() as exports:
        name = export.export_table(run.warehouse.snapshot(), run.args.name, exports)
    export.build_manifest(exports, name).show(100, truncate=False)


@_command("load-store", "--warehouse")
def _load_store(run: RunContext) -> None:
    """Load the mart, its full-text index and the model results into the feature store."""
    with run.warehouse.release() as release:
        serving.load_store(release)


@_command(
    *(
        "lookup",
        "--warehouse",
        "--output",
        "--platform",
        "--keyword",
        "--sentiment-label",
    ),
    *("--engagement-tier", "--dominant-topic-id", "--since", "--until"),
)
def _lookup(run: RunContext) -> None:
    """Fetch posts from the feature store, filtered by facet."""
    filters = {
        k: v for k, v in vars(run.args).items() if k in search.FACETS and v is not None
    }
    post_features = run.warehouse.read(serving.POST_FEATURES)
    run.deliver(
        search.lookup_posts(post_features, run.args.since, run.args.until, **filters)
    )


@_command("search", "phrases", "--warehouse", "--output", "--field")
def _search(run: RunContext) -> None:
    """Search the full-text index for words or phrases."""
    phrases = create_small_table(
        run.spark, zip(set(run.args.phrases)), "search_phrase string"
    )
    run.deliver(
        search.search(
            run.warehouse.read(serving.FULLTEXT_INDEX), phrases, run.args.field
        )
    )


@_command("find", "expression", "--warehouse", "--output")
def _find(run: RunContext) -> None:
    """Find posts matching a boolean query with AND, OR, NOT, phrases, prefixes and fields."""
    run.deliver(
        find_posts(run.warehouse.read(serving.FULLTEXT_INDEX), run.args.expression)
    )


@_command(
    "stream",
    "job",
    "--tables",
    "--warehouse",
    "--allowed-days",
    "--batch-bytes",
    "--once",
)
def _stream(run: RunContext) -> None:
    """Run a streaming job on the files that land in its input table's directory."""
    table, job = {
        "master": (VIDEO.table, partial(ingest.keep_master_current, source=VIDEO)),
        "pool": ("api_responses", ingest.keep_pool_current),
        "refetches": (IMAGE.table, ingest.suppress_refetches),
        "lateness": (
            VIDEO.table,
            partial(ingest.route_by_lateness, days=run.args.allowed_days),
        ),
        "volume": ("posts", trends.weekly_volume),
        "sentiment": (
            "posts",
            partial(trends.weekly_sentiment, lists=run.tables.lists),
        ),
    }[run.args.job]
    trigger = (
        {"availableNow": True} if run.args.once else {"processingTime": "1 minute"}
    )
    stream_df = run.tables.stream(table, run.args.batch_bytes)
    job(stream_df, run.warehouse).trigger(**trigger).start().awaitTermination()


@_command("query", "name", "--tables", "--output")
def _query(run: RunContext) -> None:
    """Run a named query, such as trends.volume_over_time."""
    module_name, _, query_name = run.args.name.partition(".")
    query = getattr(import_module(f"chatterloom.plans.{module_name}"), query_name)
    run.deliver(query(run.spark, run.args.tables))


@_command("list", "--warehouse")
def _list_tables(run: RunContext) -> None:
    """List the directories that hold the current version of each published table."""
    snapshot = run.warehouse.snapshot()
    for name in sorted(snapshot.tables):
        print(name, *snapshot.locations(name), sep="\t")


@_command("superseded", "--warehouse", "--keep")
def _list_superseded(run: RunContext) -> None:
    """List the directories that no recent release references, so they can be expired."""
    for directory in run.warehouse.superseded(run.args.keep):
        print(directory)


@_command("compact", "name", "--warehouse")
def _compact(run: RunContext) -> None:
    """Compact the small files that repeated appends have created in a table."""
    with run.warehouse.release() as release:
        release.compact(run.args.name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chatterloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatterloom").setLevel(logging.INFO)
    try:
        args.command(RunContext(build_session(), args))
    except (FileNotFoundError, MissingTableError, SearchSyntaxError) as error:
        sys.exit(f"chatterloom: {error}")
