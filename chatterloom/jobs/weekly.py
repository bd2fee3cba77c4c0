"""Weekly refresh job that publishes features, summaries, trends and insights in one release."""

import logging
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame

from chatterloom.jobs import features, reports, sentiment, serving
from chatterloom.models.topics import TOPIC_COUNTS
from chatterloom.operators.tallies import ALL_FACETS, materialize_post_counts
from chatterloom.sources.tables import WordLists
from chatterloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FINISHED_RUNS = "weekly_runs"


def refresh(
    warehouse: Warehouse,
    run_id: str,
    posts: DataFrame,
    lists: WordLists,
    topic_counts: Iterable[int] = TOPIC_COUNTS,
    serve: bool = False,
) -> None:
    """Run the four stages in order and publish their outputs in one release.

    Completed stages are saved to a draft that is not visible to readers. After a failure, rerunning
    with the same `run_id` skips them, so all outputs still use the same pool snapshot and topic
    model. With `serve`, two more stages load the feature store and publish the dashboard.
    """
    published = warehouse.snapshot()
    if run_id in published.notes.get(_FINISHED_RUNS, []):
        log.info("The refresh %s is already published", run_id)
        return
    draft = warehouse.draft(run_id)
    gold_ranking = published.read_if_present(sentiment.GOLD_RANKING)

    @cache
    def get_post_counts() -> DataFrame:
        return materialize_post_counts(draft.read(features.MART), *ALL_FACETS)

    stages = [
        lambda stage: features.build_mart(stage, posts, lists, topic_counts),
        lambda stage: reports.publish_summaries(stage, get_post_counts()),
        lambda stage: reports.publish_trends(stage, get_post_counts()),
        lambda stage: reports.publish_insights(stage, get_post_counts(), gold_ranking),
    ]
    if serve:
        stages += [
            lambda stage: serving.load_store(stage, published),
            lambda stage: reports.publish_dashboard(stage, get_post_counts()),
        ]
    for run_stage in stages[draft.snapshot().number :]:
        with draft.release() as stage:
            run_stage(stage)

    outputs = draft.snapshot()
    with warehouse.release() as release:
        release.tables.update(outputs.tables)
        release.notes.update(outputs.notes)
        release.notes[_FINISHED_RUNS] = [*release.notes.get(_FINISHED_RUNS, []), run_id]
