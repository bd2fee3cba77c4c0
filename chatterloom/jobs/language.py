"""Language detection trained on labelled posts, for languages not covered by a word list."""

from pyspark.sql import DataFrame

from chatterloom.operators import language
from chatterloom.operators.text import filter_non_blank, with_modelling_text
from chatterloom.sources.schemas import SHORT
from chatterloom.sources.warehouse import Release, Snapshot

PROFILES = "language_profiles"


def learn_profiles(release: Release, short_posts: DataFrame) -> DataFrame:
    """Build and return trigram profiles from cleaned short posts, overwriting the stored ones."""
    return release.replace(
        PROFILES, language.trigram_profiles(short_posts, SHORT.content)
    )


def detect_post_languages(snapshot: Snapshot, posts: DataFrame) -> DataFrame:
    """Detect the most likely language of each non-blank post using the stored profiles."""
    texts_df = with_modelling_text(filter_non_blank(posts))
    return language.detect_by_trigrams(texts_df, snapshot.read(PROFILES))
