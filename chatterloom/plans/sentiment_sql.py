"""DuckDB SQL for the lexicon scores, their evaluation and the classifiers' vocabulary."""

from chatterloom.plans.cleaning_sql import CLEAN_SHORT_POSTS
from chatterloom.plans.features_sql import MODELLING_TEXT, POST_LANGUAGE
from chatterloom.plans.inputs_sql import (
    LABELS,
    WORD_CHARS,
    score_to_label,
    to_lowercase,
    normalise_text,
)
from chatterloom.plans.topics_sql import term_counts, tokens, vocabulary


def _lexicon_scores(texts_query: str) -> str:
    """Build SQL that computes compound and polarity scores for (row_id, cased_text) rows."""
    boost_expr = " + ".join(
        f"{decay} * coalesce(lag(boost, {offset}) OVER text, 0)"
        for offset, decay in ((1, 1), (2, 0.95), (3, 0.9))
    )
    return f"""
    WITH texts AS ({texts_query}),
    tokens AS (
        SELECT row_id, is_mixed, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT row_id, upper(cased_text) <> cased_text AS is_mixed,
                regexp_extract_all(cased_text, '[{WORD_CHARS}'']+') AS found FROM texts)),
    valued AS (
        SELECT row_id, polarity, subjectivity,
            (nullif(valence, 0) + sign(valence)
                * (CASE WHEN is_mixed AND upper(token) = token THEN 0.733 ELSE 0 END + {boost_expr}))
            * pow(-0.74, count(*) FILTER (negates)
                OVER (text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)) AS value
        FROM tokens LEFT JOIN sentiment_lexicon ON term = lower(token)
        WINDOW text AS (PARTITION BY row_id ORDER BY place)),
    sums AS (
        SELECT row_id, count(value) AS valued_hits, sum(value) AS s, count(polarity) AS polar_hits,
            avg(polarity) AS mean_polarity,
            avg(subjectivity) FILTER (polarity IS NOT NULL) AS mean_subjectivity
        FROM valued GROUP BY row_id)
    SELECT texts.*, CAST(coalesce(valued_hits, 0) AS INTEGER) AS hits,
        s + sign(s) * 0.292 * least(len(regexp_extract_all(cased_text, '!')), 4) AS pushed,
        CASE WHEN abs(s) >= 1e-9 THEN pushed / sqrt(pushed * pushed + 15) ELSE 0 END AS compound,
        CAST(coalesce(polar_hits, 0) AS INTEGER) AS polarity_hits,
        coalesce(mean_polarity, 0) AS polarity, coalesce(mean_subjectivity, 0) AS subjectivity
    FROM texts LEFT JOIN sums USING (row_id)"""


def _lexicon_predictions(labelled_query: str) -> str:
    return f"""
    SELECT label, unnest(['lexicon_compound', 'lexicon_polarity']) AS model,
        unnest([{score_to_label("compound")}, {score_to_label("polarity")}]) AS guess
    FROM ({_lexicon_scores(labelled_query)})"""


LEXICON_COMPOUND = (
    f"SELECT row_id, hits, compound FROM ({_lexicon_scores(MODELLING_TEXT)})"
)

LEXICON_POLARITY = f"""
SELECT row_id, polarity_hits AS hits, polarity, subjectivity
FROM ({_lexicon_scores(MODELLING_TEXT)})"""

POST_SENTIMENT = f"""
SELECT row_id, platform, lang, compound,
    CASE WHEN lang = 'en' THEN {score_to_label("compound")} ELSE 'undetermined' END AS sentiment_label,
    CASE WHEN lang = 'en' THEN compound END AS sentiment_score,
    'lexicon_compound' AS sentiment_model
FROM posts JOIN ({POST_LANGUAGE}) USING (row_id) JOIN ({LEXICON_COMPOUND}) USING (row_id)"""

SCORED_POSTS = f"SELECT * FROM posts JOIN ({POST_SENTIMENT}) USING (row_id, platform)"
LABELLED_POSTS = f"{SCORED_POSTS} WHERE sentiment_label <> 'undetermined'"

_EXAMPLES = f"""
SELECT row_id, post_text AS cased_text, {to_lowercase("post_text")} AS clean_text,
    CASE sign(sentiment) WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' ELSE 'positive' END AS label
FROM ({CLEAN_SHORT_POSTS}) WHERE lang = 'en' AND post_text <> ''"""

CLASS_BALANCE = f"""
SELECT label, count(row_id) AS examples,
    count(row_id) / nullif(sum(count(row_id)) OVER (), 0) AS share
FROM ({LABELS}) LEFT JOIN ({_EXAMPLES}) USING (label) GROUP BY label"""

LEXICON_CLASSIFICATION_REPORT = f"""
WITH examples AS ({_EXAMPLES}),
guesses AS (
    {_lexicon_predictions("FROM examples")}
    UNION ALL
    SELECT label, 'majority_baseline',
        (SELECT label FROM examples GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
    FROM examples),
grid AS (
    SELECT label AS own,
        unnest(['majority_baseline', 'lexicon_compound', 'lexicon_polarity']) AS model
    FROM ({LABELS})),
counts AS (
    SELECT model, own, count(*) FILTER (label = own) AS support,
        count(*) FILTER (guess = own) AS predicted,
        count(*) FILTER (label = own AND guess = own) AS correct
    FROM grid LEFT JOIN guesses USING (model) GROUP BY model, own)
SELECT model, own AS label, support, predicted, correct,
    correct / greatest(predicted, 1) AS class_precision,
    correct / greatest(support, 1) AS class_recall,
    2 * correct / greatest(support + predicted, 1) AS class_f1,
    avg(2 * correct / greatest(support + predicted, 1)) OVER own_model AS macro_f1,
    sum(correct) OVER own_model / greatest(sum(support) OVER own_model, 1) AS accuracy
FROM counts WINDOW own_model AS (PARTITION BY model)"""

_GOLD = f"""
SELECT row_number() OVER () AS row_id, gold_label AS label,
    {normalise_text("coalesce(content, '')")} AS cased_text
FROM sentiment_gold"""

GOLD_CONFUSION_MATRIX = f"""
SELECT model, label AS gold_label, count(*) FILTER (guess = 'negative') AS predicted_negative,
    count(*) FILTER (guess = 'neutral') AS predicted_neutral,
    count(*) FILTER (guess = 'positive') AS predicted_positive
FROM (SELECT label, unnest(['lexicon_compound', 'lexicon_polarity']) AS model FROM ({LABELS}))
LEFT JOIN ({_lexicon_predictions(_GOLD)}) USING (model, label) GROUP BY model, label"""

GOLD_LABEL_AUDIT = f"""
SELECT CASE WHEN gold_label IN ({LABELS}) THEN gold_label WHEN gold_label <> '' THEN 'invalid'
    ELSE 'unlabelled' END AS gold_label, count(*) AS gold_rows
FROM sentiment_gold GROUP BY 1"""

SENTIMENT_VOCABULARY = f"""
WITH examples AS ({_EXAMPLES})
{vocabulary(term_counts(tokens("FROM examples")), "examples", 20_000)}"""

VOCABULARY_SHIFT = f"""
WITH per_post AS (
    SELECT row_id, count(*) AS seen, count(term) AS known
    FROM ({tokens(MODELLING_TEXT)}) LEFT JOIN ({SENTIMENT_VOCABULARY}) ON term = token
    GROUP BY row_id)
SELECT platform, keyword, count(*) AS posts, CAST(coalesce(sum(seen), 0) AS BIGINT) AS tokens,
    CAST(coalesce(sum(seen - known), 0) AS BIGINT) AS unknown_tokens,
    sum(seen - known) / sum(seen) AS unknown_share,
    count(*) FILTER (coalesce(known, 0) = 0) AS blind_posts
FROM posts JOIN ({POST_LANGUAGE}) USING (row_id) LEFT JOIN per_post USING (row_id)
WHERE lang = 'en' AND keyword IS NOT NULL GROUP BY platform, keyword"""
