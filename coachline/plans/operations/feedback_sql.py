"""DuckDB SQL equivalents of the feedback jobs that require no model fitting."""

from coachline.plans.common_sql import (
    group_mode_sql,
    finite_or_null,
    round_half_even_sql,
)

_WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
_LETTER_OR_NUMBER = r"\p{L}\p{N}"

FEEDBACK_CTE = f"feedback AS (SELECT * FROM trips WHERE regexp_matches(feedback_text_clean, '[^{_WHITE_SPACE}]'))"


def _keywords_sql(source: str, keys: str) -> str:
    return f"""
pieces AS (
    SELECT {keys}, operational_id, generate_subscripts(parts, 1) AS position,
           regexp_replace(unnest(parts), '[^{_LETTER_OR_NUMBER}]', '', 'g') AS word
    FROM (SELECT *, regexp_split_to_array(lower(feedback_text_clean), '[{_WHITE_SPACE}]+') AS parts FROM {source})
),
word_counts AS (
    SELECT {keys}, word, count(*) AS uses, min([operational_id, position]) AS first_use FROM pieces
    WHERE length(word) >= 4
      AND word NOT IN ('dan', 'yang', 'tidak', 'ada', 'dengan', 'untuk', 'tanpa', 'keluhan', 'perjalanan')
    GROUP BY ALL
),
top_words AS (
    SELECT {keys}, array_to_string(list(word ORDER BY uses DESC, first_use)[1:6], ', ') AS keywords
    FROM word_counts GROUP BY ALL
)"""


ROUTE_TOP_KEYWORDS = f"""
WITH {FEEDBACK_CTE},
monthly AS (SELECT *, date_trunc('month', date)::DATE AS month FROM feedback WHERE route_id IS NOT NULL),
{_keywords_sql("monthly", "route_id, month")}
SELECT route_id, month, count(*) AS feedback_count, coalesce(any_value(keywords), '') AS keywords
FROM monthly LEFT JOIN top_words USING (route_id, month) GROUP BY route_id, month
"""

FEEDBACK_CLUSTERS_RULES = f"""
WITH {FEEDBACK_CTE},
codes AS (
    SELECT complaint_category, row_number() OVER (ORDER BY min(operational_id)) - 1 AS code
    FROM feedback WHERE complaint_category IS NOT NULL GROUP BY complaint_category
),
coded AS (
    SELECT *, coalesce(code, -1)::INT AS feedback_cluster FROM feedback LEFT JOIN codes USING (complaint_category)
),
{_keywords_sql("coded", "feedback_cluster")},
clusters AS (
    SELECT feedback_cluster, complaint_category, count(*) AS feedback_count,
           avg({finite_or_null("passenger_rating")}) AS rating, arg_min(feedback_text_clean, operational_id) AS sample_feedback
    FROM coded GROUP BY ALL
)
SELECT feedback_cluster, feedback_count, {round_half_even_sql("rating", 2)} AS avg_passenger_rating,
       complaint_category AS dominant_complaint_category, dominant_route, sample_feedback,
       coalesce(keywords, '') AS cluster_keywords
FROM clusters LEFT JOIN top_words USING (feedback_cluster)
LEFT JOIN {group_mode_sql("coded", "feedback_cluster", "route_name", "dominant_route")} USING (feedback_cluster)
"""

_TFIDF_CTES = f"""
{FEEDBACK_CTE},
tokenised AS (
    SELECT operational_id, regexp_extract_all(lower(feedback_text_clean), '[{_LETTER_OR_NUMBER}_]{{2,}}') AS tokens
    FROM feedback
),
singles AS (SELECT operational_id, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS term FROM tokenised),
terms AS (
    SELECT operational_id, term FROM singles
    UNION ALL
    SELECT operational_id, term || ' ' || lead(term) OVER (PARTITION BY operational_id ORDER BY position) FROM singles
),
term_counts AS (SELECT operational_id, term, count(*) AS term_count FROM terms WHERE term IS NOT NULL GROUP BY ALL),
vocabulary AS (
    SELECT term, count(*) AS doc_count FROM term_counts GROUP BY term HAVING count(*) >= 2
    ORDER BY sum(term_count) DESC, term LIMIT 80
),
unscaled AS (
    SELECT *, term_count * (ln((1 + (SELECT count(*) FROM feedback)) / (1 + doc_count)) + 1) AS x
    FROM term_counts JOIN vocabulary USING (term)
),
weights AS (
    SELECT operational_id, term, term_count, doc_count,
           x / sqrt(sum(x * x) OVER (PARTITION BY operational_id)) AS weight
    FROM unscaled
)"""

_CENTROID_CTES = f"""
{_TFIDF_CTES},
categorised AS (
    SELECT operational_id, trim(lower(complaint_category), ' ') AS category
    FROM feedback WHERE complaint_category IS NOT NULL
),
centres AS (
    SELECT category, term, coalesce(summed, 0) / documents AS mean_weight
    FROM (SELECT * FROM (SELECT category, count(*) AS documents FROM categorised GROUP BY ALL), vocabulary)
    LEFT JOIN (
        SELECT category, term, sum(weight) AS summed FROM categorised JOIN weights USING (operational_id) GROUP BY ALL
    ) USING (category, term)
)"""

FEEDBACK_TFIDF = f"WITH {_TFIDF_CTES} SELECT * FROM weights"

CATEGORY_CENTROID_KEYWORDS = f"""
WITH {_CENTROID_CTES}
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY round(mean_weight, 9) DESC, term))::INT AS keyword_rank,
       term, mean_weight
FROM centres QUALIFY keyword_rank <= 6
"""

FEEDBACK_CATEGORY_SUGGESTIONS = f"""
WITH {_CENTROID_CTES},
uncategorised AS (SELECT operational_id FROM feedback WHERE complaint_category IS NULL),
distances AS (
    SELECT operational_id, category, sqrt(sum(pow(coalesce(weight, 0) - mean_weight, 2))) AS distance
    FROM (SELECT * FROM uncategorised, centres) LEFT JOIN weights USING (operational_id, term)
    GROUP BY ALL HAVING count(weight) > 0
)
SELECT operational_id, category AS suggested_category, distance
FROM uncategorised LEFT JOIN distances USING (operational_id)
QUALIFY row_number() OVER (PARTITION BY operational_id ORDER BY round(distance, 9), category) = 1
"""
