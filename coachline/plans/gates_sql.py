"""DuckDB reference query for the model eligibility checks."""

from coachline.plans.operations.feedback_sql import FEEDBACK_CTE


def _class_profile_sql(source: str, label: str) -> str:
    return f"""(
        SELECT (SELECT count(*) FROM {source}) AS row_count, count(*) AS class_count, min(size) AS smallest_class
        FROM (SELECT count(*) AS size FROM {source} WHERE {label} IS NOT NULL GROUP BY {label})
    )"""


MODEL_ELIGIBILITY = f"""
WITH {FEEDBACK_CTE}
SELECT 'I1.2' AS info_code, *, class_count = 2 AS use_model
FROM {_class_profile_sql("trips", "coalesce(delay_minutes >= 30, false)")}
UNION ALL SELECT 'I1.3', *, row_count >= 20 AND class_count >= 3 FROM {_class_profile_sql("feedback", "feedback_text_clean")}
UNION ALL SELECT 'I2.1', *, class_count >= 2 FROM {_class_profile_sql("maintenance", "fleet_status")}
UNION ALL SELECT 'I3.3', count(*), NULL, NULL, count(*) >= 50 FROM finance
"""
