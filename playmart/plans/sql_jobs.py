"""Caller SQL over staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.sql import sql_transform
from playmart.plans.inputs import staged_logs_at

# Plays and listeners per level among users with at least ten plays: a CTE, a grouped
# subquery and an IN predicate over the staged log bound as {stage}.
ENGAGED_LISTENING_SQL = """
WITH plays AS (
    SELECT user_id, level, ts
    FROM {stage}
    WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT level,
       COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners
FROM plays
WHERE user_id IN (SELECT user_id FROM plays GROUP BY user_id HAVING COUNT(*) >= 10)
GROUP BY level
"""


def engaged_listening(spark: SparkSession, root: str, query: str = ENGAGED_LISTENING_SQL
                      ) -> DataFrame:
    """Run ``query`` over the staged log under ``root`` (bound as ``{stage}``)."""
    return sql_transform(spark, staged_logs_at(spark, root), query)
