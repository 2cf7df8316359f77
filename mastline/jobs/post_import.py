"""The weekly post-import jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastline.jobs.sqlparts import MASTS, ROWS
from mastline.plans.post_import import post_import
from mastline.session import work_root
from mastline.sources.tables import read_tables

INPUTS = ("supports", "antennes", "frequences", "exploitants", "departements")


def weekly_post_import(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly post-import; returns the written mast-by-operator matrix (purged masts kept)."""
    result = post_import(read_tables(spark, folder, *INPUTS), work_root(spark, "weekly_post_import"))
    return result.matrix


def post_import_purge_first(spark: SparkSession, folder: str) -> DataFrame:
    """Post-import that purges department-zero masts before building the matrix."""
    result = post_import(read_tables(spark, folder, *INPUTS), work_root(spark, "post_import_purge_first"),
                         purge_first=True)
    return result.matrix


_MATRIX = f"""WITH {MASTS}, {ROWS},
c AS (SELECT support_id, op, count(*) FILTER (WHERE NOT pending) AS a, count(*) FILTER (WHERE pending) AS p
      FROM rows WHERE op IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT m.*, e.exploitant AS op FROM masts m CROSS JOIN exploitants e)
SELECT g.support_id, g.op AS exploitant, g.longitude, g.latitude,
       CAST(coalesce(c.a, 0) AS BIGINT) AS nbr_antennes_activees, CAST(coalesce(c.p, 0) AS BIGINT) AS nbr_antennes_non_activees
FROM grid g LEFT JOIN c ON c.support_id = g.support_id AND c.op = g.op"""

WEEKLY_POST_IMPORT_SQL = _MATRIX

POST_IMPORT_PURGE_FIRST_SQL = _MATRIX + """
WHERE g.support_id NOT IN (
  SELECT support_id FROM masts
  WHERE (CASE WHEN departement IS NULL OR departement = '' THEN substr(code_postal, 1, 2) ELSE departement END) IS NOT NULL
    AND (regexp_extract(CASE WHEN departement IS NULL OR departement = '' THEN substr(code_postal, 1, 2) ELSE departement END, '^ *([0-9]*)', 1) = ''
         OR regexp_matches(regexp_extract(CASE WHEN departement IS NULL OR departement = '' THEN substr(code_postal, 1, 2) ELSE departement END, '^ *([0-9]*)', 1), '^0+$'))
    AND support_id IN (SELECT support_id FROM antennes))"""
