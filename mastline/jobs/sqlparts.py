"""Shared pieces of the reference SQL (DuckDB dialect) used to test the jobs.

Each job module composes its full reference query from these pieces; the tables are
registered as views under their own names.
"""

from mastline.functions.departments import SQL_FILLED, SQL_FINAL
from mastline.functions.text import sql_is_pending, sql_name_key

# Selected mast rows: the smallest archive name, then row_no, per support_id.
MASTS = """masts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY support_id ORDER BY archive, row_no) AS _rn FROM supports
  ) WHERE _rn = 1
)"""

MASTS_FINAL = f"""{MASTS},
masts_final AS (
  SELECT support_id, longitude, latitude, code_postal, ({SQL_FINAL}) AS dep FROM masts
)"""

# Antenna rows with pending flag, recovered operator, effective operator and the
# tracked spelling it matches.
ROWS = f"""bands AS (
  SELECT debut, fin, count(*) AS n, min(exploitant) AS holder FROM frequences
  WHERE debut IS NOT NULL AND fin IS NOT NULL GROUP BY debut, fin
),
flagged AS (SELECT *, {sql_is_pending('exploitant')} AS pending FROM antennes),
recovered AS (
  SELECT f.*, CASE WHEN f.pending THEN b.holder END AS recovered
  FROM flagged f LEFT JOIN bands b
    ON f.pending AND CAST(round(f.debut) AS BIGINT) = b.debut AND CAST(round(f.fin) AS BIGINT) = b.fin
),
rows AS (
  SELECT r.*, e.exploitant AS op
  FROM recovered r LEFT JOIN exploitants e
    ON {sql_name_key("CASE WHEN r.pending THEN r.recovered ELSE r.exploitant END")} = {sql_name_key('e.exploitant')}
)"""

FILLED = SQL_FILLED
FINAL = SQL_FINAL
