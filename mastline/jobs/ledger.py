"""Jobs over the department ledger, the import trace and export-request replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.functions.replies import outcome
from mastline.functions.times import parse_stamp
from mastline.operators import ledger as ops
from mastline.session import work_root
from mastline.sources import store
from mastline.sources.tables import SCHEMAS, read_tables


def next_department(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Next departments to request, first in string order of their code."""
    return ops.next_departments(read_tables(spark, folder, "departements")["departements"], n)


NEXT_DEPARTMENT_SQL = """SELECT CAST(row_number() OVER (ORDER BY dp_numero, dp_id) AS INT) AS rank, dp_id, dp_numero
FROM departements WHERE dp_date_demande_export IS NULL ORDER BY dp_numero, dp_id LIMIT 1"""

# Start time of the default reset.
RESET_AT = dt.datetime(2026, 7, 6, 20, 0, 0)
LEDGER_COLUMNS = ["dp_id", "dp_numero", "dp_date_demande_export", "dp_date_telechargement_fichiers",
                  "dp_nom_fichier_zip", "dp_date_import", "dp_nbr_supports", "dp_nbr_antennes"]


def reset_cycle(spark: SparkSession, folder: str, now: dt.datetime = RESET_AT, only: str | None = None) -> DataFrame:
    """Start a new cycle: clear the ledger's cycle fields and empty both staging tables."""
    t = read_tables(spark, folder, "departements")
    root = work_root(spark, "reset_cycle")
    for name in ("supports", "antennes"):
        store.write_table(spark.createDataFrame([], SCHEMAS[name]), store.join(root, name))
    ledger = store.persist(ops.reset_cycle(t["departements"], now, only), store.join(root, "departements"))
    return ledger.select(*LEDGER_COLUMNS)


RESET_CYCLE_SQL = """SELECT dp_id, dp_numero, CAST(NULL AS TIMESTAMP) AS dp_date_demande_export,
  CAST(NULL AS TIMESTAMP) AS dp_date_telechargement_fichiers, CAST(NULL AS VARCHAR) AS dp_nom_fichier_zip,
  CAST(NULL AS TIMESTAMP) AS dp_date_import, dp_nbr_supports, dp_nbr_antennes FROM departements"""


def stamp_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger request and import times set from the stamps in the import trace."""
    t = read_tables(spark, folder, "departements", "import_trace")
    stamped = ops.stamp_departments(t["departements"], ops.trace_stamps(t["import_trace"]))
    written = store.persist(stamped, store.join(work_root(spark, "stamp_departments"), "departements"))
    return written.select("dp_id", "dp_date_demande_export", "dp_date_import")


STAMP_DEPARTMENTS_SQL = """WITH s AS (
  SELECT dp_id,
    max(CASE WHEN attribute = 'dp_date_demande_export' THEN try_strptime(trim(value), '%Y-%m-%d %H:%M:%S') END) AS r,
    max(CASE WHEN attribute = 'dp_date_import' THEN try_strptime(trim(value), '%Y-%m-%d %H:%M:%S') END) AS i
  FROM import_trace GROUP BY dp_id
)
SELECT d.dp_id, coalesce(s.r, d.dp_date_demande_export) AS dp_date_demande_export,
       coalesce(s.i, d.dp_date_import) AS dp_date_import
FROM departements d LEFT JOIN s ON s.dp_id = d.dp_id"""


def collect_import_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Traced attribute values concatenated in arrival order, as ledger columns,
    and written onto the ledger rows."""
    t = read_tables(spark, folder, "departements", "import_trace")
    collected = ops.collect_import_trace(t["departements"], t["import_trace"])

    def value(c: str):
        traced = parse_stamp(F.col(f"c.{c}")) if c.startswith("dp_date_") else F.col(f"c.{c}")
        return F.coalesce(traced, F.col(f"d.{c}")).alias(c) if c in ops.TRACED_ATTRIBUTES else F.col(f"d.{c}")

    merged = t["departements"].alias("d").join(collected.alias("c"), "dp_id", "left").select(
        "dp_id", *[value(c) for c in t["departements"].columns if c != "dp_id"])
    store.write_table(merged, store.join(work_root(spark, "collect_import_trace"), "departements"))
    return collected


COLLECT_IMPORT_TRACE_SQL = """WITH v AS (
  SELECT dp_id, attribute, string_agg(value, '' ORDER BY seq) AS v FROM import_trace
  WHERE value IS NOT NULL AND attribute IN ('dp_erreurs', 'dp_nom_fichier_zip', 'dp_date_demande_export',
    'dp_date_telechargement_fichiers', 'dp_date_import') GROUP BY 1, 2
)
SELECT d.dp_id,
  max(v.v) FILTER (WHERE v.attribute = 'dp_erreurs') AS dp_erreurs,
  max(v.v) FILTER (WHERE v.attribute = 'dp_nom_fichier_zip') AS dp_nom_fichier_zip,
  max(v.v) FILTER (WHERE v.attribute = 'dp_date_demande_export') AS dp_date_demande_export,
  max(v.v) FILTER (WHERE v.attribute = 'dp_date_telechargement_fichiers') AS dp_date_telechargement_fichiers,
  max(v.v) FILTER (WHERE v.attribute = 'dp_date_import') AS dp_date_import
FROM departements d LEFT JOIN v ON v.dp_id = d.dp_id GROUP BY d.dp_id"""


def log_export_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """An export-log row for every successful export-request reply. With the ``root`` of an
    earlier run, its log is continued and replies it already holds are not logged again."""
    t = read_tables(spark, folder, "replies")
    log_path = store.join(root or work_root(spark, "log_export_requests"), "export")
    return ops.append_export_log(spark, log_path, ops.export_log_rows(t["replies"]))


def export_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per department id: replies, successes, refusals, malformed replies, last success."""
    r = read_tables(spark, folder, "replies")["replies"].withColumn("_o", outcome("body"))
    return r.groupBy("dp_id").agg(
        F.count(F.lit(1)).alias("n_replies"), F.count_if(F.col("_o") == "success").alias("n_success"),
        F.count_if(F.col("_o") == "refused").alias("n_refused"), F.count_if(F.col("_o") == "malformed").alias("n_malformed"),
        F.max(F.when(F.col("_o") == "success", F.col("ts"))).alias("last_success"))


EXPORT_REQUEST_OUTCOMES_SQL = """WITH r AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.success')) = 'BOOLEAN'
                 THEN CAST(json_extract(body, '$.success') AS BOOLEAN) END AS flag FROM replies
)
SELECT dp_id, count(*) AS n_replies, count(*) FILTER (WHERE flag) AS n_success, count(*) FILTER (WHERE NOT flag) AS n_refused,
       count(*) FILTER (WHERE flag IS NULL) AS n_malformed, max(ts) FILTER (WHERE flag) AS last_success
FROM r GROUP BY dp_id"""


def export_request_round(spark: SparkSession, folder: str) -> DataFrame:
    """Request round: log successful replies, stamp request times, rank the next departments."""
    t = read_tables(spark, folder, "departements", "replies")
    root = work_root(spark, "export_request_round")
    ops.append_export_log(spark, store.join(root, "export"), ops.export_log_rows(t["replies"]))
    stamped = ops.request_round(t["departements"], t["replies"])
    written = store.persist(stamped, store.join(root, "departements"))
    return written.select("dp_id", "dp_numero", "dp_date_demande_export", "requested", "next_rank")
