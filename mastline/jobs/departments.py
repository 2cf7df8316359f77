"""Jobs over departments: labels, ledger totals, purges and per-department reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.functions import departments as dep
from mastline.functions.text import is_pending, sql_is_pending, sql_name_key
from mastline.jobs.sqlparts import FILLED, FINAL, MASTS, MASTS_FINAL, ROWS
from mastline.operators import departments as ops
from mastline.operators import matrix as mx
from mastline.operators.common import operator_index, staged_masts, tracked_operators
from mastline.session import work_root
from mastline.sources import store
from mastline.sources.tables import read_tables

ROW_KEYS = ["support_id", "archive", "row_no", "code_postal"]


def derive_department(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged mast row with its department filled from the postal code when missing."""
    s = read_tables(spark, folder, "supports")["supports"]
    return s.select(*ROW_KEYS, dep.filled_department().alias("departement"))


DERIVE_DEPARTMENT_SQL = f"SELECT support_id, archive, row_no, code_postal, {FILLED} AS departement FROM supports"


def refine_overseas_department(spark: SparkSession, folder: str) -> DataFrame:
    """Overseas masts labelled 97 with a 97 postal code get their three-character department."""
    s = read_tables(spark, folder, "supports")["supports"]
    return s.select(*ROW_KEYS, dep.overseas_department(dep.filled_department()).alias("departement"))


REFINE_OVERSEAS_DEPARTMENT_SQL = (f"SELECT support_id, archive, row_no, code_postal, CASE WHEN ({FILLED}) = '97' "
                                  f"AND starts_with(code_postal, '97') THEN substr(code_postal, 1, 3) "
                                  f"ELSE ({FILLED}) END AS departement FROM supports")


def refine_corsica_department(spark: SparkSession, folder: str) -> DataFrame:
    """Corsican masts split into 2A and 2B by postal prefix; other codes unchanged."""
    s = read_tables(spark, folder, "supports")["supports"]
    return s.select(*ROW_KEYS, dep.corsica_department(dep.filled_department()).alias("departement"))


REFINE_CORSICA_DEPARTMENT_SQL = (f"SELECT support_id, archive, row_no, code_postal, CASE WHEN starts_with(code_postal, "
                                 f"'201') THEN '2A' WHEN starts_with(code_postal, '202') THEN '2B' "
                                 f"ELSE ({FILLED}) END AS departement FROM supports")


def final_department(spark: SparkSession, folder: str) -> DataFrame:
    """Final department of every mast and the ledger row it matches."""
    t = read_tables(spark, folder, "supports", "departements")
    masts = ops.masts_with_department(t["supports"])
    return ops.match_ledger(masts, t["departements"]).select("support_id", "code_postal", "departement", "dp_id")


FINAL_DEPARTMENT_SQL = f"""WITH {MASTS_FINAL}
SELECT m.support_id, m.code_postal, m.dep AS departement, d.dp_id
FROM masts_final m LEFT JOIN departements d ON upper(rtrim(m.dep, ' ')) = upper(rtrim(d.dp_numero, ' '))"""


def supports_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Masts per ledger department, zero when none."""
    t = read_tables(spark, folder, "supports", "departements")
    masts = ops.masts_with_department(t["supports"]).select("departement", F.lit(1).alias("dp_nbr_supports"))
    return ops.ledger_totals(t["departements"], masts, ["dp_nbr_supports"])


_LEDGER_JOIN = "LEFT JOIN c ON upper(rtrim(d.dp_numero, ' ')) = c.k"

SUPPORTS_PER_DEPARTMENT_SQL = f"""WITH {MASTS_FINAL},
c AS (SELECT upper(rtrim(dep, ' ')) AS k, count(*) AS n FROM masts_final GROUP BY 1)
SELECT d.dp_id, d.dp_numero, CAST(coalesce(c.n, 0) AS BIGINT) AS dp_nbr_supports FROM departements d {_LEDGER_JOIN}"""


def antennas_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Antenna band rows on the masts of each ledger department."""
    t = read_tables(spark, folder, "supports", "antennes", "departements")
    return ops.department_totals(t["departements"], t["supports"], t["antennes"]).select(
        "dp_id", "dp_numero", "dp_nbr_antennes")


ANTENNAS_PER_DEPARTMENT_SQL = f"""WITH {MASTS_FINAL},
c AS (SELECT upper(rtrim(m.dep, ' ')) AS k, count(*) AS n FROM masts_final m JOIN antennes a ON a.support_id = m.support_id
      GROUP BY 1)
SELECT d.dp_id, d.dp_numero, CAST(coalesce(c.n, 0) AS BIGINT) AS dp_nbr_antennes FROM departements d {_LEDGER_JOIN}"""


def refresh_ledger_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current mast and antenna-row counts written into every ledger row."""
    t = read_tables(spark, folder, "supports", "antennes", "departements")
    totals = ops.department_totals(t["departements"], t["supports"], t["antennes"])
    ledger = (t["departements"].drop("dp_nbr_supports", "dp_nbr_antennes")
              .join(totals.drop("dp_numero"), "dp_id", "left"))
    written = store.persist(ledger, store.join(work_root(spark, "refresh_ledger_counts"), "departements"))
    return written.select("dp_id", "dp_numero", "dp_nbr_supports", "dp_nbr_antennes")


REFRESH_LEDGER_COUNTS_SQL = f"""WITH {MASTS_FINAL},
na AS (SELECT support_id, count(*) AS n FROM antennes GROUP BY 1),
c AS (SELECT upper(rtrim(m.dep, ' ')) AS k, count(*) AS n, sum(coalesce(na.n, 0)) AS na
      FROM masts_final m LEFT JOIN na ON na.support_id = m.support_id GROUP BY 1)
SELECT d.dp_id, d.dp_numero, CAST(coalesce(c.n, 0) AS BIGINT) AS dp_nbr_supports,
       CAST(coalesce(c.na, 0) AS BIGINT) AS dp_nbr_antennes FROM departements d {_LEDGER_JOIN}"""


def masts_without_antennas(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, masts and how many of them carry no antenna row."""
    t = read_tables(spark, folder, "supports", "antennes")
    masts = ops.masts_with_department(t["supports"])
    carrying = t["antennes"].select("support_id").distinct().withColumn("_has", F.lit(True))
    joined = masts.join(carrying, "support_id", "left")
    return joined.groupBy("departement").agg(
        F.count(F.lit(1)).alias("n_masts"), F.count_if(F.col("_has").isNull()).alias("n_empty"))


MASTS_WITHOUT_ANTENNAS_SQL = f"""WITH {MASTS_FINAL}
SELECT dep AS departement, count(*) AS n_masts,
       count(*) FILTER (WHERE support_id NOT IN (SELECT support_id FROM antennes)) AS n_empty
FROM masts_final GROUP BY dep"""


def dominant_department(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery labelled with the most frequent postal prefix of its unlabelled rows."""
    s = read_tables(spark, folder, "supports")["supports"]
    return ops.dominant_department(s, "archive")


DOMINANT_DEPARTMENT_SQL = """WITH c AS (
  SELECT archive, substr(code_postal, 1, 2) AS p, count(*) AS n FROM supports WHERE departement IS NULL GROUP BY 1, 2
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY archive) AS n_rows,
         row_number() OVER (PARTITION BY archive ORDER BY p IS NULL, n DESC, p) AS rk FROM c
)
SELECT archive, p AS departement, n, CAST(n_rows AS BIGINT) AS n_rows FROM r WHERE rk = 1"""


def check_single_department(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each delivery holds a single postal prefix, and that prefix. Only the masts of
    deliveries that do are written on, as table ``supports``; the others are rejected."""
    s = read_tables(spark, folder, "supports")["supports"]
    checked = ops.check_single_department(s, "archive")
    accepted = s.join(checked.where("ok").select("archive"), "archive", "left_semi")
    store.write_table(accepted.select(*s.columns), store.join(work_root(spark, "check_single_department"), "supports"))
    return checked


CHECK_SINGLE_DEPARTMENT_SQL = """SELECT archive, count(DISTINCT substr(code_postal, 1, 2)) AS n_prefixes,
       min(substr(code_postal, 1, 2)) AS departement, count(DISTINCT substr(code_postal, 1, 2)) = 1 AS ok
FROM supports GROUP BY archive"""


def _survivors(supports: DataFrame, antennes: DataFrame, one_per_mast: bool) -> DataFrame:
    if one_per_mast:
        kept = supports.select("support_id").distinct().select(F.lit("support").alias("kind"), "support_id",
                                                                F.lit(1).cast("bigint").alias("n"))
    else:
        kept = supports.groupBy("support_id").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("support").alias("kind"), "support_id", "n")
    rows = antennes.groupBy("support_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("antennes").alias("kind"), "support_id", "n")
    return kept.unionByName(rows)


def purge_department_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Delete masts whose department is numerically zero and that carry antennas, with
    their antennas; both tables are written without the doomed rows."""
    t = read_tables(spark, folder, "supports", "antennes")
    masts = staged_masts(t["supports"], ["departement", "code_postal"])
    doomed = ops.doomed_masts(masts, t["antennes"])
    root = work_root(spark, "purge_department_zero")
    supports = store.persist(t["supports"].join(doomed, "support_id", "left_anti"), store.join(root, "supports"))
    antennes = store.persist(t["antennes"].join(doomed, "support_id", "left_anti"), store.join(root, "antennes"))
    return _survivors(supports, antennes, one_per_mast=True)


PURGE_DEPARTMENT_ZERO_SQL = f"""WITH {MASTS},
f AS (SELECT support_id, {FILLED} AS d FROM masts),
doomed AS (
  SELECT support_id FROM f
  WHERE d IS NOT NULL AND (regexp_extract(d, '^ *([0-9]*)', 1) = '' OR regexp_matches(regexp_extract(d, '^ *([0-9]*)', 1), '^0+$'))
    AND support_id IN (SELECT support_id FROM antennes)
)
SELECT 'support' AS kind, support_id, CAST(1 AS BIGINT) AS n FROM masts WHERE support_id NOT IN (SELECT support_id FROM doomed)
UNION ALL
SELECT 'antennes', support_id, count(*) FROM antennes WHERE support_id NOT IN (SELECT support_id FROM doomed) GROUP BY support_id"""

# Department removed by the default cascade delete.
CASCADE_DEPARTMENT = "78"


def cascade_delete_supports(spark: SparkSession, folder: str, department: str = CASCADE_DEPARTMENT) -> DataFrame:
    """Delete one department's mast rows and, through the mast key, all their antennas."""
    t = read_tables(spark, folder, "supports", "antennes")
    deleted = ops.cascade_deleted_ids(t["supports"], department)
    keep = ~F.coalesce(dep.filled_department() == F.lit(department), F.lit(False))
    root = work_root(spark, "cascade_delete_supports")
    supports = store.persist(t["supports"].where(keep), store.join(root, "supports"))
    antennes = store.persist(t["antennes"].join(deleted, "support_id", "left_anti"), store.join(root, "antennes"))
    return _survivors(supports, antennes, one_per_mast=False)


CASCADE_DELETE_SUPPORTS_SQL = f"""WITH del AS (SELECT DISTINCT support_id FROM supports WHERE ({FILLED}) = '{CASCADE_DEPARTMENT}')
SELECT 'support' AS kind, support_id, count(*) AS n FROM supports
WHERE NOT coalesce(({FILLED}) = '{CASCADE_DEPARTMENT}', false) GROUP BY support_id
UNION ALL
SELECT 'antennes', support_id, count(*) FROM antennes WHERE support_id NOT IN (SELECT support_id FROM del) GROUP BY support_id"""


def department_operator_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department and tracked operator: masts with its live antennas, live and pending rows."""
    t = read_tables(spark, folder, "supports", "antennes", "frequences", "exploitants")
    operators = tracked_operators(t["exploitants"])
    masts = ops.masts_with_department(t["supports"])
    cells = mx.sparse_matrix(masts, mx.antenna_counts_by_mast(t["antennes"], t["frequences"], operators),
                             operators, ["support_id", "departement"])
    return cells.groupBy("departement", "exploitant").agg(
        F.count_if(F.col("live") > 0).alias("n_masts_live"),
        F.sum("live").cast("bigint").alias("live_rows"), F.sum("pending").cast("bigint").alias("pending_rows"))


DEPARTMENT_OPERATOR_SUMMARY_SQL = f"""WITH {MASTS_FINAL}, {ROWS},
c AS (SELECT support_id, op, count(*) FILTER (WHERE NOT pending) AS live, count(*) FILTER (WHERE pending) AS pending
      FROM rows WHERE op IS NOT NULL GROUP BY 1, 2)
SELECT m.dep AS departement, c.op AS exploitant, count(*) FILTER (WHERE c.live > 0) AS n_masts_live,
       CAST(sum(c.live) AS BIGINT) AS live_rows, CAST(sum(c.pending) AS BIGINT) AS pending_rows
FROM masts_final m JOIN c ON m.support_id = c.support_id GROUP BY 1, 2"""


def shared_masts_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Site sharing: masts per department by the number of tracked operators with a
    live antenna row on them. Masts with none count under 0; pending rows are left
    out, as their operator is not on air yet."""
    from mastline.operators.antennas import with_operator
    t = read_tables(spark, folder, "supports", "antennes", "exploitants")
    operators = tracked_operators(t["exploitants"])
    rows = with_operator(t["antennes"].select("support_id", "exploitant", "debut", "fin"), None, operators)
    per_mast = (rows.where(~F.col("pending") & F.col("op").isNotNull())
                .groupBy("support_id").agg(F.count_distinct("op").alias("n_operators")))
    masts = ops.masts_with_department(t["supports"]).select("support_id", "departement")
    shared = masts.join(per_mast, "support_id", "left").select(
        "departement", F.coalesce("n_operators", F.lit(0)).cast("bigint").alias("n_operators"))
    return shared.groupBy("departement", "n_operators").agg(F.count(F.lit(1)).alias("n_masts"))


SHARED_MASTS_BY_DEPARTMENT_SQL = f"""WITH {MASTS_FINAL},
live AS (
  SELECT a.support_id, count(DISTINCT {sql_name_key('e.exploitant')}) AS k
  FROM antennes a JOIN exploitants e ON {sql_name_key('a.exploitant')} = {sql_name_key('e.exploitant')}
  WHERE NOT {sql_is_pending('a.exploitant')} GROUP BY 1
)
SELECT m.dep AS departement, CAST(coalesce(l.k, 0) AS BIGINT) AS n_operators, count(*) AS n_masts
FROM masts_final m LEFT JOIN live l ON m.support_id = l.support_id GROUP BY 1, 2"""


def pending_by_operator_department(spark: SparkSession, folder: str) -> DataFrame:
    """Pending antenna rows per department and recovered operator, unknown operators included."""
    from mastline.operators.antennas import with_recovered_operator
    t = read_tables(spark, folder, "supports", "antennes", "frequences")
    pending = with_recovered_operator(t["antennes"].select("support_id", "exploitant", "debut", "fin")
                                      .where(is_pending("exploitant")), t["frequences"])
    per_mast = pending.groupBy("support_id", F.col("recovered").alias("exploitant")).agg(
        F.count(F.lit(1)).alias("n"))
    masts = ops.masts_with_department(t["supports"]).select("support_id", "departement")
    return (masts.join(per_mast, "support_id").groupBy("departement", "exploitant")
            .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_masts")))


PENDING_BY_OPERATOR_DEPARTMENT_SQL = f"""WITH {MASTS_FINAL}, {ROWS}
SELECT m.dep AS departement, r.recovered AS exploitant, count(*) AS n_rows, count(DISTINCT r.support_id) AS n_masts
FROM masts_final m JOIN recovered r ON m.support_id = r.support_id WHERE r.pending GROUP BY 1, 2"""


def technology_mix_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Antenna band rows per department and radio system, live and pending."""
    t = read_tables(spark, folder, "supports", "antennes")
    pending = is_pending("exploitant")
    per_mast = t["antennes"].groupBy("support_id", "systeme").agg(
        F.count_if(~pending).alias("live_rows"), F.count_if(pending).alias("pending_rows"))
    masts = ops.masts_with_department(t["supports"]).select("support_id", "departement")
    return (masts.join(per_mast, "support_id").groupBy("departement", "systeme")
            .agg(F.sum("live_rows").cast("bigint").alias("live_rows"),
                 F.sum("pending_rows").cast("bigint").alias("pending_rows")))


TECHNOLOGY_MIX_BY_DEPARTMENT_SQL = f"""WITH {MASTS_FINAL}, {ROWS}
SELECT m.dep AS departement, f.systeme, count(*) FILTER (WHERE NOT f.pending) AS live_rows,
       count(*) FILTER (WHERE f.pending) AS pending_rows
FROM masts_final m JOIN flagged f ON m.support_id = f.support_id GROUP BY 1, 2"""

TOP_K = 10


def top_masts_by_antenna_rows(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k masts with the most antenna band rows (ties: lower support_id)."""
    from pyspark.sql import Window
    t = read_tables(spark, folder, "supports", "antennes")
    per_mast = t["antennes"].groupBy("support_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("exploitant").alias("n_operators"))
    masts = ops.masts_with_department(t["supports"]).select("support_id", "departement")
    top = masts.join(per_mast, "support_id").orderBy(F.col("n_rows").desc(), "support_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), "support_id")).cast("int")
    return top.select(rank.alias("rank"), "support_id", "departement", "n_rows", "n_operators")


TOP_MASTS_BY_ANTENNA_ROWS_SQL = f"""WITH {MASTS_FINAL},
c AS (SELECT support_id, count(*) AS n_rows, count(DISTINCT exploitant) AS n_operators FROM antennes GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY c.n_rows DESC, m.support_id) AS INT) AS rank, m.support_id,
       m.dep AS departement, c.n_rows, c.n_operators
FROM masts_final m JOIN c ON m.support_id = c.support_id ORDER BY c.n_rows DESC, m.support_id LIMIT {TOP_K}"""

# Precision of the emitter sketches: 2^14 registers, about 1% relative error.
SKETCH_LG_K = 14


def approx_distinct_emitters_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct emitters per department, from mergeable per-mast sketches."""
    t = read_tables(spark, folder, "supports", "antennes")
    sketches = t["antennes"].groupBy("support_id").agg(
        F.hll_sketch_agg("numero_station", SKETCH_LG_K).alias("sk"))
    masts = ops.masts_with_department(t["supports"]).select("support_id", "departement")
    merged = masts.join(sketches, "support_id").groupBy("departement").agg(
        F.hll_union_agg("sk", True).alias("sk"))
    return merged.select("departement", F.hll_sketch_estimate("sk").cast("double").alias("n_emitters"))
