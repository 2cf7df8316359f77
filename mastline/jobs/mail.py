"""Jobs over the mailbox of export notices and the downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from mastline.functions import mail
from mastline.operators import ingest
from mastline.operators import notices as ops
from mastline.plans import mailbox
from mastline.session import work_root
from mastline.sources import store
from mastline.sources.tables import read_tables

# Load time stamped on files staged by the default ticks.
TICK_LOADED_AT = dt.datetime(2026, 7, 6, 21, 0, 0)

_TRIM = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"
EXPORT_SUBJECT_SQL = f"trim(subject, {_TRIM}) = '{mail.EXPORT_SUBJECT}'"
# Bytes of 0x80 and above stand as '?': they only occur outside the ASCII token.
_DECODED = ("url_decode(regexp_replace(regexp_replace(replace(replace(regexp_replace(body, '=\\r?\\n', '', 'g'), '%', '%25'), "
            "'+', '%2B'), '=[89A-Fa-f][0-9A-Fa-f]', '?', 'g'), '=([0-7][0-9A-Fa-f])', '%\\1', 'g'))")
LINKS_CTE = f"""l AS (
  SELECT *, CASE WHEN strpos(d, '{mail.LINK_PREFIX}') > 0
                 THEN substr(d, strpos(d, '{mail.LINK_PREFIX}') + {len(mail.LINK_PREFIX)}, {mail.TOKEN_LENGTH}) END AS token
  FROM (SELECT *, {_DECODED} AS d FROM notices)
)"""


def filter_export_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Mailbox messages that are export notices by their exact trimmed subject."""
    n = read_tables(spark, folder, "notices")["notices"]
    return ops.export_notices(n).select("msg_index", "sender", "subject", "received_at")


FILTER_EXPORT_NOTICES_SQL = f"SELECT msg_index, sender, subject, received_at FROM notices WHERE {EXPORT_SUBJECT_SQL}"


def extract_download_links(spark: SparkSession, folder: str) -> DataFrame:
    """Download token and link of every notice, decoded from quoted-printable."""
    n = read_tables(spark, folder, "notices")["notices"]
    return ops.with_links(n).select("msg_index", "token", "url")


EXTRACT_DOWNLOAD_LINKS_SQL = f"""WITH {LINKS_CTE}
SELECT msg_index, token, '{mail.LINK_PREFIX}' || token AS url FROM l"""


def pick_notice(spark: SparkSession, folder: str) -> DataFrame:
    """The oldest usable export notice with its token."""
    n = read_tables(spark, folder, "notices")["notices"]
    return ops.usable_notices(n).orderBy("msg_index").limit(1).select("msg_index", "token", "url")


PICK_NOTICE_SQL = f"""WITH {LINKS_CTE}
SELECT msg_index, token, '{mail.LINK_PREFIX}' || token AS url FROM l
WHERE {EXPORT_SUBJECT_SQL} AND token IS NOT NULL ORDER BY msg_index LIMIT 1"""


def newest_notice(spark: SparkSession, folder: str) -> DataFrame:
    """The newest message in mailbox order, whatever its subject."""
    n = read_tables(spark, folder, "notices")["notices"]
    return n.orderBy(F.col("msg_index").desc()).limit(1).select("msg_index", "sender", "subject")


NEWEST_NOTICE_SQL = "SELECT msg_index, sender, subject FROM notices ORDER BY msg_index DESC LIMIT 1"


def match_downloads_to_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Each downloaded file with the export notices whose link it fetched."""
    t = read_tables(spark, folder, "notices", "downloads")
    links = (ops.with_links(ops.export_notices(t["notices"])).where(F.col("url").isNotNull())
             .groupBy("url").agg(F.count(F.lit(1)).alias("n_notices"), F.min("msg_index").alias("msg_index")))
    return (t["downloads"].select("download_id", "url").join(links, "url", "left")
            .select("download_id", "msg_index", F.coalesce("n_notices", F.lit(0)).alias("n_notices")))


MATCH_DOWNLOADS_TO_NOTICES_SQL = f"""WITH {LINKS_CTE},
u AS (SELECT '{mail.LINK_PREFIX}' || token AS url, count(*) AS n, min(msg_index) AS m FROM l
      WHERE {EXPORT_SUBJECT_SQL} AND token IS NOT NULL GROUP BY 1)
SELECT d.download_id, u.m AS msg_index, CAST(coalesce(u.n, 0) AS BIGINT) AS n_notices
FROM downloads d LEFT JOIN u ON u.url = d.url"""


def triage_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each downloaded file classified as empty, expired, too_small or ok."""
    d = read_tables(spark, folder, "downloads")["downloads"]
    return ops.triage_downloads(d).select("download_id", "length", "status")


TRIAGE_DOWNLOADS_SQL = f"""SELECT download_id, length, CASE WHEN length = 0 THEN 'empty'
  WHEN length <= {mail.MAX_ERROR_BYTES} THEN CASE WHEN contains(decode(content), '{mail.EXPIRED_SENTENCE.replace("'", "''")}')
    THEN 'expired' ELSE 'too_small' END ELSE 'ok' END AS status FROM downloads"""


def attachment_filenames(spark: SparkSession, folder: str) -> DataFrame:
    """Each download's attachment file name from its Content-Disposition header."""
    d = read_tables(spark, folder, "downloads")["downloads"]
    return d.select("download_id", mail.attachment_filename("headers").alias("filename"))


def _staged_outcome(spark: SparkSession, folder: str, order: DataFrame, job: str) -> None:
    """Stage the ok files of processed notices, trace the outcomes and delete every notice of
    ``order``, processed or discarded."""
    t = read_tables(spark, folder, "supports", "antennes", "downloads", "departements", "import_trace", "notices")
    loaded_at = TICK_LOADED_AT
    root = work_root(spark, job)
    ok = order.where(F.col("status") == "ok")
    files = ingest.parsed(t["downloads"].join(ok, "download_id", "left_semi"))
    mailbox.stage_files(t["supports"], t["antennes"], files, ok, root, loaded_at)
    labels = ingest.delivery_labels(files["supports"])
    processed = order.where(F.col("download_id").isNotNull()).join(labels, "download_id", "left")
    trace = t["import_trace"].unionByName(mailbox.trace_rows(processed, t["departements"], t["import_trace"], loaded_at))
    store.write_table(trace, store.join(root, "import_trace"))
    deleted = order.select("msg_index")
    store.write_table(t["notices"].join(deleted, "msg_index", "left_anti"), store.join(root, "notices"))


def mailbox_import_tick(spark: SparkSession, folder: str) -> DataFrame:
    """One import tick: the oldest usable notice, its token, the download it links to
    and that file's status; the file is staged when ok and the notice deleted."""
    t = read_tables(spark, folder, "notices", "downloads")
    tick = store.persist(mailbox.ticks(t["notices"], t["downloads"]).where(F.col("tick") == 1),
                         store.join(work_root(spark, "mailbox_import_tick"), "tick"))
    _staged_outcome(spark, folder, tick, "mailbox_import_tick")
    return tick.where(F.col("action") == "processed").select("msg_index", "token", "download_id", "status")


def drain_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    """Import ticks until the mailbox is empty: each notice with the tick that deletes it,
    whether it was processed or discarded, and the status of the file it linked to."""
    t = read_tables(spark, folder, "notices", "downloads")
    all_ticks = mailbox.ticks(t["notices"], t["downloads"])
    written = store.persist(all_ticks, store.join(work_root(spark, "drain_mailbox"), "ticks"))
    _staged_outcome(spark, folder, written, "drain_mailbox")
    return written.select("msg_index", "tick", "action", "status")


USABLE_SQL = f"({EXPORT_SUBJECT_SQL}) AND token IS NOT NULL"
_STATUS = f"""CASE WHEN d.length = 0 THEN 'empty' WHEN d.length <= {mail.MAX_ERROR_BYTES} THEN
  CASE WHEN contains(decode(d.content), '{mail.EXPIRED_SENTENCE.replace("'", "''")}') THEN 'expired' ELSE 'too_small' END
  ELSE 'ok' END"""

DRAIN_MAILBOX_SQL = f"""WITH {LINKS_CTE},
u AS (SELECT *, {USABLE_SQL} AS usable, '{mail.LINK_PREFIX}' || token AS link FROM l),
t AS (SELECT *, CAST(1 + count(*) FILTER (WHERE usable) OVER (ORDER BY msg_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INT) AS tick FROM u),
s AS (SELECT d.url, {_STATUS} AS status FROM downloads d JOIN (SELECT url, min(download_id) AS m FROM downloads GROUP BY url) f
      ON f.url = d.url AND f.m = d.download_id)
SELECT t.msg_index, coalesce(t.tick, 1) AS tick, CASE WHEN t.usable THEN 'processed' ELSE 'discarded' END AS action,
       CASE WHEN t.usable THEN s.status END AS status
FROM t LEFT JOIN s ON s.url = t.link"""

MAILBOX_IMPORT_TICK_SQL = f"""WITH {LINKS_CTE},
u AS (SELECT * FROM l WHERE {USABLE_SQL} ORDER BY msg_index LIMIT 1),
s AS (SELECT d.url, d.download_id, {_STATUS} AS status FROM downloads d
      JOIN (SELECT url, min(download_id) AS m FROM downloads GROUP BY url) f ON f.url = d.url AND f.m = d.download_id)
SELECT u.msg_index, u.token, s.download_id, s.status FROM u LEFT JOIN s ON s.url = '{mail.LINK_PREFIX}' || u.token"""
