"""Mailbox operators: export notices, download links and the files they point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions import mail


def with_links(notices: DataFrame) -> DataFrame:
    """Adds token and url from the decoded body (NULL without a link)."""
    token = mail.link_token(mail.decode_quoted_printable("body"))
    return notices.withColumn("token", token).withColumn("url", mail.token_url(F.col("token")))


def export_notices(notices: DataFrame) -> DataFrame:
    return notices.where(mail.is_export_subject("subject"))


def usable_notices(notices: DataFrame) -> DataFrame:
    """Export notices whose body carries a download link."""
    return with_links(export_notices(notices)).where(F.col("token").isNotNull())


def triage_downloads(downloads: DataFrame) -> DataFrame:
    return downloads.withColumn("status", mail.triage_status("length", "content"))


def download_for_urls(urls: DataFrame, downloads: DataFrame) -> DataFrame:
    """For each url, the download fetched from it with the lowest download_id, triaged."""
    first = (triage_downloads(downloads).groupBy("url")
             .agg(F.min(F.struct("download_id", "status")).alias("_d"))
             .select("url", F.col("_d.download_id").alias("download_id"), F.col("_d.status").alias("status")))
    return urls.join(first, "url", "left")
