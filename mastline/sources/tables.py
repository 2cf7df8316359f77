"""Typed readers for the register's tables, one Parquet file or folder per table."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from mastline.sources.store import exists

# Explicit schemas: readers never infer types, and a missing column fails fast.
SCHEMAS = {
    "supports": (
        "support_id bigint, longitude decimal(9,6), latitude decimal(9,6), position string, "
        "insee string, lieu_dit string, adresse string, code_postal string, commune string, "
        "nature_support string, hauteur double, proprietaire string, departement string, "
        "archive string, row_no bigint"
    ),
    "antennes": (
        "antenne_id bigint, support_id bigint, numero_station bigint, exploitant string, "
        "type_antenne string, numero_antenne bigint, dimension double, directivite string, "
        "azimut double, hauteur_sol double, systeme string, debut decimal(12,4), fin decimal(12,4), "
        "unite string, ajout timestamp_ntz, activee int, archive string, row_no bigint"
    ),
    "departements": (
        "dp_id bigint, importer int, dp_numero string, dp_nom string, "
        "dp_date_demande_export timestamp_ntz, dp_date_telechargement_fichiers timestamp_ntz, "
        "dp_nom_fichier_zip string, dp_date_import timestamp_ntz, dp_nbr_supports bigint, "
        "dp_nbr_antennes bigint, dp_erreurs string, pays_id int"
    ),
    "frequences": "exploitant string, debut int, fin int",
    "exploitants": "exploitant string",
    "notices": "msg_index bigint, sender string, subject string, body string, received_at timestamp_ntz",
    "downloads": (
        "download_id bigint, url string, fetched_at timestamp_ntz, headers array<string>, "
        "length bigint, content binary"
    ),
    "replies": "reply_id bigint, dp_id bigint, ts timestamp_ntz, body string",
    "import_trace": "dp_id bigint, seq bigint, attribute string, value string",
}


def column_names(name: str) -> list[str]:
    """Column names of a table, in schema order."""
    return re.findall(r"(?:^|,\s*)(\w+)\s", SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    """Path of a table inside an input folder: ``name.parquet`` or a ``name`` folder."""
    single = os.path.join(folder, f"{name}.parquet")
    spark = SparkSession.getActiveSession()
    return single if spark is None or exists(spark, single) or not exists(spark, os.path.join(folder, name)) else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
