"""Expanding delivered zip archives into CSV records, and typing those records.

A zip is not splittable, so each archive is expanded inside one task; the archives themselves are spread
over tasks by Spark. Its members are read twice, a piece at a time: once to see that all of the archive can
be read, then to hand out its records. So a bad archive gives no record, and a task holds one zip and a few
thousand records, however large the members are. Only the byte-level work (unzip, Latin-1 decoding, CSV
record splitting with quotes and embedded newlines) runs in Python, through Arrow batches. Field typing and
validation are JVM expressions.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

SUPPORTS_MEMBER = "Sites_Supports.csv"
ANTENNAS_MEMBER = "Sites_Antennes_Bandes.csv"
MEMBERS = (SUPPORTS_MEMBER, ANTENNAS_MEMBER)
ENCODING = "latin-1"
DELIMITER = ";"
QUOTE = '"'

RECORD_SCHEMA = "download_id bigint, member string, row_no bigint, fields array<string>, ok boolean, error string"
_ARROW_SCHEMA = pa.schema([
    ("download_id", pa.int64()), ("member", pa.string()), ("row_no", pa.int64()),
    ("fields", pa.list_(pa.string())), ("ok", pa.bool_()), ("error", pa.string()),
])
_BATCH_ROWS = 8192

# Positional layouts of the two members: field name and kind.
SUPPORT_FIELDS = (
    ("support_id", "integer"), ("longitude", "decimal(9,6)"), ("latitude", "decimal(9,6)"), ("position", "text"),
    ("insee", "text"), ("lieu_dit", "text"), ("adresse", "text"), ("code_postal", "text"), ("commune", "text"),
    ("nature_support", "text"), ("hauteur", "double"), ("proprietaire", "text"),
)
ANTENNA_FIELDS = (
    ("support_id", "integer"), ("numero_station", "integer"), ("exploitant", "text"), ("type_antenne", "text"),
    ("numero_antenne", "integer"), ("dimension", "double"), ("directivite", "text"), ("azimut", "double"),
    ("hauteur_sol", "double"), ("systeme", "text"), ("debut", "decimal(12,4)"), ("fin", "decimal(12,4)"),
    ("unite", "text"),
)
LAYOUTS = {SUPPORTS_MEMBER: SUPPORT_FIELDS, ANTENNAS_MEMBER: ANTENNA_FIELDS}
_TYPES = {"integer": "bigint", "text": "string"}


def typed_columns(member: str) -> str:
    """Columns of a member's typed records, as a schema."""
    return ", ".join(f"{name} {_TYPES.get(kind, kind)}" for name, kind in LAYOUTS[member])


def _records(archive: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    with archive.open(member) as raw, io.TextIOWrapper(raw, ENCODING, newline="") as text:
        yield from csv.reader(text, delimiter=DELIMITER, quotechar=QUOTE)


def _batch(download_id: int, member: str | None, first: int | None, fields: list, error: str | None = None) -> pa.RecordBatch:
    n = len(fields)
    numbers = [None] * n if first is None else range(first, first + n)
    columns = [[download_id] * n, [member] * n, numbers, fields, [error is None] * n, [error] * n]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ARROW_SCHEMA.types)], schema=_ARROW_SCHEMA)


def archive_batches(download_id: int, content: bytes | None, members: tuple[str, ...] = MEMBERS) -> Iterator[pa.RecordBatch]:
    """Records of the chosen members after their header, in bounded batches, or one error row."""
    try:
        if not content:
            raise zipfile.BadZipFile("empty file")
        archive = zipfile.ZipFile(io.BytesIO(content))
        missing = [m for m in MEMBERS if m not in archive.namelist()]
        if missing:
            raise zipfile.BadZipFile("missing member " + ", ".join(missing))
        for member in members:
            for _ in _records(archive, member):
                pass
    except Exception as exc:  # any unreadable archive becomes an error row
        yield _batch(download_id, None, None, [None], f"{type(exc).__name__}: {exc}")
        return
    for member in members:
        records, first = islice(_records(archive, member), 1, None), 2
        while fields := list(islice(records, _BATCH_ROWS)):
            yield _batch(download_id, member, first, fields)
            first += len(fields)


def archive_records(download_id: int, content: bytes | None, members: tuple[str, ...] = MEMBERS) -> Iterator[dict]:
    """The same, one record at a time."""
    for batch in archive_batches(download_id, content, members):
        yield from batch.to_pylist()


def _expand(batches: Iterator[pa.RecordBatch], members: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for download_id, content in zip(batch.column("download_id").to_pylist(), batch.column("content")):
            yield from archive_batches(download_id, content.as_py(), members)


def read_export_archives(downloads: DataFrame, members: tuple[str, ...] = MEMBERS) -> DataFrame:
    """Raw records of the chosen CSV members of every download, or one error row per unusable file."""
    return downloads.select("download_id", "content").mapInArrow(lambda batches: _expand(batches, members), RECORD_SCHEMA)


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _typed(raw: str, kind: str) -> tuple[str, str]:
    """(value, valid) of one field: blank is NULL and valid; numbers accept a decimal comma."""
    if kind == "text":
        return raw, "true"
    text = f"trim({raw})"
    if kind == "integer":
        value = f"CASE WHEN {text} RLIKE '{_INTEGER}' THEN try_cast({text} AS bigint) END"
    else:
        number = f"replace({text}, ',', '.')"
        value = f"CASE WHEN {number} RLIKE '{_DECIMAL}' THEN try_cast({number} AS {kind}) END"
    return f"CASE WHEN {text} != '' THEN {value} END", f"({text} = '' OR ({value}) IS NOT NULL)"


@cache
def _typed_fields(member: str) -> tuple[str, list[str]]:
    """Whether a record of ``member`` is accepted, and its typed fields. They are SQL text, which a stream hands
    over at once for each of its many batches, where columns would be put together call by call."""
    layout = LAYOUTS[member]
    typed = [(name, kind, *_typed(f"try_element_at(fields, {i})", kind)) for i, (name, kind) in enumerate(layout, 1)]
    accepted = " AND ".join([f"size(fields) = {len(layout)}", *[valid for *_, valid in typed]])
    return f"coalesce({accepted}, false) AS accepted", [
        f"CAST(CASE WHEN accepted THEN {value} END AS {_TYPES.get(kind, kind)}) AS `{name}`" for name, kind, value, _ in typed]


def typed_records(records: DataFrame, member: str) -> DataFrame:
    """One row per record of ``member`` with its fields typed and ``accepted``; rejected
    records keep download_id and row_no, with every typed column NULL."""
    accepted, fields = _typed_fields(member)
    rows = records.where(f"ok AND member = '{member}'")
    return rows.selectExpr("download_id", "row_no", "fields", accepted).selectExpr("download_id", "row_no", "accepted", *fields)
