"""Builders of delivered archives for tests."""

from __future__ import annotations

import io
import zipfile

SUPPORT_HEADER = "SUP_ID;LON;LAT;POS;INSEE;LIEU;ADRESSE;CP;COMMUNE;NATURE;HAUTEUR;PROPRIETAIRE"
ANTENNA_HEADER = "SUP_ID;STA;EXPLOITANT;TYPE;ANT;DIM;DIR;AZ;HSOL;SYSTEME;DEBUT;FIN;UNITE"


def zip_bytes(members: dict[str, str], pad: bool = True) -> bytes:
    """A zip whose members are Latin-1 CSV texts with CRLF line ends."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text.replace("\n", "\r\n").encode("latin-1"))
        if pad:
            zf.writestr("Lisez-moi.txt", "x" * 2000, compress_type=zipfile.ZIP_STORED)
    return buf.getvalue()


def delivery(supports: list[str], antennas: list[str]) -> bytes:
    return zip_bytes({"Sites_Supports.csv": "\n".join([SUPPORT_HEADER, *supports]) + "\n",
                      "Sites_Antennes_Bandes.csv": "\n".join([ANTENNA_HEADER, *antennas]) + "\n"})


def downloads_frame(spark, files: list[tuple[int, str | None, bytes]]):
    """A downloads table from (download_id, attachment name, content)."""
    rows = []
    for download_id, name, content in files:
        headers = ["HTTP/1.1 200 OK"]
        if name is not None:
            headers.append(f'Content-Disposition: attachment; filename="{name}"')
        headers.append("")
        rows.append((download_id, f"https://dl.example.com/{download_id}", None, headers, len(content), content))
    return spark.createDataFrame(
        rows, "download_id bigint, url string, fetched_at timestamp_ntz, headers array<string>, length bigint, content binary")
