"""Operator-name comparison and the pending-antenna test.

Delivered operator names vary in case, accents and trailing spaces. Two names are
the same operator when their keys are equal; the key lowercases, drops trailing
spaces and strips accents from Latin letters. Leading spaces are kept.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the register delivers instead of an operator for antennas that are
# authorised but not yet live: the full sentence and its Latin-1-truncated form.
PENDING_SENTINELS = ("Antenne autorisée mais non activée", "Antenne autoris")


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, built from Unicode decomposition."""
    source, target = [], []
    for code in range(0x00C0, 0x0250):
        char = chr(code)
        base = unicodedata.normalize("NFD", char)[0]
        if base != char and base.isascii() and base.isalpha():
            source.append(char)
            target.append(base)
    return "".join(source), "".join(target)


ACCENTED, UNACCENTED = _accent_table()


def name_key_text(text: str) -> str:
    """Python form of :func:`name_key`, for parameters given by the caller."""
    lowered = text.rstrip(" ").lower()
    return lowered.translate(str.maketrans(ACCENTED, UNACCENTED))


def name_key(col: Column | str) -> Column:
    """Comparison key ignoring case, accents and trailing spaces."""
    col = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(F.rtrim(col)), ACCENTED, UNACCENTED)


PENDING_KEYS = tuple(name_key_text(s) for s in PENDING_SENTINELS)


def is_pending(exploitant: Column | str = "exploitant") -> Column:
    """True for the pending sentinels, false otherwise; never NULL."""
    return F.coalesce(name_key(exploitant).isin(*PENDING_KEYS), F.lit(False))


def sql_name_key(expr: str) -> str:
    """The same key as a DuckDB expression, for reference SQL."""
    return f"strip_accents(lower(rtrim({expr}, ' ')))"


def sql_is_pending(expr: str = "exploitant") -> str:
    keys = ", ".join(f"'{k}'" for k in PENDING_KEYS)
    return f"coalesce({sql_name_key(expr)} IN ({keys}), false)"
