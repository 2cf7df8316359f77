"""Department rules for masts.

A mast's department is its delivered label unless that is NULL or empty, in which
case it is the first two characters of its postal code. Overseas masts labelled
97 with a 97 postal code take three characters; postal prefixes 201 and 202 are
Corsica's 2A and 2B. Other codes, such as 20000 or 98..., are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal prefixes that name a Corsican department.
CORSICA_PREFIXES = (("201", "2A"), ("202", "2B"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def filled_department(departement: Column | str = "departement", code_postal: Column | str = "code_postal") -> Column:
    dep, cp = _c(departement), _c(code_postal)
    return F.when(dep.isNull() | (dep == ""), F.substring(cp, 1, 2)).otherwise(dep)


def postal_prefix(code_postal: Column | str = "code_postal") -> Column:
    return F.substring(_c(code_postal), 1, 2)


def overseas_department(dep: Column, code_postal: Column | str = "code_postal") -> Column:
    cp = _c(code_postal)
    return F.when((dep == "97") & cp.startswith("97"), F.substring(cp, 1, 3)).otherwise(dep)


def corsica_department(dep: Column, code_postal: Column | str = "code_postal", prefixes=CORSICA_PREFIXES) -> Column:
    cp = _c(code_postal)
    out = None
    for prefix, code in prefixes:
        out = (F.when(cp.startswith(prefix), F.lit(code)) if out is None
               else out.when(cp.startswith(prefix), F.lit(code)))
    return out.otherwise(dep) if out is not None else dep


def final_department(departement: Column | str = "departement", code_postal: Column | str = "code_postal") -> Column:
    """Fill, then the overseas rule, then the Corsica rule."""
    return corsica_department(overseas_department(filled_department(departement, code_postal), code_postal), code_postal)


def ledger_key(col: Column | str) -> Column:
    """Department codes match the ledger ignoring case and trailing spaces."""
    return F.upper(F.rtrim(_c(col)))


def is_numeric_zero(dep: Column) -> Column:
    """True when a non-NULL code reads as the number 0: its leading digits, after
    leading spaces, are all zeros or absent ('00', '', 'AB'; not '2A')."""
    digits = F.regexp_extract(dep, r"^ *([0-9]*)", 1)
    return dep.isNotNull() & ((digits == "") | digits.rlike("^0+$"))


# The same rules as DuckDB expressions over a row with departement and code_postal.
SQL_FILLED = "CASE WHEN departement IS NULL OR departement = '' THEN substr(code_postal, 1, 2) ELSE departement END"
SQL_OVERSEAS = (f"CASE WHEN ({SQL_FILLED}) = '97' AND starts_with(code_postal, '97') "
                f"THEN substr(code_postal, 1, 3) ELSE ({SQL_FILLED}) END")
SQL_FINAL = (f"CASE WHEN starts_with(code_postal, '201') THEN '2A' WHEN starts_with(code_postal, '202') THEN '2B' "
             f"ELSE ({SQL_OVERSEAS}) END")
