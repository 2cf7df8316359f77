"""Mailbox and HTTP helpers: subjects, quoted-printable bodies, links, attachment names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject of the provider's export notice, and the link prefix its body carries.
EXPORT_SUBJECT = "Votre extraction de sites est prete"
LINK_PREFIX = "https://exports.example.net/#/retrait/"
TOKEN_LENGTH = 32
# Characters trimmed from subjects: space, tab, LF, CR, NUL and vertical tab.
SUBJECT_TRIM = " \t\n\r\x00\x0b"
# Sentence of the provider's page for an expired or reused link.
EXPIRED_SENTENCE = "Ce lien de retrait n'est plus valide ou a deja servi."
MAX_ERROR_BYTES = 1000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed_subject(subject: Column | str = "subject") -> Column:
    return F.trim(_c(subject), F.lit(SUBJECT_TRIM))


def is_export_subject(subject: Column | str = "subject", expected: str = EXPORT_SUBJECT) -> Column:
    return F.coalesce(trimmed_subject(subject) == F.lit(expected), F.lit(False))


def decode_quoted_printable(body: Column | str = "body") -> Column:
    """Remove soft line breaks, turn =XX into byte XX and read the bytes as UTF-8;
    invalid bytes become U+FFFD. Runs as URL decoding after escaping % and +."""
    text = F.regexp_replace(_c(body), r"=\r?\n", "")
    text = F.replace(text, F.lit("%"), F.lit("%25"))
    text = F.replace(text, F.lit("+"), F.lit("%2B"))
    text = F.regexp_replace(text, r"=([0-9A-Fa-f]{2})", "%$1")
    return F.try_url_decode(text)


def link_token(decoded: Column, prefix: str = LINK_PREFIX, length: int = TOKEN_LENGTH) -> Column:
    """The characters after the first occurrence of the prefix; NULL without it."""
    pos = F.instr(decoded, prefix)
    return F.when(pos > 0, F.substring(decoded, pos + F.lit(len(prefix)), F.lit(length)))


def token_url(token: Column, prefix: str = LINK_PREFIX) -> Column:
    return F.concat(F.lit(prefix), token)


def triage_status(length: Column | str = "length", content: Column | str = "content",
                  max_error_bytes: int = MAX_ERROR_BYTES, sentence: str = EXPIRED_SENTENCE) -> Column:
    """empty, expired, too_small or ok, by size and, for small files, by body."""
    length, content = _c(length), _c(content)
    small_text = F.decode(content, "ISO-8859-1")
    return (F.when(length == 0, "empty")
            .when(length <= max_error_bytes,
                  F.when(F.instr(small_text, sentence) > 0, "expired").otherwise("too_small"))
            .when(length.isNotNull(), "ok"))


def attachment_filename(headers: Column | str = "headers") -> Column:
    """File name from the last Content-Disposition header line, ignoring case;
    quotes and directories stripped; NULL without header or parameter."""
    lines = F.filter(_c(headers), lambda h: F.instr(h, ":") > 0)
    dispositions = F.filter(
        lines, lambda h: F.lower(F.trim(F.substring_index(h, ":", 1))) == "content-disposition")
    last = F.try_element_at(dispositions, F.lit(-1))
    value = F.substr(last, F.instr(last, ":") + 1)
    parts = F.filter(F.split(value, ";"), lambda p: F.instr(p, "=") > 0)
    named = F.filter(parts, lambda p: F.lower(F.trim(F.substring_index(p, "=", 1))) == "filename")
    raw = F.try_element_at(named, F.lit(1))
    name = F.trim(F.substr(raw, F.instr(raw, "=") + 1))
    name = F.translate(name, "'\"", "")
    return F.when(F.size(dispositions) > 0, F.substring_index(name, "/", -1))
