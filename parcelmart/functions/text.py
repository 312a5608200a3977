"""Text rules: cleaning landed text, building lookup keys, header names."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed from report header names, after lower-casing.
HEADER_DROP_CHARS = (" ", ".", "%", "-", "1")

#: Area markers removed from addresses before the zone match; only the first
#: kind found is removed (all of its occurrences).
AREA_MARKERS = ("(P)", "(PL)", "(V)")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """Empty or all-blank text becomes NULL; other text is kept as is."""
    c = _c(col)
    return F.when(F.trim(c) != F.lit(""), c)


def scrub_control_chars(col: Column | str) -> Column:
    """Delete the two-character texts ``\\t``, ``\\n``, ``\\r``, then tab, LF and CR."""
    c = F.regexp_replace(_c(col), r"\\t|\\n|\\r", "")
    return F.regexp_replace(c, "[\t\n\r]", "")


def strip_backslashes(col: Column | str) -> Column:
    """Delete every backslash."""
    return F.translate(_c(col), "\\", "")


def normalize_header(name: str) -> str:
    """Report header to column name: lower case without blanks, ``.``, ``%``, ``-`` or ``1``."""
    out = name.lower()
    for ch in HEADER_DROP_CHARS:
        out = out.replace(ch, "")
    return out


def normalize_headers(names: list[str]) -> list[str]:
    """Normalise every header; two headers that end up equal are an error."""
    out = [normalize_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return out


def file_name(path_col: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_c(path_col), "/", -1)


def file_date_prefix(name_col: Column | str) -> Column:
    """Date in the first eight characters of a file name (``yyyyMMdd``); NULL when invalid."""
    head = F.substring(_c(name_col), 1, 8)
    return F.when(
        head.rlike(r"^\d{8}\z"), F.try_to_timestamp(head, F.lit("yyyyMMdd")).cast("date")
    )


def file_date_before_underscore(name_col: Column | str) -> Column:
    """Date written before the first ``_`` of a file name (``yyyyMMdd``); NULL when invalid."""
    head = F.substring_index(_c(name_col), "_", 1)
    return F.when(
        head.rlike(r"^\d{8}\z"), F.try_to_timestamp(head, F.lit("yyyyMMdd")).cast("date")
    )


def route_key(origin: Column | str, destination: Column | str) -> Column:
    """``origin-destination``; NULL when either side is NULL."""
    return F.concat(_c(origin), F.lit("-"), _c(destination))


def strip_marker(col: Column | str, markers: tuple[str, ...] = AREA_MARKERS) -> Column:
    """Remove every occurrence of the first marker kind the text contains."""
    c = _c(col)
    out = None
    for m in markers:
        branch_cond = c.contains(m)
        repl = F.replace(c, F.lit(m), F.lit(""))
        out = F.when(branch_cond, repl) if out is None else out.when(branch_cond, repl)
    return out.otherwise(c)


def third_char_digit(col: Column | str) -> Column:
    """The third character read as a digit; 0 when missing, empty or not a digit."""
    ch = F.substring(_c(col), 3, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int")).otherwise(F.lit(0))


def like_any_case(col: Column | str, needle: str) -> Column:
    """``col`` contains ``needle`` ignoring case; NULL for NULL text."""
    return F.lower(_c(col)).contains(needle.lower())
