"""Text-column helpers: blanks, affixes and templates, all as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space in a blank cell: tab, line feed,
# vertical tab, form feed, carriage return, U+001C to U+001F, every Unicode
# space, line and paragraph separator, and the byte-order mark U+FEFF.
BLANK_PATTERN = r"\A[\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}\x{FEFF}]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c: Column | str) -> Column:
    """NULL or no characters."""
    c = _col(c)
    return c.isNull() | (F.length(c) == 0)


def is_blank(c: Column | str) -> Column:
    """Empty, or made only of white space (see ``BLANK_PATTERN``)."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Removes ``prefix`` once when the text starts with it (case counts)."""
    c = _col(c)
    if not prefix:
        return c
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2_147_483_647)).otherwise(c)


def strip_suffix(c: Column | str, suffix: str) -> Column:
    """Removes ``suffix`` once when the text ends with it (case counts)."""
    c = _col(c)
    if not suffix:
        return c
    return F.when(c.endswith(suffix), F.left(c, F.length(c) - F.lit(len(suffix)))).otherwise(c)


def starts_with_any(c: Column | str, prefixes: list[str], ignore_case: bool = True) -> Column:
    """True when the text starts with any prefix; NULL text gives false."""
    return _affix_any(c, prefixes, ignore_case, "start")


def ends_with_any(c: Column | str, suffixes: list[str], ignore_case: bool = True) -> Column:
    """True when the text ends with any suffix; NULL text gives false."""
    return _affix_any(c, suffixes, ignore_case, "end")


def _affix_any(c: Column | str, affixes: list[str], ignore_case: bool, side: str) -> Column:
    c = _col(c)
    subject = F.lower(c) if ignore_case else c
    result = F.lit(False)
    for a in affixes:
        lit = F.lower(F.lit(a)) if ignore_case else F.lit(a)
        test = F.startswith(subject, lit) if side == "start" else F.endswith(subject, lit)
        result = result | test
    return F.coalesce(result, F.lit(False))


def render_template(template: str, columns: list[Column | str], null_text: str = "null") -> Column:
    """Fills the ``{}`` slots of ``template`` with column values, in order.

    Values are inserted as they are and never re-scanned; NULL renders as
    ``null_text``; slots beyond the columns stay ``{}``.
    """
    parts = template.split("{}")
    pieces: list[Column] = [F.lit(parts[0])]
    for i, rest in enumerate(parts[1:]):
        if i < len(columns):
            pieces.append(F.coalesce(_col(columns[i]).cast("string"), F.lit(null_text)))
        else:
            pieces.append(F.lit("{}"))
        pieces.append(F.lit(rest))
    return F.concat(*pieces)


def render_template_column(template: Column | str, columns: list[Column | str], null_text: str = "null") -> Column:
    """As :func:`render_template`, for a template that differs per row (a column).

    The template is split at its ``{}`` slots; slot ``i`` takes column ``i``,
    slots beyond the columns stay ``{}``.
    """
    parts = F.split(_col(template), r"\{\}", -1)
    values = F.array(*[F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in columns])
    filled = F.transform(parts, lambda p, i: F.concat(p, F.when(
        i < F.size(parts) - 1, F.coalesce(F.try_element_at(values, i + 1), F.lit("{}"))).otherwise(F.lit(""))))
    return F.array_join(filled, "")
