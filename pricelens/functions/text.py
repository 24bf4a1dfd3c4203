"""Text expressions over titles, names and raw rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.schemas import LISTING_FIELDS


# Unicode white space, U+00A0 included (Java's \s alone is ASCII only).
UNICODE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_word(title: Column | str, n: int) -> Column:
    """n-th word of a title split on single spaces; '' if absent, NULL for NULL.

    ``"Vela Nova Orbit, 2016"`` gives brand ``Vela`` and model ``Nova`` and a
    model keeps its trailing comma (``"Camry,"``), as the cleaned layer stores it.
    """
    return F.split_part(_col(title), F.lit(" "), F.lit(n))


def fold(c: Column | str) -> Column:
    """Trim white space (Unicode, including U+00A0) and lower-case."""
    return F.lower(F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", ""))


def raw_row_json(prefix: str = "") -> Column:
    """The nine raw fields as one JSON object, in field order.

    Values are JSON strings or null, separators are ``', '`` and ``': '`` and
    non-ASCII text is written as is.
    """
    parts = []
    for i, name in enumerate(LISTING_FIELDS):
        wrapped = F.to_json(F.array(F.col(prefix + name)))  # '["text"]' or '[null]'
        value = F.call_function("substring", wrapped, F.lit(2), F.length(wrapped) - 2)
        sep = "" if i == 0 else ", "
        parts.append(F.concat(F.lit(f'{sep}"{name}": '), value))
    return F.concat(F.lit("{"), *parts, F.lit("}"))
