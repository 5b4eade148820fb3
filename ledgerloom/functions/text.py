"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; every other character ends it.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD_START = r"^[\p{L}\p{N}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c, case: str | None = None, trim: bool = True) -> Column:
    """Trim spaces (U+0020 only; tabs stay) and change case to ``lower`` or ``upper``."""
    out = _col(c)
    if trim:
        out = F.trim(out)
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    return out


def first_non_null(*cols) -> Column:
    """The first non-NULL value (``COALESCE``)."""
    return F.coalesce(*[_col(c) for c in cols])


def title_case(c) -> Column:
    """Title case: trim spaces, lower-case, then upper-case the first character of each word.

    Apostrophes, hyphens and combining marks end a word, so ``o'neil`` becomes ``O'Neil`` and
    ``MARY-jane`` becomes ``Mary-Jane``. Runs entirely in the JVM: the text is split into
    word and non-word runs and rejoined.
    """
    lowered = F.lower(F.trim(_col(c)))
    runs = F.regexp_extract_all(lowered, F.lit(_RUNS), 0)
    capitalized = F.transform(
        runs,
        lambda r: F.when(r.rlike(_WORD_START), F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))).otherwise(r),
    )
    return F.when(lowered.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capitalized, ""))
