"""Case folding of place names and payment types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters (any script) or a maximal run of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Title-case text: in every run of letters the first is upper-cased, the rest lower-cased.

    Any other character (space, digit, underscore, apostrophe, hyphen) is kept
    and ends the run, so ``d'oeste`` gives ``D'Oeste`` and ``credit_card`` gives
    ``Credit_Card``. Spark's ``initcap`` splits on spaces only and would give
    ``D'oeste``. ``İ`` inside a word becomes ``i``, as its own lower case has two
    characters. Null stays null.
    """
    runs = F.regexp_extract_all(_as_col(c), F.lit(_RUNS), 1)
    folded = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(_upper_first(F.substring(r, 1, 1)), F.lower(F.translate(F.substring(r, 2, 1 << 30), "İ", "i"))),
        ).otherwise(r),
    )
    return F.array_join(folded, "")


def _upper_first(ch: Column) -> Column:
    """Upper case of one letter, or the letter itself when its upper case is longer
    (a leading "ß" would become "SS"), so title case never changes the length."""
    up = F.upper(ch)
    return F.when(F.length(up) == 1, up).otherwise(ch)


def upper_case(c: Column | str) -> Column:
    """Full Unicode upper case; characters without case are unchanged."""
    return F.upper(_as_col(c))
