"""Text clean-up and display formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leavewise.functions.calendar import ColumnLike, _col

# Characters after which a word starts for display names: space, tab, slash,
# hyphen, opening parenthesis and full stop.
WORD_START_AFTER = " \t/-(."


def blank_to_null(c: ColumnLike) -> Column:
    """Right-trims text and turns empty text into null."""
    t = F.rtrim(_col(c))
    return F.when(t != F.lit(""), t)


def normalize_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Applies :func:`blank_to_null` to every string column (or the given ones).

    Used at the boundary of the report, whose rules treat trailing blanks as
    insignificant and blank text as missing.
    """
    text_cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df
    return df.withColumns({c: blank_to_null(c) for c in text_cols})


def proper_case(c: ColumnLike) -> Column:
    """Lower-cases text, then capitalises its start and each letter after a word break.

    ``'BIO-CHEM/ECOLOGY (U.S.) WOMEN'S'`` becomes ``'Bio-Chem/Ecology (U.S.) Women's'``.
    Spark's ``initcap`` breaks words only at white space, so the text is split
    after each break character with a zero-width look-behind, each piece is
    capitalised, and the pieces are joined again.
    """
    breaks = "".join("\\-" if ch == "-" else ("\\t" if ch == "\t" else ch) for ch in WORD_START_AFTER)
    pieces = F.split(F.lower(_col(c)), f"(?<=[{breaks}])")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")
