"""Industry labels: split a mixed label column into a two-level hierarchy.

One published column mixes section headers (``Ｇ情報通信業``), two-digit
divisions (``37通信業``), the short-coded division ``4*…`` (46), "of which"
sub-items of division 82, the residual ``その他`` and totals.  These column
functions pull the parts apart with built-in expressions; only Unicode NFKC,
which Spark lacks, runs in Python, and callers apply it to distinct keys.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.taxonomy import CODE_CORRECTIONS, OTHER, SECTION_RANGES, SUBITEMS, TOTALS

# Whole rest of a string, for substring calls that run to the end.
_TO_END = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_ascii_digit(ch: Column) -> Column:
    # One character compared as text: only 0-9 lie between "0" and "9"
    # (full-width digits sort far above).
    return (ch >= F.lit("0")) & (ch <= F.lit("9"))


def leading_code(c: Column | str) -> Column:
    """The leading one or two ASCII digits as text, NULL when there are none.

    Written with substring comparisons rather than a regular expression:
    the optimizer copies this expression into every range test of
    :func:`section_of` when it pushes a section filter down to the scan, so
    it has to be cheap to evaluate many times per row.
    """
    c = _col(c)
    first, second = F.substring(c, 1, 1), F.substring(c, 2, 1)
    return F.when(
        _is_ascii_digit(first),
        F.when(_is_ascii_digit(second), F.substring(c, 1, 2)).otherwise(first),
    )


def remap_code(code: Column | str, corrections: Mapping[str, str] = CODE_CORRECTIONS) -> Column:
    """Correct abbreviated codes, by default ``4`` to ``46`` (air transport)."""
    code = _col(code)
    out = None
    for short, full in corrections.items():
        out = (F.when if out is None else out.when)(code == short, F.lit(full))
    return code if out is None else out.otherwise(code)


def division_code(c: Column | str, corrections: Mapping[str, str] = CODE_CORRECTIONS) -> Column:
    """Division number of a label: leading code, corrected, as a bigint."""
    return remap_code(leading_code(c), corrections).cast("bigint")


def division_name(c: Column | str, residual: str = OTHER) -> Column:
    """The residual label stays whole; any other label loses its first two
    characters (NULL when it has fewer)."""
    c = _col(c)
    return F.when(c == residual, c).when(F.length(c) >= 2, F.substring(c, 3, _TO_END))


def section_of(code: Column | str, ranges: Iterable[tuple[str, int, int]] = SECTION_RANGES) -> Column:
    """Section letter of a division number through inclusive ranges, else NULL.

    The ranges are turned into one array indexed by code (built from
    ``ranges`` here), so the code is read once per row instead of once per
    range bound; the optimizer may copy this expression into pushed-down
    filters, where a chain of range tests would multiply its cost.
    """
    code = _col(code)
    ranges = list(ranges)
    hi = max(h for _, _, h in ranges)
    letters = [None] * (hi + 1)
    for letter, lo_b, hi_b in reversed(ranges):
        for k in range(max(lo_b, 0), hi_b + 1):
            letters[k] = letter
    table = F.array(*[F.lit(x).cast("string") for x in letters])
    inside = code.between(0, hi)
    return F.when(inside, F.element_at(table, (code + 1).cast("int")))


def first_character(c: Column | str) -> Column:
    """First Unicode character of a label; NULL for the empty label."""
    c = _col(c)
    return F.when(F.length(c) >= 1, F.substring(c, 1, 1))


def section_name(c: Column | str) -> Column:
    """A header label without its first character, untrimmed; NULL when empty."""
    c = _col(c)
    return F.when(F.length(c) >= 1, F.substring(c, 2, _TO_END))


def starts_with_digit(c: Column | str) -> Column:
    """True when the label starts with an ASCII digit (NULL for NULL)."""
    return _is_ascii_digit(F.substring(_col(c), 1, 1))


def is_subitem(c: Column | str, labels: Iterable[str] = SUBITEMS) -> Column:
    return _col(c).isin(list(labels))


def kept_after_subitems(c: Column | str, labels: Iterable[str] = SUBITEMS) -> Column:
    """False for NULL and for the exact sub-item labels, true otherwise."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(labels))


def kept_as_division(c: Column | str, residual: str = OTHER) -> Column:
    """A division (has a code) or the residual category (name is その他)."""
    return F.coalesce(
        division_code(c).isNotNull() | (division_name(c, residual) == residual), F.lit(False)
    )


def kept_as_header_candidate(c: Column | str, excluded: Iterable[str] = TOTALS + (OTHER,)) -> Column:
    """Not NULL, not digit-led and not a total or the residual label."""
    c = _col(c)
    return c.isNotNull() & leading_code(c).isNull() & ~c.isin(list(excluded))


@functools.lru_cache(maxsize=1)
def _nfkc_changed_characters() -> tuple[tuple[str, str], ...]:
    """Every code point whose NFKC form differs from itself, with that form.

    Built once per process from Python's Unicode database (a few thousand
    pairs), so single characters can be normalised by a join in the JVM.
    """
    pairs = []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        norm = unicodedata.normalize("NFKC", ch)
        if norm != ch:
            pairs.append((ch, norm))
    return tuple(pairs)


def with_nfkc_character(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: NFKC of the single character in ``col`` (NULL stays NULL).

    A left join against the fixed table of characters that NFKC changes; the
    table's size is set by the Unicode standard, not by the data, so it is
    broadcast.  No Python runs on the rows.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(list(_nfkc_changed_characters()), "_ch string, _nfkc string")
    joined = df.join(F.broadcast(table), F.col(col) == F.col("_ch"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_nfkc"), F.col(col))).drop("_ch", "_nfkc")


def normalize_nfkc(c: Column | str) -> Column:
    """Unicode NFKC of a string column (``Ｇ`` -> ``G``, ``３８`` -> ``38``).

    Spark has no built-in for it, so this is an Arrow-batched pandas UDF.  It
    is meant for small distinct key sets, not for the fact rows.
    """
    return _nfkc_udf()(_col(c))


def _nfkc_udf():
    def nfkc(s: pd.Series) -> pd.Series:
        import unicodedata

        return pd.Series(
            [unicodedata.normalize("NFKC", v) if isinstance(v, str) else None for v in s],
            dtype=object,
        )

    # Marked nondeterministic so the optimizer keeps it where it is written
    # (above the distinct) instead of pushing it down onto every fact row.
    return F.pandas_udf(nfkc, "string").asNondeterministic()
