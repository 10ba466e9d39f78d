"""Coercion of hand-typed spreadsheet cells into integers and decimals.

The work is staged over three projections (strip, recognize, convert) so the
regular expressions run once per cell: Catalyst keeps a projection separate
when collapsing it would repeat a costly expression.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargobloom.functions.text import NUMBER_PATTERN, strip_ws
from cargobloom.schema import LINE_AMOUNT

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

#: Cells that can be cast as they stand. Most are; only the others go through the rules below.
_PLAIN_INTEGER, _PLAIN_AMOUNT = "^[0-9]{1,9}$", r"^-?[0-9]{1,13}(\.[0-9]{1,4})?$"


def is_integral_text(text: Column) -> Column:
    """Whether a number's text (already known to read as a number) has an integral value.

    Decided exactly on the digits: with the fraction's trailing zeros dropped,
    the value is integral when the exponent covers the remaining fraction
    digits, or, without fraction digits, when it does not cut into the
    integer's nonzero digits; an all-zero mantissa is always 0.
    """
    int_digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    frac = F.regexp_replace(F.regexp_extract(text, r"^[+-]?[0-9]*\.([0-9]*)", 1), "0+$", "")
    exp_text = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    exp = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("bigint"))
    int_zeros = F.length(int_digits) - F.length(F.regexp_replace(int_digits, "0+$", ""))
    zero = F.concat(int_digits, frac).rlike("^0*$")
    fits = F.when(frac != "", exp >= F.length(frac)).otherwise(exp + int_zeros >= 0)
    return zero | F.coalesce(fits, exp_text.startswith("-") == F.lit(False))


def integral_value(d: Column, text: Column | None = None) -> Column:
    """An int from a decimal when it is integral and in range, else null.

    `d` carries 18 decimal places, so with the cell `text` integrality is
    decided on the digits (`is_integral_text`) rather than on the rounded value.
    """
    in_range = d.between(_INT_MIN, _INT_MAX)
    if text is None:
        return F.when((d == F.floor(d)) & in_range, d.cast("int"))
    integral = is_integral_text(text)
    zero = F.concat(F.regexp_extract(text, r"^[+-]?([0-9]*)", 1),
                    F.regexp_extract(text, r"^[+-]?[0-9]*\.([0-9]*)", 1)).rlike("^0*$")
    return F.when(text.isNotNull() & zero, F.lit(0)).when(integral & in_range, d.cast("int"))


def coerce_cells(
    df: DataFrame, int_cols: Sequence[str], dec_cols: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Adds `<col><suffix>` for each cell column: integers for `int_cols`
    ("2026.0" -> 2026, "1e3" -> 1000; fractional or unreadable -> null) and
    decimal(18,4) rounded half up for `dec_cols` (unreadable, NaN, infinite,
    "1,250", hexadecimal or too large -> 0; negatives stay).
    """
    cols = list(int_cols) + list(dec_cols)
    plain = {c: F.coalesce(F.col(c).rlike(_PLAIN_INTEGER if c in int_cols else _PLAIN_AMOUNT), F.lit(False)) for c in cols}
    s = df.withColumns({f"_s_{c}": F.when(~plain[c], strip_ws(F.col(c))) for c in cols})
    n = s.withColumns({
        f"_n_{c}": F.when(F.col(f"_s_{c}").rlike(NUMBER_PATTERN), F.col(f"_s_{c}")) for c in cols
    })
    d = n.withColumns({f"_d_{c}": F.col(f"_n_{c}").try_cast("decimal(38,18)") for c in int_cols})
    out = d.withColumns({
        **{f"{c}{suffix}": F.when(plain[c], F.col(c).try_cast("int"))
           .otherwise(integral_value(F.col(f"_d_{c}"), F.col(f"_n_{c}"))) for c in int_cols},
        **{f"{c}{suffix}": F.when(plain[c], F.col(c).try_cast(LINE_AMOUNT))
           .otherwise(F.coalesce(F.col(f"_n_{c}").try_cast(LINE_AMOUNT), F.lit(0).cast(LINE_AMOUNT))) for c in dec_cols},
    })
    return out.drop(*[f"_{p}_{c}" for c in cols for p in "sn"], *[f"_d_{c}" for c in int_cols])
