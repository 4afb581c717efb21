"""Column expressions shared by the layers.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays in generated JVM code and needs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARE = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v,
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c: str | Column, rules: Sequence[tuple[str, float, str]], default: str,
              null_label: str | None = None) -> Column:
    """First rule whose comparison holds gives the label; otherwise ``default``.

    A NULL input matches no rule, so it falls into the default label, unless
    ``null_label`` names a label of its own for unknown values.
    """
    expr = F.when(col(c).isNull(), null_label) if null_label is not None else None
    for op, bound, label in rules:
        cond = _COMPARE[op](col(c), F.lit(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def normalize_label(c: str | Column) -> Column:
    """Trim surrounding spaces and lower-case a free-text label."""
    return F.lower(F.trim(col(c)))


def call_cost(minutes: str | Column, base: float, per_minute: float) -> Column:
    """Estimated cost of a call; NULL when the handle time is unknown."""
    return F.lit(base) + F.lit(per_minute) * col(minutes)


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * col(part), col(whole))


def ratio(num: str | Column, den: str | Column) -> Column:
    return F.try_divide(col(num).cast("double"), col(den))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as not true)."""
    return F.count(F.when(cond, F.lit(1)))


def exact_sum(c: str | Column) -> Column:
    """Sum of a money column, exact to a millionth and independent of row order.

    Floating-point sums change in the last bits with the order rows arrive in,
    which varies with partitioning; summing as a decimal makes totals, and the
    ranks and thresholds applied to them, the same on every run.
    """
    return F.sum(col(c).cast("decimal(24,6)")).cast("double")


def round1(c: str | Column) -> Column:
    """Round to one decimal, halves away from zero.

    Written out as floor arithmetic so every engine agrees on the last digit;
    the 1e-9 absorbs float noise so a mean that is exactly x.x5 on paper
    rounds up whatever order its terms were added in.
    """
    x = col(c)
    return (
        F.when(x < 0, -F.floor(-x * 10 + 0.5 + 1e-9))
        .otherwise(F.floor(x * 10 + 0.5 + 1e-9))
        .cast("double")
        / 10
    )


def money(c: str | Column) -> Column:
    """'$' and whole dollars with thousands separators, e.g. '$12,346'."""
    return F.concat(F.lit("$"), F.format_number(col(c), 0))


def year_month(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def midnight(c: str | Column) -> Column:
    """A date as a timestamp at 00:00 in the session time zone (UTC)."""
    return col(c).cast("timestamp")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since the epoch."""
    return F.unix_seconds(col(c))


def time_bin(ts: str | Column, width_seconds: int) -> Column:
    """Index of the ``width_seconds``-wide slot that ``ts`` falls in."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(width_seconds * 1_000_000))


def decimal_text(c: str | Column) -> Column:
    """Number as plain decimal text with at least one fraction digit ('8.0', '12000000.5', '0.0005')."""
    number = col(c).cast("double")

    def plain(kind: str) -> Column:
        return F.regexp_replace(number.cast(kind).cast("string"), r"(\.\d+?)0+$", "$1")

    # Between these bounds a double's own text has no exponent.
    return (F.when(F.abs(number) >= 1e7, plain("decimal(38,6)"))
            .when((F.abs(number) < 1e-3) & (number != 0), plain("decimal(38,18)")).otherwise(number.cast("string")))


def file_path(c: str | Column) -> Column:
    """A file's path as written, from the percent-encoded form of file metadata."""
    return F.url_decode(F.replace(col(c), F.lit("+"), F.lit("%2B")))
