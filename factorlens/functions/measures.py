"""Screen measures: enterprise value, earnings yield and analyst scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DEFAULT_RATING_WEIGHTS
from .numbers import nan_to_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def enterprise_value(market_cap="market_cap", total_liabilities="total_liabilities", cash="cash") -> Column:
    """Index market cap + total liabilities - cash; null if any input is null or NaN."""
    return nan_to_null(_col(market_cap)) + nan_to_null(_col(total_liabilities)) - nan_to_null(_col(cash))


def earnings_yield(operating_profit="operating_profit", ev="enterprise_value", on_zero: str = "null") -> Column:
    """Operating profit / enterprise value * 100, dividing first.

    A zero enterprise value gives null by default.  With ``on_zero='inf'`` it
    gives +Infinity for a profit, -Infinity for a loss and null for zero.
    A loss over a negative enterprise value gives a positive yield.
    """
    op = nan_to_null(_col(operating_profit))
    ev = nan_to_null(_col(ev))
    ratio = F.when(ev != 0, op / ev * F.lit(100.0))
    if on_zero == "null":
        return ratio
    if on_zero != "inf":
        raise ValueError("on_zero must be 'null' or 'inf'")
    inf = F.lit(float("inf"))
    return (
        F.when(ev != 0, ratio)
        .when((ev == 0) & (op > 0), inf)
        .when((ev == 0) & (op < 0), -inf)
    )


def weighted_rating(weights: dict[str, int] | None = None) -> Column:
    """Weighted sum of the analyst counts, not divided by the analyst count.

    Null when any count is null.  Weights default to 3, 2, 1, -1 and -4 for
    buy, overweight, hold, underweight and sell.
    """
    w = weights or DEFAULT_RATING_WEIGHTS
    total = None
    for name, weight in w.items():
        term = F.col(name) * F.lit(int(weight))
        total = term if total is None else total + term
    return total.cast("int")


def legacy_text_rating(buy="buy", overweight="overweight", hold="hold") -> Column:
    """The old text-repetition score: buy text x3, overweight x2, hold x1.

    Reproduces a run in which the counts were text, so ``*`` repeated and
    ``+`` concatenated them; the negatively weighted counts contributed
    nothing.  Null when any of the three texts is empty or missing.
    """
    b, o, h = _col(buy), _col(overweight), _col(hold)
    ok = (F.length(b) > 0) & (F.length(o) > 0) & (F.length(h) > 0)
    return F.when(ok, F.concat(F.repeat(b, 3), F.repeat(o, 2), h))
