"""Exact decimal arithmetic for monetary amounts and VAT."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.text import is_full_match

MONEY = "decimal(18,2)"
# Precision is low enough that Spark keeps ten decimal places when dividing by a VAT factor.
_UNROUNDED_MONEY = "decimal(26,4)"


@dataclass(frozen=True)
class Vat:
    """The VAT rates in percent."""

    standard_pct: int = 22
    reduced_pct: int = 10

    @property
    def standard_factor(self) -> Decimal:
        return Decimal(100 + self.standard_pct).scaleb(-2)

    @property
    def reduced_factor(self) -> Decimal:
        return Decimal(100 + self.reduced_pct).scaleb(-2)


VAT = Vat()


def round_money(amount: Column) -> Column:
    """Round a decimal amount to two places using HALF_UP (ties away from zero)."""
    return amount.cast(MONEY)


def ex_vat(gross: Column, vat: Vat = VAT) -> Column:
    """Return the amount net of standard-rate VAT, rounded to two decimal places."""
    return round_money(gross.cast(_UNROUNDED_MONEY) / vat.standard_factor)


def ex_mixed_vat(at_standard: Column, at_reduced: Column, vat: Vat = VAT) -> Column:
    """Sum both amounts net of VAT, using a common denominator so that the sum is rounded only once."""
    numerator = (
        round_money(at_standard) * vat.reduced_factor
        + round_money(at_reduced) * vat.standard_factor
    )
    return round_money(
        numerator.cast(_UNROUNDED_MONEY) / (vat.standard_factor * vat.reduced_factor)
    )


def is_reduced_rate(vat_text: Column, vat: Vat = VAT) -> Column:
    """Check whether an order's VAT field is the reduced rate as an integer. False for outdated or invalid rates."""
    return F.coalesce(
        is_full_match(vat_text, rf" *\+?0*{vat.reduced_pct} *"), F.lit(False)
    )
