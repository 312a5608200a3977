"""Signed ledger amounts.

Two conventions exist in the ledger reports and both are kept:

* :func:`signed_amount` (wide report, net amounts): ``debit`` is positive,
  ``credit`` negative, any other activity counts 0.
* :func:`signed_amount_debit_or_negative` (pivot report): ``debit`` is
  positive and everything else, NULL activity included, is negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ledger activity texts, compared exactly.
DEBIT = "debit"
CREDIT = "credit"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def signed_amount(amount: Column | str, activity: Column | str, amount_type: str = "decimal(18,2)") -> Column:
    a, act = _c(amount), _c(activity)
    return (
        F.when(act == F.lit(DEBIT), a)
        .when(act == F.lit(CREDIT), -a)
        .otherwise(F.lit(0).cast(amount_type))
    )


def signed_amount_debit_or_negative(amount: Column | str, activity: Column | str) -> Column:
    a, act = _c(amount), _c(activity)
    return F.when(act == F.lit(DEBIT), a).otherwise(-a)
