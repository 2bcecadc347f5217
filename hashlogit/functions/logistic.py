"""Numerically stable logistic terms of a signed margin ``t = y * z``.

* loss term ``ln(1 + e^-t)`` = ``max(-t, 0) + ln(1 + e^-|t|)``, finite for any t;
* negative residual ``1 / (1 + e^t)`` = ``sigma(-t)``, the gradient weight;
* curvature ``e^t / (1 + e^t)^2`` = ``a / (1 + a)^2`` with ``a = e^-|t|``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic_loss_term(t: Column) -> Column:
    return F.greatest(-t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))


def negative_residual(t: Column) -> Column:
    a = F.exp(-F.abs(t))
    return F.when(t >= 0, a / (1.0 + a)).otherwise(1.0 / (1.0 + a))


def hessian_weight(t: Column) -> Column:
    a = F.exp(-F.abs(t))
    return a / ((1.0 + a) * (1.0 + a))
