"""How strongly choices between weighted options depend on one quantity of the options.

An option with weight n and quantity x is chosen with a probability in proportion
to n * exp(e * x) among the options of its case.  The log-likelihood of the choices
is concave in e, so Newton steps inside a bracket find where it is greatest.

Every step is one aggregation over all options: first within cases, then by unit.
A unit with most of the rows is spread over its cases and summed up inside tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.joins import null_safe_join
from shopflow.sources.staging import staged

#: Steps end when none is longer than this share of the exponent (of 1 for smaller ones).
TOLERANCE = 1e-10


def comparable_options(options: DataFrame) -> DataFrame:
    """Options (unit, case, x, n, chosen) of the cases that say something about the exponent.

    These have a choice and options that differ in x.  ``above`` and ``below`` are the
    distances of x from the least and to the greatest x of the case; one of them is the
    scale on which no weight overflows, whatever the exponent.
    """
    spans = options.groupBy("unit", "case").agg(F.min("x").alias("least"), F.max("x").alias("most"),
                                                F.sum("chosen").alias("choices"))
    spans = spans.where("choices > 0 AND least < most").drop("choices")
    return null_safe_join(options, spans, ["unit", "case"]).select(
        "unit", "case", "n", "chosen", (F.col("x") - F.col("least")).alias("above"), (F.col("most") - F.col("x")).alias("below"))


def _by_case(options: DataFrame, exponent: Column) -> DataFrame:
    """(unit, case, slope, bend): the first and the negated second derivative of each case's log-likelihood."""
    weight = F.col("n") * F.exp(F.when(exponent > 0, -exponent * F.col("below")).otherwise(exponent * F.col("above")))
    sums = options.withColumn("w", weight).groupBy("unit", "case").agg(
        F.sum("w").alias("w"), F.sum(F.col("w") * F.col("above")).alias("wx"),
        F.sum(F.col("w") * F.col("above") ** 2).alias("wxx"),
        F.sum("chosen").alias("k"), F.sum(F.col("chosen") * F.col("above")).alias("kx"))
    mean = F.col("wx") / F.col("w")
    return sums.select("unit", "case", (F.col("kx") - F.col("k") * mean).alias("slope"),
                       (F.col("k") * F.greatest(F.col("wxx") / F.col("w") - mean**2, F.lit(0.0))).alias("bend"))


def _greatest_at(slope_and_bend: Callable[[float], tuple[float, float]]) -> float:
    """Where a concave function of one number is greatest, by its slope and negated second derivative."""
    low, high, at = float("-inf"), float("inf"), 0.0
    while True:
        slope, bend = slope_and_bend(at)
        low, high = (at, high) if slope > 0 else (low, at)
        # Without a bound on one side yet, a step at most doubles the distance from 0.
        reach = 1 + abs(at)
        step = slope / bend if bend > 0 else reach * (1 if slope > 0 else -1)
        after = at + max(-reach, min(reach, step))
        if not low <= after <= high:
            after = (low + high) / 2
        if abs(after - at) <= TOLERANCE * max(1.0, abs(after)):
            return after
        at = after


def common_exponent(options: DataFrame) -> float:
    """The exponent that makes the choices of all units together likeliest; 0 if no single one does.

    None does where the options chosen always have the greatest x of their case, or
    always the least.  ``options`` are comparable ones.
    """
    ends = options.agg(F.sum(F.col("chosen") * F.col("above")), F.sum(F.col("chosen") * F.col("below"))).first()
    if not ends[0] or not ends[1]:
        return 0.0

    def slope_and_bend(exponent: float) -> tuple[float, float]:
        return tuple(_by_case(options, F.lit(exponent)).agg(F.sum("slope"), F.sum("bend")).first())

    return _greatest_at(slope_and_bend)


def unit_exponents(options: DataFrame, centre: float) -> DataFrame:
    """(unit, exponent, bend): each unit's likeliest exponent when exponents scatter around ``centre`` with deviation 1.

    ``bend`` is the negated second derivative there.  ``options`` are comparable ones.
    """
    # The slope of the choices lies between these two sums, which bounds how far they can pull.
    units = staged(options.groupBy("unit").agg(
        F.lit(centre).alias("exponent"), (centre - F.sum(F.col("chosen") * F.col("below"))).alias("low"),
        (centre + F.sum(F.col("chosen") * F.col("above"))).alias("high"), F.lit(1.0).alias("bend"),
        F.lit(False).alias("settled")), "unit-exponents")
    while not units.agg(F.coalesce(F.every("settled"), F.lit(True))).first()[0]:
        moving = null_safe_join(options, units.where("NOT settled").select("unit", "exponent"), ["unit"])
        pulls = _by_case(moving, F.col("exponent")).groupBy("unit").agg(F.sum("slope").alias("slope"), F.sum("bend").alias("pull"))
        at, slope = F.col("exponent"), F.col("slope") - (F.col("exponent") - centre)
        stepped = (null_safe_join(units, pulls, ["unit"], "left")
                   .withColumn("low", F.when(slope > 0, at).otherwise(F.col("low")))
                   .withColumn("high", F.when(slope <= 0, at).otherwise(F.col("high")))
                   .withColumn("newton", at + slope / (1 + F.col("pull"))))
        after = F.when(F.col("newton").between(F.col("low"), F.col("high")), F.col("newton")).otherwise(
            (F.col("low") + F.col("high")) / 2)
        near = F.abs(after - at) <= TOLERANCE * F.greatest(F.lit(1.0), F.abs(after))
        units = staged(stepped.select(
            "unit", F.when(F.col("settled"), at).otherwise(after).alias("exponent"), "low", "high",
            F.when(F.col("settled"), F.col("bend")).otherwise(1 + F.col("pull")).alias("bend"),
            (F.col("settled") | near).alias("settled")), "unit-exponents")
    return units.select("unit", "exponent", "bend")
