"""Forecast each executing unit's year-end spending from mid-year data.

A linear model predicts second-half spending as a share of the unit's mid-year budget, using the
shares certified and spent to date and the unit's historical mean over other years. Normalizing by
budget allows a single model to be trained on units of every size.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    ratio,
    sum_or_zero,
)
from erario.models.training import STABLE_DIGITS
from erario.operators.reuse import materialize
from erario.presets import CURRENT_YEAR
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_unit_rows

_MID_YEAR = 6

# Cap shares so that an outlier unit that returned nearly all its budget cannot distort the fit.
_MAX_SHARE = 2.0
_RIDGE_PENALTY = 1e-4


def _budget_share(amount_col: str) -> Column:
    return F.greatest(
        F.least(ratio(F.col(amount_col), F.col("pim")), F.lit(_MAX_SHARE)), F.lit(0.0)
    )


def _build_unit_year_features(ledger: DataFrame, year: int) -> DataFrame:
    """Build features per unit and year with a mid-year budget. `label` is null for `year`."""
    month = F.col("mes_eje")
    is_closed = F.col("ano_eje") < year
    observed = ledger.filter(
        is_closed | ((F.col("ano_eje") == year) & month.between(0, _MID_YEAR))
    )

    def sum_months(amount_col: str, first_month: int, last_month: int) -> Column:
        return sum_or_zero(
            F.when(month.between(first_month, last_month), F.col(amount_col))
        )

    totals = (
        filter_valid_unit_rows(observed)
        .groupBy("sec_ejec", "ano_eje")
        .agg(
            sum_months("monto_pim", 0, _MID_YEAR).alias("pim"),
            sum_months("monto_certificado", 0, _MID_YEAR).alias("certified"),
            sum_months("monto_devengado", 1, _MID_YEAR).alias("first_half"),
            sum_months("monto_devengado", _MID_YEAR + 1, 12).alias("second_half"),
        )
    )

    # The historical mean is a leave-one-out mean of the unit's closed-year labels, smoothed with
    # one pseudo-observation whose value the model learns as the weight of the last feature.
    label = F.col("label").cast("decimal(10, 8)")
    unit_window = Window.partitionBy("sec_ejec")
    num_years = F.count(label).over(unit_window) - is_closed.cast("int") + 1
    other_labels_sum = (
        zero_if_null(F.sum(label).over(unit_window)) - zero_if_null(label)
    ).cast("double")
    features = F.array(
        _budget_share("first_half"),
        _budget_share("certified"),
        other_labels_sum / num_years,
        1 / num_years,
    )
    return (
        totals.filter(F.col("pim") > 0)
        .withColumn("label", F.when(is_closed, _budget_share("second_half")))
        .select("sec_ejec", "pim", "first_half", "label", features.alias("features"))
    )


def _fit_second_half_share(closed_years: DataFrame) -> Column:
    """Return the fitted model as an expression, or the first-half share if no year is closed."""
    if closed_years.isEmpty():
        return _budget_share("first_half")
    examples = closed_years.select(
        "label", array_to_vector("features").alias("features")
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    weights = model.coefficients.toArray().round(STABLE_DIGITS).tolist()
    terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
    return F.greatest(sum(terms) + round(model.intercept, STABLE_DIGITS), F.lit(0.0))


def forecast_year_end(ledger: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return each unit's mid-year `pim`, `first_half` spending and full-year `forecast`.

    The model is trained on earlier years only and uses no data after June of `year`.
    """
    unit_years = materialize(_build_unit_year_features(ledger, year), "unit-years")
    predicted_share = _fit_second_half_share(unit_years.filter(F.isnotnull("label")))
    forecast = F.greatest(
        F.round(F.col("first_half") + predicted_share * F.col("pim"), 2), F.lit(0.0)
    )
    open_year = unit_years.filter(F.isnull("label"))
    return open_year.select("sec_ejec", "pim", "first_half", forecast.alias("forecast"))


def year_end_spending_forecast(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Forecast each executing unit's year-end spending as of mid-year."""
    return cast_decimals_to_double(
        forecast_year_end(read_table(spark, data_dir, "ledger"), year)
    )
