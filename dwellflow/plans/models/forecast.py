"""Price forecasts by department."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt

from dwellflow.operators.least_squares import compute_gram_matrices, ridge_coefficients
from dwellflow.operators.lineage import materialize
from dwellflow.plans.market.ads import read_priced_homes
from dwellflow.plans.market.prices import compute_monthly_medians
from dwellflow.sources.warehouse import Warehouse

MIN_HISTORY_MONTHS = 12
# Ad count at which a monthly median gets a reliability weight of 0.5.
HALF_WEIGHT_AD_COUNT = 100
# Monthly exponential decay of an observation's weight when estimating a department's price level.
DECAY_FACTOR = 0.9

# Linear trend and annual seasonality shared by all departments. Month 0 is the first forecast month.
_POOLED_FEATURES = {
    "trend": "month_no / 12",
    "spring_wave": "sin(2 * pi() * month(month_start) / 12)",
    "winter_wave": "cos(2 * pi() * month(month_start) / 12)",
}
_POOLED_RIDGE_PENALTY = 5.0


def forecast_department_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = "2025-01-01",
    months: int = 6,
) -> DataFrame:
    """Forecast each department's median sale price per square metre, alongside actuals and a naive baseline.

    A single department's monthly medians are noisy, so trend and seasonality are pooled across departments.
    Only the level is estimated per department, giving more weight to recent months and months with more ads.
    Data from `first_month` onwards is excluded from training.
    """
    warehouse = Warehouse(spark, data_dir)
    month_offset = expr(f"int(months_between(month_start, DATE '{first_month}'))")
    sales = read_priced_homes(warehouse).filter("NOT is_rental")
    medians = materialize(
        compute_monthly_medians(sales, warehouse).withColumn("month_no", month_offset)
    )
    history = medians.filter("month_no < 0").selectExpr(
        "*",
        "ln(median_unit_price) AS log_price",
        f"ad_count / (ad_count + {HALF_WEIGHT_AD_COUNT}) AS trust",
    )
    pooled_trend = _fit_pooled_trend(history)
    weight = f"trust * pow({DECAY_FACTOR}D, least(-month_no, 120))"
    department_levels = (
        history.groupBy("department_code")
        .agg(
            count("*").alias("known_months"),
            expr("max_by(median_unit_price, month_no) AS naive_unit_price"),
            expr(
                f"sum({weight} * (log_price - ({pooled_trend}))) / sum({weight}) AS level"
            ),
        )
        .filter(f"known_months >= {MIN_HISTORY_MONTHS}")
    )
    actuals = medians.selectExpr(
        "department_code", "month_no", "median_unit_price AS actual_unit_price"
    )
    return (
        department_levels.selectExpr(
            "*", f"explode(sequence(0, {months - 1})) AS month_no"
        )
        .selectExpr("*", f"add_months(DATE '{first_month}', month_no) AS month_start")
        .join(actuals, ["department_code", "month_no"], "left")
        .selectExpr(
            "department_code",
            "month_start",
            "actual_unit_price",
            "naive_unit_price",
            f"exp(level + {pooled_trend}) AS forecast_unit_price",
        )
    )


def _fit_pooled_trend(history: DataFrame) -> str:
    """Fit the pooled trend and seasonality and return them as a SQL expression.

    Uses weighted ridge regression on values demeaned within each department.
    """
    department_window = Window.partitionBy("department_code")

    def demean_and_weight(value: Column) -> Column:
        mean = F.sum(col("trust") * value).over(department_window) / F.sum(
            "trust"
        ).over(department_window)
        return sqrt("trust") * (value - mean)

    deviations = {
        name: demean_and_weight(expr(sql))
        for name, sql in {**_POOLED_FEATURES, "deviation": "log_price"}.items()
    }
    gram_matrix = compute_gram_matrices(
        history.withColumns(deviations), list(deviations)
    )[()]
    slopes = ridge_coefficients(gram_matrix, 1, _POOLED_RIDGE_PENALTY)[1:, 0].tolist()
    return " + ".join(
        f"{slope!r}D * {sql}"
        for slope, sql in zip(slopes, _POOLED_FEATURES.values(), strict=True)
    )
