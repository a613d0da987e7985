"""Energy class and price prediction. Each job trains and evaluates a model on a time-based split and saves it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when, zeroifnull

from dwellflow.functions.codes import (
    BASELINE_ENERGY_CLASS,
    HOUSE,
    ENERGY_CLASSES,
    energy_class_score,
    is_energy_class,
    nearest_energy_class,
    sale_home_type,
)
from dwellflow.functions.measures import is_home, is_positive, log_unit_price
from dwellflow.functions.times import moment
from dwellflow.operators.lineage import materialize
from dwellflow.operators.message_rules import ACCEPTED, SALE, validate_messages
from dwellflow.operators.quantiles import MEDIAN, exact_quantiles
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.market.ads import read_priced_homes, stored_ads
from dwellflow.plans.models.place_model import (
    HOME_FEATURES,
    PlaceModel,
    with_home_features,
)
from dwellflow.session import run_concurrently
from dwellflow.sources.schemas import MESSAGE_KEY
from dwellflow.sources.topics import read_messages
from dwellflow.sources.warehouse import Warehouse

# Approximate euros per square metre, used to centre the price feature and as a fallback without training data.
TYPICAL_UNIT_PRICE = "if(is_rental, 12D, 2500D)"
# Prices this far from the typical price, in natural log units, are treated as data entry errors.
OUTLIER_LOG_RATIO = 1.7

_MIDDLE_SCORE = ENERGY_CLASSES.index(BASELINE_ENERGY_CLASS) + 1
_CLASS_COLUMNS = {"energy": "energy_consumption", "ges": "ges"}


def predict_missing_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_until: str = "2025-01-01",
) -> DataFrame:
    """Train on rated homes and predict energy and emission classes for homes missing either one.

    Rated homes published on or after `train_until` form the test set. They are also scored, and the evaluation
    metrics are written to ``ad_class_model_errors``.
    """
    warehouse = Warehouse(spark, data_dir)
    is_rated = is_energy_class("energy_consumption") & is_energy_class("ges")
    is_before_cutoff = col("publication_date") < moment(train_until)
    role = (
        when(is_rated & is_before_cutoff, "train")
        .when(is_rated, "test")
        .otherwise("fill")
    )
    homes = stored_ads(warehouse).filter(is_home()).withColumn("role", role)
    predictions = _predict_classes(
        homes,
        ["ad_id"],
        warehouse,
        Warehouse.for_output(spark, output_dir),
        "ad_class_model",
    )
    return predictions.withColumnRenamed("role", "ad_role")


def predict_register_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_until: str = "2025-06-10",
) -> DataFrame:
    """Predict classes for register sales with a model trained on listings, instead of imputing them at random.

    Listings sent on or after `train_until` form the test set. They are also scored, and the evaluation metrics
    are written to ``sale_class_model_errors``.
    """
    warehouse = Warehouse(spark, data_dir)
    is_sale = col("route") == SALE
    role = (
        when(is_sale, "sale")
        .when(col("sent_at") < moment(train_until), "train")
        .otherwise("test")
    )
    homes = (
        validate_messages(read_messages(warehouse))
        .filter(expr(f"verdict = '{ACCEPTED}'") & is_home())
        .withColumns(
            {
                "role": role,
                "building_type": when(
                    is_sale, sale_home_type("building_type")
                ).otherwise(col("building_type")),
                "is_rental": ~is_sale & col("is_rent"),
            }
        )
        .withColumn(
            "home_type", expr(f"if(building_type = {HOUSE}, 'house', 'apartment')")
        )
        .drop("payload")
    )
    output_warehouse = Warehouse.for_output(spark, output_dir)
    predictions = _predict_classes(
        materialize(homes),
        [*MESSAGE_KEY, "home_type"],
        warehouse,
        output_warehouse,
        "sale_class_model",
    )
    return predictions.selectExpr(
        *MESSAGE_KEY,
        "role AS message_role",
        "home_type",
        "predicted_energy",
        "predicted_ges",
    )


def _predict_classes(
    homes: DataFrame,
    passthrough_cols: list[str],
    warehouse: Warehouse,
    output_warehouse: Warehouse,
    model_name: str,
) -> DataFrame:
    """Train on rows with ``role = 'train'``, score the rest, and save the model and its test metrics."""
    log_price_ratio = expr(f"ln(price) - ln(area) - ln({TYPICAL_UNIT_PRICE})")
    is_plausible_price = is_positive("price", "area") & (
        F.abs(log_price_ratio) < OUTLIER_LOG_RATIO
    )
    features_df = with_home_features(homes, warehouse).withColumns(
        {
            "dearness": when(is_plausible_price, log_price_ratio).otherwise(0),
            **{
                f"{scale}_offset": energy_class_score(column) - _MIDDLE_SCORE
                for scale, column in _CLASS_COLUMNS.items()
            },
        }
    )
    target_cols = [f"{scale}_offset" for scale in _CLASS_COLUMNS]
    train_df = features_df.filter("role = 'train'")
    # An exact median uses little memory here because there are only seven distinct scores.
    baseline = train_df.agg(
        *[expr(f"coalesce(median({target}), 0)") for target in target_cols]
    )
    model, medians = run_concurrently(
        warehouse.spark,
        lambda: PlaceModel.fit(train_df, [*HOME_FEATURES, "dearness"], target_cols),
        baseline.first,
    )
    predicted_classes = {
        f"predicted_{scale}": nearest_energy_class(
            f"{_MIDDLE_SCORE} + fitted_{scale}_offset"
        )
        for scale in _CLASS_COLUMNS
    }
    predictions = materialize(
        model.predict(features_df.filter("role <> 'train'"))
        .withColumns(predicted_classes)
        .select(*passthrough_cols, "role", *predicted_classes, *target_cols)
    )

    error_exprs = [
        f"""struct('{scale}' AS class_scale, count(*) AS test_count,
        avg(abs(ascii(predicted_{scale}) - ascii('{BASELINE_ENERGY_CLASS}') - {scale}_offset)) AS model_error,
        avg(abs({median}D - {scale}_offset)) AS baseline_error)"""
        for scale, median in zip(_CLASS_COLUMNS, medians, strict=True)
    ]
    report = predictions.filter("role = 'test'").selectExpr(
        f"inline(array({', '.join(error_exprs)}))"
    )
    output_warehouse.replace_all(
        {**model.tables(model_name), f"{model_name}_errors": report}
    )
    return predictions.drop(*target_cols)


def estimate_ad_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_until: str = "2025-01-01",
    outlier_log_ratio: float = OUTLIER_LOG_RATIO,
) -> DataFrame:
    """Train a valuation model on ads published before `train_until` and estimate the price or rent of later ones.

    The model adjusts a baseline: area times the median price per square metre for the building and transaction type.
    Training outliers are kept, but their log ratio to the baseline is clipped to +/- `outlier_log_ratio`.
    The median absolute log errors of the model and the baseline are written to ``price_model_errors``.
    """
    warehouse = Warehouse(spark, data_dir)
    group_keys = ["is_rental", "building_type"]
    homes = read_priced_homes(warehouse).withColumn(
        "is_early", col("publication_date") < moment(train_until)
    )
    medians = as_lookup(
        exact_quantiles(
            homes.filter("is_early"), group_keys, "unit_price", median_unit_price=MEDIAN
        )
    )
    features = {
        "years": expr(
            f"least(greatest(datediff(publication_date, DATE '{train_until}') / 365.25D, -10), 2)"
        ),
        **{
            f"{scale}_offset": zeroifnull(energy_class_score(column) - _MIDDLE_SCORE)
            for scale, column in _CLASS_COLUMNS.items()
        },
    }
    features_df = (
        with_home_features(homes, warehouse)
        .join(medians, group_keys, "left")
        .withColumns(
            {
                **features,
                "log_baseline": expr(
                    f"coalesce(ln(median_unit_price), ln({TYPICAL_UNIT_PRICE}))"
                ),
            }
        )
        .withColumn("premium", log_unit_price() - col("log_baseline"))
    )
    clipped_premium = least(
        greatest("premium", lit(-outlier_log_ratio)), lit(outlier_log_ratio)
    )
    train_df = features_df.filter("is_early").withColumn("premium", clipped_premium)
    model = PlaceModel.fit(train_df, [*HOME_FEATURES, *features], ["premium"])
    estimates = materialize(
        model.predict(features_df.filter("NOT is_early")).selectExpr(
            "ad_id",
            "is_rental",
            "price",
            "exp(least(greatest(ln(area) + log_baseline + fitted_premium, -700), 700)) AS estimated_price",
            "abs(premium - fitted_premium) AS model_error",
            "abs(premium) AS baseline_error",
        )
    )
    error_cols = ["model_error", "baseline_error"]
    median_error_exprs = [
        f"percentile_approx({name}, 0.5) AS {name}" for name in error_cols
    ]
    report = estimates.selectExpr("count(*) AS test_count", *median_error_exprs)
    Warehouse.for_output(spark, output_dir).replace_all(
        {**model.tables("price_model"), "price_model_errors": report}
    )
    return estimates.drop(*error_cols)
