"""Record linkage between register sales and listings of the same property.

Pairs with precise coordinates on both sides are matched deterministically. They also provide labels for a
logistic regression on non-coordinate features, which scores the pairs where either side has no coordinates
or only those of its city centre.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exp, expr, lit, struct, when

from dwellflow.functions.codes import sale_home_type
from dwellflow.functions.measures import is_priced_home
from dwellflow.functions.sphere import is_placed
from dwellflow.functions.times import DAY, seconds_between
from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.message_rules import ACCEPTED, LISTING, SALE, validate_messages
from dwellflow.operators.ordering import OrderedGroups, nearest
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.geography.places import with_city_columns
from dwellflow.session import create_local_df
from dwellflow.sources.schemas import CITY_TABLE
from dwellflow.sources.topics import read_messages
from dwellflow.sources.warehouse import Warehouse

MATCH_THRESHOLD = 0.5
# With fewer positive or negative training examples than this, the prior dominates and link_basis is "prior".
MIN_TRAINING_EXAMPLES = 10

_FEATURES = ["price_gap", "area_gap", "days_before", "log_market_size"]
# Synthetic positive and negative pairs added to the training data as a prior.
_PRIOR_PAIRS = [
    (1.0, 0.01, 0.0, 10.0, 0.0),
    (1.0, 0.04, 0.0, 40.0, 2.0),
    (1.0, 0.02, 1.0, 20.0, 0.0),
    (0.0, 0.20, 0.0, 15.0, 0.0),
    (0.0, 0.10, 1.0, 40.0, 1.0),
    (0.0, 0.06, 0.0, 50.0, 6.0),
]
# Price bucket width on the natural log scale.
_PRICE_STEP = 0.01
_MARKET_KEY = ["city_insee_code", "building_type", "rooms_count"]
_LOCATION_KEY = ["city_insee_code", "building_type", "spot"]
_IS_HELD_OUT = "pmod(xxhash64('held out', sale.spot), 5) = 0"


@dataclass(frozen=True)
class LinkLimits:
    """Matching tolerances between a listing and a sale: days before the sale, square metres and log price ratio."""

    max_days: float = 90.0
    max_area_gap: int = 1
    max_log_price_gap: float = 0.25


def link_listings_to_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limits: LinkLimits = LinkLimits(),
) -> DataFrame:
    """Link each register sale to an earlier listing of the same property to get its actual energy and emission classes.

    Returns one row per linked sale. ``link_basis`` is ``same_spot``, ``learned``, or ``prior`` if training data was
    insufficient. Also writes the model coefficients and an evaluation on holdout sales with their coordinates
    masked: precision, recall and the number of those sales excluded by `limits`.
    """
    target = Warehouse.for_output(spark, output_dir)
    homes = _read_sales_and_listings(Warehouse(spark, data_dir))
    sales = homes.filter(f"route = '{SALE}'")
    listings = homes.filter(f"route = '{LISTING}'")

    location_candidates = _candidates(
        sales, listings, _LOCATION_KEY, limits, log_discount=0.0
    )
    exact_matches, metrics = measure(
        _select_best_match_per_sale(
            location_candidates.selectExpr("*", "1D AS match_probability")
        ),
        log_discount="coalesce(avg(ln(sale.price / listing.price)), 0)",
    )
    # Block listings with and without precise coordinates separately: the former for training, the latter for inference.
    market_sizes = listings.groupBy(*_MARKET_KEY).agg(
        expr("ln(count(*)) AS log_market_size")
    )
    candidates = _candidates(
        sales.selectExpr("*", "explode(array(true, false)) AS has_spot"),
        listings.selectExpr("*", "spot IS NOT NULL AS has_spot"),
        [*_MARKET_KEY, "has_spot"],
        limits,
        round(metrics["log_discount"], 4),
    )
    candidates, metrics = measure(
        candidates.join(as_lookup(market_sizes), _MARKET_KEY).selectExpr(
            "*", "double(sale.spot = listing.spot) AS label"
        ),
        examples=f"least(count_if(label = 1 AND NOT {_IS_HELD_OUT}), count_if(label = 0 AND NOT {_IS_HELD_OUT}))",
    )

    weights = _train_match_model(
        candidates.filter(f"label IS NOT NULL AND NOT {_IS_HELD_OUT}")
    )
    scored = candidates.withColumn("match_probability", _match_probability(weights))
    likely_matches = scored.filter(f"match_probability >= {MATCH_THRESHOLD}")
    model_matches = _select_best_match_per_sale(
        likely_matches.filter("label IS NULL")
    ).join(exact_matches, "sale", "left_anti")
    basis = lit("learned" if metrics["examples"] >= MIN_TRAINING_EXAMPLES else "prior")
    links = exact_matches.selectExpr("*", "'same_spot' AS link_basis").unionByName(
        model_matches.withColumn("link_basis", basis)
    )
    tables = {
        "link_model_coefficients": create_local_df(
            spark, weights.items(), "term string, coefficient double"
        ),
        "link_model_errors": _evaluate_holdout(
            likely_matches,
            exact_matches,
            _find_previously_listed_sales(sales, listings),
        ),
    }
    tables["listing_sale_links"] = links.selectExpr(
        "sale.partition_id AS sale_partition_id",
        "sale.msg_offset AS sale_offset",
        "listing.topic AS listing_topic",
        "listing.partition_id AS listing_partition_id",
        "listing.msg_offset AS listing_offset",
        "sale.city_insee_code",
        "link_basis",
        "match_probability",
        "sale.price / listing.price AS sold_to_asked",
        "listing.energy_consumption",
        "listing.ges",
    )
    return target.replace_all(tables)["listing_sale_links"]


def _read_sales_and_listings(warehouse: Warehouse) -> DataFrame:
    """Read accepted home sales and for-sale listings into one schema. ``spot`` is null without precise coordinates."""
    home_type = when(col("route") == SALE, sale_home_type("building_type")).otherwise(
        col("building_type")
    )
    messages = validate_messages(read_messages(warehouse)).filter(
        f"verdict = '{ACCEPTED}' AND (route = '{SALE}' OR NOT is_rent)"
    )
    city_centre = "struct(latitude, longitude) AS centre"
    enriched = with_city_columns(
        messages.filter(is_priced_home()), warehouse.read(CITY_TABLE), city_centre
    )
    coordinates = struct("latitude", "longitude")
    return materialize(
        enriched.withColumns(
            {
                "building_type": home_type,
                "spot": when(
                    is_placed() & ~coordinates.eqNullSafe(col("centre")), coordinates
                ),
            }
        ).selectExpr(
            "route",
            *_MARKET_KEY,
            "spot",
            f"floor(ln(price) / {_PRICE_STEP}D) AS price_step",
            "rint(area) AS area_step",
            """struct(topic, partition_id, msg_offset, sent_at, city_insee_code, spot, price, energy_consumption, ges)
            AS home""",
        )
    )


def _candidates(
    sales: DataFrame,
    listings: DataFrame,
    join_key: list[str],
    limits: LinkLimits,
    log_discount: float,
) -> DataFrame:
    """Pair each sale with the latest listing sent at or before it in each block within `limits` (an as-of join).

    A block holds the listings that match the sale on `join_key` and share a rounded area and price bucket.
    They are treated as differing only in time, so one candidate represents the block regardless of its size.
    """
    area_key = [*join_key, "area_step"]
    blocking_key = [*join_key, "area_step", "price_step"]
    keyed_listings = listings.dropna(subset=join_key).selectExpr(
        *blocking_key, "home.sent_at", "home AS listing"
    )
    price_buckets = keyed_listings.groupBy(*area_key).agg(
        collect_set("price_step").alias("price_steps")
    )
    within_price_limit = (
        f"abs(step - price_step) <= {limits.max_log_price_gap / _PRICE_STEP}D"
    )
    sale_probes = (
        sales.selectExpr(
            "*",
            f"explode(sequence(-{limits.max_area_gap}, {limits.max_area_gap})) AS area_shift",
        )
        .withColumn("area_step", col("area_step") + col("area_shift"))
        .join(price_buckets, area_key)
        .withColumn(
            "price_step",
            expr(f"explode(filter(price_steps, step -> {within_price_limit}))"),
        )
        .selectExpr(
            *blocking_key, "home.sent_at", "abs(area_shift) AS area_gap", "home AS sale"
        )
    )
    events = sale_probes.unionByName(
        keyed_listings, allowMissingColumns=True
    ).selectExpr(
        "*", "sale IS NOT NULL AS is_sale", "xxhash64(sale, listing) AS tie_break"
    )
    return (
        OrderedGroups.of(events, blocking_key, ["sent_at", "is_sale", "tie_break"])
        .scan(before={"latest": nearest("listing")})
        .rows.filter("is_sale")
        .selectExpr(*join_key, "sale", "latest AS listing", "area_gap")
        .withColumn(
            "days_before", seconds_between("listing.sent_at", "sale.sent_at") / DAY
        )
        .filter(col("days_before") <= limits.max_days)
        .withColumn(
            "price_gap", F.abs(expr("ln(sale.price / listing.price)") - log_discount)
        )
    )


def _select_best_match_per_sale(candidates: DataFrame) -> DataFrame:
    ranking_key = (
        "struct(match_probability, -area_gap, -price_gap, -days_before, listing)"
    )
    best_matches = candidates.groupBy("sale").agg(expr(f"max({ranking_key}) AS best"))
    return best_matches.select("sale", "best.listing", "best.match_probability")


def _train_match_model(examples: DataFrame) -> dict[str, float]:
    prior = create_local_df(
        examples.sparkSession,
        _PRIOR_PAIRS,
        " double, ".join(["label", *_FEATURES]) + " double",
    )
    examples = examples.select(*prior.columns).union(prior.coalesce(1))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(vectors)
    return {
        "intercept": model.intercept,
        **dict(zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    }


def _match_probability(weights: dict[str, float]) -> Column:
    log_odds = sum(
        (col(name) * weights[name] for name in _FEATURES), lit(weights["intercept"])
    )
    return 1 / (1 + exp(-log_odds))


def _find_previously_listed_sales(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return sales with an earlier listing at the same precise location, ignoring the matching tolerances."""
    first_listings = listings.groupBy(*_LOCATION_KEY).agg(
        F.min("home.sent_at").alias("first_listed_at")
    )
    return (
        sales.join(first_listings, _LOCATION_KEY)
        .filter("first_listed_at <= home.sent_at")
        .selectExpr("home AS sale")
    )


def _evaluate_holdout(
    likely_matches: DataFrame, exact_matches: DataFrame, linkable_sales: DataFrame
) -> DataFrame:
    """Compute the model's precision and recall on holdout sales, using coordinate matches as ground truth."""
    predictions = _select_best_match_per_sale(
        likely_matches.filter(f"label IS NOT NULL AND {_IS_HELD_OUT}")
    )
    events = (
        predictions.selectExpr(
            "if(sale.spot = listing.spot, 'right', 'wrong') AS event"
        )
        .union(exact_matches.filter(_IS_HELD_OUT).selectExpr("'within limits'"))
        .union(linkable_sales.filter(_IS_HELD_OUT).selectExpr("'linkable'"))
    )
    event_types = ("right", "wrong", "within limits", "linkable")
    true_positives, false_positives, within_limits, test_count = (
        f"count_if(event = '{event_type}')" for event_type in event_types
    )
    return events.selectExpr(
        f"{test_count} AS test_count",
        f"{test_count} - {within_limits} AS beyond_limits_count",
        f"try_divide({true_positives}, {true_positives} + {false_positives}) AS link_precision",
        f"try_divide({true_positives}, {test_count}) AS link_recall",
    )
