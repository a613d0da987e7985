"""Regression with hierarchical location effects, used to predict energy classes and prices.

A ridge regression is fitted first. Its residuals are then averaged by department, city and dwelling in turn,
with stronger shrinkage toward zero for smaller groups. Because the levels are nested, a single rollup of the
residuals provides all the required statistics. Locations not seen in training have zero effect.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, struct, xxhash64

from dwellflow.functions.codes import APARTMENT, coalesce_unknown, zero_pad_code
from dwellflow.functions.measures import INFINITY
from dwellflow.operators.least_squares import compute_gram_matrices, ridge_coefficients
from dwellflow.operators.lineage import measure, estimate_total_bytes
from dwellflow.operators.sizing import broadcast_if_fits
from dwellflow.plans.geography.places import with_city_columns
from dwellflow.session import create_local_df
from dwellflow.sources.schemas import CITY_TABLE
from dwellflow.sources.warehouse import Warehouse


class PlaceLevel(NamedTuple):
    """A location key column and its shrinkage, the row count at which a group's mean residual gets 50% weight."""

    column: str
    shrinkage: float


# Ordered from coarsest to finest; each level is nested within the previous one.
PLACE_LEVELS = (
    PlaceLevel("department_code", 15.0),
    PlaceLevel("city_insee_code", 3.0),
    PlaceLevel("dwelling", 0.5),
)
RIDGE_PENALTY = 1.0

# Home features, scaled around zero. Missing or invalid values are imputed as zero.
HOME_FEATURES = {
    "is_apartment": f"double(building_type = {APARTMENT})",
    "is_let": "double(is_rental)",
    "log_area": f"if(area > 0 AND area < {INFINITY}, ln(least(greatest(area, 10), 1000) / 75), 0)",
    "extra_rooms": "if(rooms_count BETWEEN 1 AND 15, rooms_count - 3.5D, 0)",
    "log_population": "if(population > 0, ln(population / 5000), 0)",
}


def with_home_features(homes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``HOME_FEATURES`` and ``PLACE_LEVELS`` columns."""
    cities = warehouse.read(CITY_TABLE).withColumn(
        "department_code", zero_pad_code("department_insee_code")
    )
    return with_city_columns(
        homes, cities, "department_code", "population"
    ).withColumns(
        {
            "department_code": coalesce_unknown("department_code"),
            "dwelling": xxhash64(
                "city_insee_code",
                "building_type",
                "area",
                "rooms_count",
                "latitude",
                "longitude",
            ),
            **{name: expr(sql) for name, sql in HOME_FEATURES.items()},
        }
    )


@dataclass(frozen=True)
class PlaceModel:
    """A fitted regression model with location effects.

    Attributes:
        coefficients: linear coefficients, keyed by target and term.
        places: ``row_count`` and residual sums per location; ``depth`` is the level's index in ``PLACE_LEVELS``.
        place_bytes: estimated size of ``places`` at each depth, used to decide whether to broadcast that level.
    """

    coefficients: Mapping[str, Mapping[str, float]]
    places: DataFrame
    place_bytes: Sequence[int]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], targets: Sequence[str]
    ) -> Self:
        """Fit all `targets` together in two passes over the data. Targets must be non-null."""
        solution = ridge_coefficients(
            compute_gram_matrices(train_df, [*features, *targets])[()],
            len(targets),
            RIDGE_PENALTY,
        )
        # Round off floating-point noise from the summation order across tasks so that reruns are reproducible.
        coefficients = {
            target: dict(
                zip(["intercept", *features], weights.round(9).tolist(), strict=True)
            )
            for target, weights in zip(targets, solution.T, strict=True)
        }
        columns = [level.column for level in PLACE_LEVELS]
        places = train_df.groupingSets(
            [columns[: depth + 1] for depth in range(len(columns))], *columns
        ).agg(
            expr(f"{len(columns) - 1} - bit_count(grouping_id()) AS depth"),
            count("*").alias("row_count"),
            *[
                expr(
                    f"sum({name} - ({_linear_predictor_sql(coefficients[name])})) AS residual_{name}"
                )
                for name in targets
            ],
        )
        return cls._measured(coefficients, places)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Self:
        """Load the model whose ``tables`` were saved under `name`."""
        coefficients: dict[str, dict[str, float]] = {}
        for target, term, weight in warehouse.read(f"{name}_coefficients").collect():
            coefficients.setdefault(target, {})[term] = weight
        return cls._measured(coefficients, warehouse.read(f"{name}_places"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``fitted_<target>`` prediction column for each target."""
        effects_df = df.withColumns(
            {f"effect_{target}": lit(0.0) for target in self.coefficients}
        )
        for depth, (column, shrinkage) in enumerate(PLACE_LEVELS):
            stats = struct(
                "row_count", *[f"residual_{target}" for target in self.coefficients]
            )
            level_df = self.places.filter(f"depth = {depth}").select(
                column, stats.alias("place")
            )
            effects = {
                f"effect_{target}": _refined_effect(target, shrinkage)
                for target in self.coefficients
            }
            effects_df = effects_df.join(
                broadcast_if_fits(level_df, self.place_bytes[depth]), column, "left"
            )
            effects_df = effects_df.withColumns(effects).drop("place")
        prediction_exprs = [
            f"{_linear_predictor_sql(terms)} + effect_{name} AS fitted_{name}"
            for name, terms in self.coefficients.items()
        ]
        return effects_df.selectExpr(*df.columns, *prediction_exprs)

    def tables(self, name: str) -> dict[str, DataFrame]:
        """Serialise the model to DataFrames keyed by output table name."""
        weights = [
            (target, *entry)
            for target, terms in self.coefficients.items()
            for entry in terms.items()
        ]
        coefficients = create_local_df(
            self.places.sparkSession,
            weights,
            "target string, term string, coefficient double",
        )
        return {
            f"{name}_coefficients": coefficients.coalesce(1),
            f"{name}_places": self.places,
        }

    @classmethod
    def _measured(
        cls, coefficients: Mapping[str, Mapping[str, float]], places: DataFrame
    ) -> Self:
        sizes_sql = ", ".join(
            estimate_total_bytes(places, f"depth = {depth}")
            for depth in range(len(PLACE_LEVELS))
        )
        materialized_places, metrics = measure(places, sizes=f"array({sizes_sql})")
        return cls(coefficients, materialized_places, metrics["sizes"])


def _linear_predictor_sql(coefficients: Mapping[str, float]) -> str:
    return " + ".join(
        f"{weight!r}D * {1 if term == 'intercept' else term}"
        for term, weight in coefficients.items()
    )


def _refined_effect(target: str, shrinkage: float) -> Column:
    """Return the cumulative effect of the parent levels plus this level's shrunken mean of the remaining residuals."""
    residual_sql = f"place.residual_{target} - place.row_count * effect_{target}"
    return expr(
        f"effect_{target} + coalesce(({residual_sql}) / (place.row_count + {shrinkage}D), 0)"
    )
