"""Geospatial coordinates, distances and indexing.

Neighbour searches convert points to 3D Cartesian coordinates and bucket them into cubes. Unlike a
latitude/longitude grid, cubes need no special handling at the poles or the antimeridian.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
_AXES = ("x", "y", "z")


def is_placed() -> Column:
    """Check that the coordinates are in range and not the (0, 0) sentinel for an unknown location; never null."""
    return expr(
        """latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0)"""
    )


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return the latitude/longitude grid indices ``cell_y`` and ``cell_x`` for rows with valid coordinates."""
    return {
        "cell_y": expr(f"CAST(floor(latitude * {cells_per_degree}) AS int)"),
        "cell_x": expr(f"CAST(floor(longitude * {cells_per_degree}) AS int)"),
    }


def point() -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return expr(
        f"""struct({xy_radius} * cos(radians(longitude)) AS x, {xy_radius} * sin(radians(longitude)) AS y,
        {EARTH_RADIUS_M} * sin(radians(latitude)) AS z)"""
    )


def _chord_length_sql(left: str, right: str) -> str:
    deltas = [f"({left}.{axis} - {right}.{axis})" for axis in _AXES]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def chord_distance_m(left: str, right: str) -> Column:
    """Return the Euclidean distance in metres between two points, a cheap lower bound on great-circle distance."""
    return expr(_chord_length_sql(left, right))


def distance_m(left: str, right: str) -> Column:
    """Return the great-circle distance in metres between two points; null if either point is null."""
    half_chord = f"{_chord_length_sql(left, right)} / {2 * EARTH_RADIUS_M}"
    return expr(f"{2 * EARTH_RADIUS_M} * nanvl(asin({half_chord}), pi() / 2)")


def cube(point_col: str, edge_m: str | float) -> Column:
    """Return the grid index of the cube with edge length `edge_m` that contains the point."""
    return expr(
        f"struct({', '.join(f'CAST(floor({point_col}.{axis} / {edge_m}) AS int) AS {axis}' for axis in _AXES)})"
    )


def explode_nearby_cubes(
    df: DataFrame, point_col: str, radius_m: str | float, edge_m: str | float
) -> DataFrame:
    """Explode each row into one row per ``cube`` of edge length `edge_m` within `radius_m` of its point."""
    exploded_df, squared_distances = df, []
    for axis in _AXES:
        min_index, max_index = (
            f"int(floor(({point_col}.{axis} {sign} {radius_m}) / {edge_m}))"
            for sign in "-+"
        )
        exploded_df = exploded_df.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS _{axis}"
        )
        axis_distance = f"greatest(abs((_{axis} + 0.5D) * {edge_m} - {point_col}.{axis}) - {edge_m} / 2, 0)"
        squared_distances.append(f"{axis_distance} * {axis_distance}")
    nearby_df = exploded_df.filter(
        f"sqrt({' + '.join(squared_distances)}) <= {radius_m}"
    )
    return nearby_df.selectExpr(
        *df.columns,
        f"struct({', '.join(f'_{axis} AS {axis}' for axis in _AXES)}) AS cube",
    )


def with_z_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a Z-order (Morton) index, which approximately preserves spatial locality. Requires valid coordinates."""
    axes = {"_row": "latitude + 90", "_column": "longitude + 180"}
    bits_df = df.withColumns(
        {axis: expr(f"floor(({degrees}) * 1e6)") for axis, degrees in axes.items()}
    )
    for shift in (16, 8, 4, 2, 1):
        # Spread the bits until they alternate with zeros, so the two axes can be interleaved.
        mask = (2**64 - 1) // (2**shift + 1)
        bits_df = bits_df.withColumns(
            {
                axis: expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}")
                for axis in axes
            }
        )
    return bits_df.selectExpr(
        *df.columns, f"_row | shiftleft(_column, 1) AS {output_col}"
    )
