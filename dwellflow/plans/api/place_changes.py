"""Replay create, update and delete requests on places while enforcing unique codes.

Whether a request succeeds depends only on whether its codes exist at that time, and most requests leave a known
state regardless of their outcome: the code exists after a create and does not after a delete. Each request therefore
only needs the latest preceding one on its code. The exception is an update that changes the code. These renames are
resolved first, in time-ordered slices that bound the task size however long the rename chains are.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.ordering import OrderedGroups, nearest, with_row_number
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.api.validation import (
    REQUEST_ORDER,
    DONE,
    INVALID,
    KEY_CLASH,
    NOT_FOUND,
    OUTCOME_COLUMNS,
    PLACES,
    validate_requests,
)
from dwellflow.plans.geography.places import LEVELS, PLACE_COLUMNS, read_places
from dwellflow.session import ship_library
from dwellflow.sources.journal import Journal
from dwellflow.sources.schemas import REQUEST_TABLE
from dwellflow.sources.warehouse import Warehouse

PLACE_OUTCOME_TABLE = "geography_call_outcomes"
PLACE_TABLES = tuple(level.table for level in LEVELS)
SLICE_RENAMES = 200_000

_CODE = ["resource_name", "geo_code"]
_ORDER = ["received_at", "request_id"]

# One event per code that a valid request references: its role and, if known, whether the code exists afterwards.
_TOUCHES = """inline(CASE
    WHEN http_method = 'POST' THEN array(struct(new_code AS geo_code, 'take' AS role, true AS exists_after))
    WHEN http_method = 'DELETE' THEN array(struct(geo_code, 'leave' AS role, false AS exists_after))
    WHEN http_method = 'GET' OR geo_code = new_code THEN array(struct(geo_code, 'keep' AS role, NULL AS exists_after))
    ELSE array(struct(geo_code, 'from' AS role, NULL AS exists_after),
               struct(new_code AS geo_code, 'to' AS role, NULL AS exists_after)) END)"""
_IS_RENAME = "role IN ('from', 'to')"


def apply_geography_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new create, update and delete requests to regions, departments and cities as if run sequentially.

    Changes do not cascade and foreign keys are not checked. ``geography_call_outcomes`` records each request's outcome.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir).starting_from(
        source, *PLACE_TABLES, PLACE_OUTCOME_TABLE
    )
    apply_place_requests(target, source.read(REQUEST_TABLE))
    return read_places(target).drop("geo_level")


def apply_place_requests(
    store: Warehouse, requests: DataFrame, with_reads: bool = False
) -> None:
    """Apply unprocessed write requests; `with_reads` also answers single-place reads as of their request time."""
    journal = Journal(
        store,
        PLACE_OUTCOME_TABLE,
        ["request_id"],
        partial(_carry_out, store),
        PLACE_TABLES[-1],
    )
    pending = journal.unseen(requests.filter(col("resource_name").isin(*PLACES)))
    batch, metrics = validate_requests(
        pending,
        PLACES,
        f"{with_reads} AND http_method = 'GET' AND geo_code IS NOT NULL",
    )
    if not metrics["rows"] and store.has(PLACE_OUTCOME_TABLE):
        return
    batch = batch.selectExpr(
        "*",
        "name AS place_name",
        "coalesce(city_insee_code, department_insee_code, region_insee_code) AS new_code",
        """CASE resource_name WHEN 'cities' THEN department_insee_code WHEN 'departments' THEN region_insee_code
        END AS parent_code""",
    )
    stored = read_places(store)
    new_place = f"struct(new_code AS geo_code, {', '.join(list(PLACE_COLUMNS)[1:])})"
    result = f"if(outcome = '{DONE}' AND http_method IN ('POST', 'PUT'), {new_place}, NULL) AS result"
    outcomes = _with_outcomes(stored, batch).selectExpr(
        *OUTCOME_COLUMNS, "geo_code", result
    )
    journal.record(
        _with_read_results(stored, materialize(outcomes)) if with_reads else outcomes
    )


def _states(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each code's ``place`` history, with null for removals. Stored places have no timestamp and sort first."""
    successful = outcomes.filter(f"outcome = '{DONE}' AND http_method <> 'GET'")
    upserts = successful.filter("result IS NOT NULL").withColumn(
        "geo_code", col("result.geo_code")
    )
    removals = successful.filter(
        "http_method <> 'POST' AND geo_code IS DISTINCT FROM result.geo_code"
    )
    return (
        upserts.selectExpr(*_CODE, *_ORDER, "result AS place")
        .unionByName(removals.select(*_CODE, *_ORDER), allowMissingColumns=True)
        .unionByName(
            stored.select(*_CODE, struct(*PLACE_COLUMNS).alias("place")),
            allowMissingColumns=True,
        )
    )


def _with_read_results(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    is_read = f"http_method = 'GET' AND outcome = '{DONE}'"
    history = outcomes.filter(is_read).unionByName(
        _states(stored, outcomes), allowMissingColumns=True
    )
    reads = (
        OrderedGroups.of(history, _CODE, _ORDER)
        .scan(before={"result": nearest("place")})
        .rows.filter(is_read)
    )
    return outcomes.filter(f"NOT ({is_read})").unionByName(
        reads.select(*outcomes.columns)
    )


def _carry_out(store: Warehouse, outcomes: DataFrame, label: str) -> None:
    """Overwrite the place tables with their latest state. Idempotent, so an interrupted run is safe to retry."""
    states = _states(read_places(store), outcomes)
    latest = states.groupBy(*_CODE).agg(
        expr(f"max_by(place, {REQUEST_ORDER}) AS place")
    )
    places = materialize(
        latest.filter("place IS NOT NULL").select("resource_name", "place.*")
    )
    tables = {
        level.table: level.from_places(
            places.filter(f"resource_name = '{level.resource}'")
        )
        for level in LEVELS
    }
    store.replace_all(tables, label)


def _with_outcomes(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``outcome`` to validated requests, which must have a target ``geo_code`` and a ``new_code`` column."""
    events = (
        requests.filter("is_valid AND (http_method = 'POST' OR geo_code IS NOT NULL)")
        .selectExpr("resource_name", *_ORDER, _TOUCHES)
        .unionByName(
            stored.selectExpr(*_CODE, "true AS exists_after"), allowMissingColumns=True
        )
    )
    resolved = _resolve_renames(OrderedGroups.of(events, _CODE, _ORDER))
    key_checks = (
        resolved.scan(before={"existed": nearest("exists_after")})
        .rows.filter("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(
            expr(
                "bool_or(role IN ('leave', 'keep', 'from') AND existed) AS has_target"
            ),
            expr("bool_or(role IN ('take', 'to') AND existed) AS is_taken"),
        )
    )
    outcome = f"""CASE WHEN NOT is_valid THEN '{INVALID}'
        WHEN http_method <> 'POST' AND has_target IS NOT TRUE THEN '{NOT_FOUND}'
        WHEN is_taken THEN '{KEY_CLASH}' ELSE '{DONE}' END AS outcome"""
    return requests.join(key_checks, "request_id", "left").selectExpr("*", outcome)


def _resolve_renames(events: OrderedGroups) -> OrderedGroups:
    """Fill in ``exists_after`` for both codes of every successful rename."""
    renames, metrics = measure(
        _build_renames(events), chained="count(coalesce(old.rename_id, new.rename_id))"
    )
    if metrics["chained"]:
        renames = _replay_in_slices(
            renames, is_one_slice=metrics["rows"] <= SLICE_RENAMES
        )
    successful = as_lookup(
        renames.filter("old.existed AND NOT new.existed").selectExpr(
            "request_id", "true AS moved"
        )
    )
    exists_after = expr("if(moved, role = 'to', exists_after)")
    return events.transform(
        lambda df: df.join(successful, "request_id", "left").withColumn(
            "exists_after", exists_after
        )
    )


def _build_renames(events: OrderedGroups) -> DataFrame:
    """Return one row per rename, with its ``old`` and ``new`` code and each code's last known ``existed`` state.

    If another rename has used the code since, the state is provisional; ``rename_id`` and ``role`` identify that event.
    """
    event = f"CASE WHEN role IS DISTINCT FROM 'keep' THEN struct(if({_IS_RENAME}, request_id, NULL) AS id, role) END"
    code_state = """struct(concat_ws('/', resource_name, geo_code) AS code, settled IS TRUE AS existed,
        prior.id AS rename_id, prior.role)"""
    return (
        events.scan(
            before={"prior": nearest(expr(event)), "settled": nearest("exists_after")}
        )
        .rows.filter(_IS_RENAME)
        .groupBy(*_ORDER)
        .agg(
            *[
                expr(f"max(if(role = '{role}', {code_state}, NULL))")
                for role in ("from", "to")
            ]
        )
        .toDF(*_ORDER, "old", "new")
    )


def _replay_in_slices(renames: DataFrame, is_one_slice: bool) -> DataFrame:
    """Resolve provisional ``existed`` values by fixed-point iteration.

    All slices are replayed in parallel from their provisional states, then updated with the results of earlier slices.
    Each iteration resolves at least one more slice. A few iterations are usually enough, since a chain of renames
    quickly converges to the same state regardless of its initial state.
    """
    ship_library(renames.sparkSession)
    renames = with_row_number(renames, [], _ORDER, "turn", 0).selectExpr(
        "*", f"turn DIV {SLICE_RENAMES} AS slice"
    )
    while True:
        replayed = materialize(
            renames.groupBy("slice").applyInArrow(_replay_slice, renames.schema)
        )
        if is_one_slice:
            return replayed
        end_states = replayed.selectExpr(
            "request_id AS earlier_id",
            "stack(2, 'from', old.existed AND new.existed, 'to', old.existed OR new.existed) AS (earlier_role, found)",
        )
        renames = replayed.withColumn("is_revised", lit(False))
        for side in ("old", "new"):
            join_condition = expr(
                f"coalesce({side}.rename_id, request_id) = earlier_id AND {side}.role = earlier_role"
            )
            existed = coalesce("found", f"{side}.existed")
            is_revised = col("is_revised") | (existed != col(f"{side}.existed"))
            updates = {
                side: col(side).withField("existed", existed),
                "is_revised": is_revised,
            }
            renames = (
                renames.join(end_states, join_condition, "left")
                .withColumns(updates)
                .drop(*end_states.columns)
            )
        renames, metrics = measure(renames, revised="count_if(is_revised)")
        if not metrics["revised"]:
            return replayed
        renames = renames.drop("is_revised")


def _replay_slice(renames: pa.Table) -> pa.Table:
    """Replay one slice in order, recording whether each rename's old and new codes existed beforehand."""
    renames = renames.sort_by("turn")
    exists = {}
    states_by_side = {"old": [], "new": []}
    for old, new in zip(
        renames["old"].to_pylist(), renames["new"].to_pylist(), strict=True
    ):
        for side, state in (("old", old), ("new", new)):
            if state["rename_id"] is not None:
                state["existed"] = exists.get(state["code"], state["existed"])
            states_by_side[side].append(state)
        exists[old["code"]], exists[new["code"]] = sorted(
            [old["existed"], new["existed"]]
        )
    for side, states in states_by_side.items():
        renames = renames.set_column(
            renames.schema.get_field_index(side),
            side,
            pa.array(states, renames[side].type),
        )
    return renames
