"""Validate a table's update, delete and rekey requests as if they were applied sequentially.

``requests`` has ``change_id``, which defines the order, the target ``id`` and an ``action``:

- ``update`` modifies the target, unless the request is not ``complete``;
- ``delete`` removes it, unless a referencing row blocks the delete;
- ``rekey`` changes its key to ``new_id``, unless that id is already in use;
- ``delete_part`` removes the referencing row identified by the id and ``part``.

``references`` has one row per row that references an ``id``, with whether it ``blocks`` a delete,
its ``part`` if requests can remove it, and ``gone_at``: the request on another table that removed it.

Validation adds ``status``, and ``origin``: the target's id before the first request.

Ids that no rekey affects are resolved with aggregations, however many requests target them. Rekeys
link ids into connected components, and each component is replayed in order.
"""

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from slopeledger.functions.rules import first_matching_label
from slopeledger.operators.graph import connected_components
from slopeledger.operators.grouping import skew_join, union_all
from slopeledger.sources.scratch import materialize, materialize_all

APPLIED = "applied"

_NEVER = 2**63 - 1


def is_applied(action: str) -> Column:
    return (col("status") == APPLIED) & (col("action") == action)


def holders(keys: DataFrame, references: DataFrame) -> DataFrame:
    """Return ``stored``, ``blocked_until`` and ``referred_until`` for each ``id`` in use."""
    active_until = when(isnull("stored"), coalesce("gone_at", lit(_NEVER)))
    return (
        union_all([keys.withColumn("stored", lit(True)), references])
        .groupBy("id")
        .agg(
            (count("stored") > 0).alias("stored"),
            F.max(when(col("blocks"), active_until)).alias("blocked_until"),
            F.max(active_until).alias("referred_until"),
        )
    )


def validate_unordered_requests(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Validate updates and deletes of ids that are never rekeyed, given their ``holders``."""
    is_delete = col("action") == "delete"
    is_blocked = (col("change_id") <= col("blocked_until")).eqNullSafe(True)
    target_states = (
        skew_join(requests, targets.filter("stored"), "id")
        .groupBy("id", "stored", "blocked_until")
        .agg(F.min(when(is_delete & ~is_blocked, col("change_id"))).alias("deleted_at"))
    )
    status = first_matching_label(
        {
            "not_found": isnull("stored") | (col("change_id") > col("deleted_at")),
            "missing": ~col("complete"),
            "blocked": is_delete & is_blocked,
        },
        APPLIED,
    )
    return skew_join(requests, target_states, "id", "left").select(
        *requests.columns, status.alias("status"), col("id").alias("origin")
    )


def validate_ordered_requests(
    requests: DataFrame, keys: DataFrame, references: DataFrame
) -> DataFrame:
    """Validate requests of all four actions for a table with integer ``keys``."""
    requests = materialize(_flag_known_outcomes(requests, holders(keys, references)))
    rekeys = requests.filter("action = 'rekey' AND NOT vacated AND NOT filled")
    components = connected_components(
        rekeys.select("id", "new_id").toDF("a", "b").distinct()
    )
    components = components.toDF("id", "component")

    # Parts are tracked as mutable state during a replay. Elsewhere their removal is precomputed.
    parts = references.filter(isnotnull("part"))
    other_refs = references.filter(isnull("part"))
    pending = skew_join(requests.filter("NOT vacated"), components, "id", "left")
    independent = pending.filter(isnull("component")).drop("component")
    partial_results = materialize_all(
        replayed=_replay(
            union_all(
                [
                    holders(keys, other_refs).join(components, "id"),
                    parts.select("id", "part").join(components, "id"),
                    pending.dropna(subset="component"),
                ]
            )
        ),
        removals=_validate_part_requests(
            independent.filter("action = 'delete_part'"), parts
        ),
    )
    deleted_parts = partial_results["removals"].filter(is_applied("delete_part"))
    parts = parts.drop("gone_at").join(
        deleted_parts.select("id", "part", col("change_id").alias("gone_at")),
        ["id", "part"],
        "left",
    )
    independent_results = validate_unordered_requests(
        independent.filter("action != 'delete_part'"),
        holders(keys, parts.unionByName(other_refs)),
    )
    # A rekey is outside every component only if its new id is already known to be in use.
    status = when(is_applied("rekey"), "taken").otherwise(col("status"))
    results = [
        *partial_results.values(),
        independent_results.withColumn("status", status),
        requests.filter("vacated").withColumn("status", lit("not_found")),
    ]
    columns = requests.drop("vacated", "filled").columns
    return materialize(union_all(results).select(*columns, "status", "origin"))


def _flag_known_outcomes(requests: DataFrame, ids_in_use: DataFrame) -> DataFrame:
    """Flag requests whose id is provably ``vacated``, or new id provably ``filled``, when they run.

    This prevents a hot source or destination id from linking all its requests into one component.
    """
    rekeys = requests.filter("action = 'rekey'")
    agg_specs = product(("min", "max"), ("exit", "entry"))
    id_stats = (
        requests.filter("action IN ('rekey', 'delete')")
        .withColumn("new_id", when(col("action") == "rekey", col("new_id")))
        .selectExpr(
            "stack(2, id, change_id, NULL, new_id, NULL, change_id) AS (id, exit, entry)"
        )
        .groupBy("id")
        .agg(
            *(
                expr(f"{func}({column}) AS {func}_{column}")
                for func, column in agg_specs
            )
        )
        .join(ids_in_use, "id", "left")
    )
    id_stats = materialize(id_stats.select("id", struct("*")))
    rekeys_with_stats = skew_join(
        skew_join(rekeys, id_stats.toDF("id", "old"), "id"),
        id_stats.toDF("new_id", "new"),
        "new_id",
    )
    # The first rekey to an unused id cannot be rejected, and no later request reuses the old id.
    vacates_old_id = expr(
        "new.stored IS NULL AND change_id = new.min_entry AND old.stored IS NOT FALSE"
        " AND (change_id < old.max_entry) IS NOT TRUE"
    )
    # After a stored row's first rekey the new id is in use, and no later request frees it.
    fills_new_id = expr(
        "old.stored AND change_id = old.min_exit AND new.stored IS NOT FALSE"
        " AND (change_id < new.max_exit) IS NOT TRUE"
    )
    known_outcomes = materialize(
        rekeys_with_stats.filter(vacates_old_id | fills_new_id).select(
            "id",
            "new_id",
            "change_id",
            vacates_old_id.alias("vacated"),
            fills_new_id.alias("filled"),
        )
    )
    flagged_df = requests
    for flag, key in (("vacated", "id"), ("filled", "new_id")):
        first_changes = (
            known_outcomes.filter(flag).groupBy(key).agg(F.min("change_id").alias(flag))
        )
        is_later = (col("change_id") > col(flag)).eqNullSafe(True)
        flagged_df = skew_join(flagged_df, first_changes, key, "left").withColumn(
            flag, is_later
        )
    return flagged_df


def _validate_part_requests(requests: DataFrame, parts: DataFrame) -> DataFrame:
    """Mark the first delete of each existing part as applied, and all others as ``not_found``."""
    first_requests = requests.groupBy("id", "part").agg(
        F.min("change_id").alias("change_id")
    )
    applied_df = first_requests.join(parts, ["id", "part"], "left_semi").select(
        "change_id", lit(APPLIED).alias("status"), col("id").alias("origin")
    )
    return requests.join(applied_df, "change_id", "left").fillna("not_found", "status")


def _replay(rows: DataFrame) -> DataFrame:
    """Replay each component's requests in order, after loading state from rows with no action."""

    def apply_request(request: dict, state_by_id: dict) -> tuple[str, int | None]:
        change_id = request["change_id"]
        action = request["action"]
        target = state_by_id.get(request["id"])

        def is_referenced(state: dict, until_col: str) -> bool:
            return (
                bool(state["parts"])
                or state.get(until_col) is not None
                and change_id <= state[until_col]
            )

        if action == "delete_part" and target and request["part"] in target["parts"]:
            target["parts"].remove(request["part"])
        elif action == "delete_part" or not target or not target.get("stored"):
            return "not_found", None
        elif not request["complete"]:
            return "missing", None
        elif action == "delete":
            if is_referenced(target, "blocked_until"):
                return "blocked", None
            del state_by_id[request["id"]]
        elif action == "rekey":
            destination = state_by_id.get(request["new_id"], {"parts": ()})
            if (
                request["filled"]
                or destination.get("stored")
                or is_referenced(destination, "referred_until")
            ):
                return "taken", None
            state_by_id[request["new_id"]] = state_by_id.pop(request["id"])
        return APPLIED, target["id"]

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component = None
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                if row["component"] != component:
                    component, state_by_id = row["component"], {}
                if row["action"] is not None:
                    row["status"], row["origin"] = apply_request(row, state_by_id)
                    results.append(row)
                    continue
                state = state_by_id.setdefault(
                    row["id"], {"id": row["id"], "parts": set()}
                )
                if row["part"] is None:
                    state.update(row)
                else:
                    state["parts"].add(row["part"])
            yield pa.RecordBatch.from_pylist(results, batch.schema)

    sorted_df = (
        rows.withColumns(
            {"status": lit(None).cast("string"), "origin": lit(None).cast("long")}
        )
        .repartition("component")
        .sortWithinPartitions("component", "change_id")
    )
    return sorted_df.mapInArrow(replay_partition, sorted_df.schema)
