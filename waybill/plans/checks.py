"""Declarative data quality checks, and the check suite for the star schema.

Each check selects candidate values from a model and defines how they count as failures. A suite
therefore needs one scan per model and one count by value, regardless of the number of checks.
Partial aggregation reduces a skewed value to one row per task before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import LATE_AFTER_MINUTES
from waybill.operators.frames import literal_rows, union_all
from waybill.plans.outcome import Outcome, store_report
from waybill.plans.star_schema import MODEL_BY_NAME
from waybill.schemas import KNOWN_STATUSES
from waybill.session import tasks_sized_for
from waybill.sources.table import Table

_LABEL_COLUMNS = ["model", "check_name", "column_name"]

# A model's DataFrame and a SQL expression evaluated on each of its rows.
_ColumnRef = tuple[DataFrame, str]


@dataclass(frozen=True)
class Check:
    """A data quality check, created by the factory functions below.

    Attributes:
        suspect: SQL expression for the candidate value; null for rows that cannot fail.
        failures: SQL expression for the failure count of a candidate found in `row_count` rows.
        parent: the referenced model and column; candidate values found there pass.
    """

    model: str
    name: str
    column: str
    suspect: str
    failures: str = "row_count"
    parent: tuple[str, str] | None = None


def fail_when(model: str, name: str, column: str, condition: str) -> Check:
    """Build a check that fails once per row where the SQL condition is true; null passes."""
    return Check(
        model, name, column, f"if({condition}, {_quote_literal(condition)}, null)"
    )


def not_null(model: str, column: str) -> Check:
    """Build a check that fails once per row where the column is null."""
    return fail_when(model, "not_null", column, f"{column} is null")


def unique(model: str, column: str) -> Check:
    """Build a check that fails once per duplicated non-null value."""
    return Check(model, "unique", column, column, failures="if(row_count > 1, 1, 0)")


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that fails once per distinct non-null value not in `values`."""
    invalid_value_sql = (
        f"if({column} in ({', '.join(map(_quote_literal, values))}), null, {column})"
    )
    return Check(model, "accepted_values", column, invalid_value_sql, failures="1")


def relationship(model: str, column: str, parent: str, parent_column: str) -> Check:
    """Build a check that fails once per row whose non-null value is not in the parent model."""
    return Check(model, "relationships", column, column, parent=(parent, parent_column))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_KEYED_MODELS = (
    "stg_deliveries",
    "stg_delivery_events",
    "stg_drivers",
    "stg_vehicles",
    "stg_locations",
    "fact_delivery",
    "fact_delivery_event",
    "dim_driver",
    "dim_vehicle",
    "dim_location",
)

STAR_SCHEMA_CHECKS = (
    *(
        rule(model, MODEL_BY_NAME[model].key)
        for model in _KEYED_MODELS
        for rule in (not_null, unique)
    ),
    not_null("stg_deliveries", "delivery_status"),
    accepted_values("stg_deliveries", "delivery_status", KNOWN_STATUSES),
    not_null("stg_delivery_events", "delivery_id"),
    not_null("fact_delivery_event", "delivery_id"),
    relationship("stg_delivery_events", "delivery_id", "stg_deliveries", "delivery_id"),
    relationship("fact_delivery_event", "delivery_id", "fact_delivery", "delivery_id"),
    relationship("fact_delivery", "driver_id", "dim_driver", "driver_id"),
    relationship("fact_delivery", "vehicle_id", "dim_vehicle", "vehicle_id"),
    relationship("fact_delivery", "pickup_location_id", "dim_location", "location_id"),
    relationship(
        "fact_delivery", "delivery_location_id", "dim_location", "location_id"
    ),
    fail_when(
        "fact_delivery",
        "late_flag",
        "is_late",
        f"is_late != (delay_minutes > {LATE_AFTER_MINUTES})",
    ),
    fail_when("fact_delivery", "non_negative", "distance_km", "distance_km < 0"),
    fail_when(
        "fact_delivery", "valid_attempts", "delivery_attempts", "delivery_attempts < 1"
    ),
    fail_when(
        "daily_metrics",
        "valid_rate",
        "late_delivery_rate_pct",
        "late_delivery_rate_pct not between 0 and 100",
    ),
)


def find_failing_values(
    get_model: Callable[[str], DataFrame], checks: Sequence[Check] = STAR_SCHEMA_CHECKS
) -> DataFrame:
    """Return each check's failing values with their `row_count` and number of `failures`.

    For row-level checks, `value` holds the text of the failure condition.
    """
    get_cached_model = cache(get_model)

    # Identical checks on one DataFrame under different model names are evaluated as one probe.
    # Relationship checks come first because their column pairing is fixed.
    checks_by_probe: dict[tuple, list[Check]] = defaultdict(list)
    for check in sorted(checks, key=lambda check: check.parent is None):
        parent_ref = check.parent and (
            get_cached_model(check.parent[0]),
            check.parent[1],
        )
        checks_by_probe[
            (get_cached_model(check.model), check.suspect), check.failures, parent_ref
        ].append(check)

    pairs: list[list[_ColumnRef]] = []
    probes_by_pair: dict[int, list[str]] = defaultdict(list)
    failure_cases, labels = [], []
    for probe_idx, (
        (candidate_ref, failures_sql, parent_ref),
        probe_checks,
    ) in enumerate(checks_by_probe.items()):
        pair_idx = _assign_column_pair(pairs, candidate_ref, parent_ref)
        parent_side = pairs[pair_idx].index(parent_ref) if parent_ref else "int(null)"
        probes_by_pair[pair_idx].append(
            f"struct({probe_idx}, {pairs[pair_idx].index(candidate_ref)}, {parent_side})"
        )
        failure_cases.append(f"when {probe_idx} then bigint({failures_sql})")
        labels.append(f"array({', '.join(map(_label_sql, probe_checks))})")

    probe_arrays_sql = ", ".join(
        f"array({', '.join(probes)})" for probes in probes_by_pair.values()
    )
    format_count_sql = (
        "case {} when 0 then count_0 when 1 then count_1 else 0 end".format
    )
    return (
        _count_values(pairs)
        .selectExpr(
            "*",
            f"inline(array({probe_arrays_sql})[pair]) as (probe, side, parent_side)",
        )
        .withColumn("row_count", F.expr(format_count_sql("side")))
        .filter(f"row_count > 0 and {format_count_sql('parent_side')} = 0")
        .withColumn("failures", F.expr(f"case probe {' '.join(failure_cases)} end"))
        .filter("failures > 0")
        .select(
            F.inline(F.expr(f"array({', '.join(labels)})[probe]")).alias(
                *_LABEL_COLUMNS
            ),
            "value",
            "row_count",
            "failures",
        )
    )


def _assign_column_pair(
    pairs: list[list[_ColumnRef]],
    candidate_ref: _ColumnRef,
    parent_ref: _ColumnRef | None,
) -> int:
    """Return the index of the pair holding these columns, extending or appending one if needed.

    A foreign key pairs with its parent; other columns pair with a same-named one in another model.
    """
    required_refs = list(dict.fromkeys([candidate_ref, parent_ref or candidate_ref]))
    for pair_idx, pair in enumerate(pairs):
        merged_refs = list(dict.fromkeys(pair + required_refs))
        if len(merged_refs) <= 2 and any(sql == candidate_ref[1] for _, sql in pair):
            pairs[pair_idx] = merged_refs
            return pair_idx
    pairs.append(required_refs)
    return len(pairs) - 1


def _count_values(pairs: Sequence[Sequence[_ColumnRef]]) -> DataFrame:
    """Count rows per `pair` and non-null `value` on each side, as `count_0` and `count_1`.

    The two sides share most of their values, and a task keeps each shared value in memory once.
    """
    exprs_by_df: dict[DataFrame, list[str]] = defaultdict(list)
    for pair_idx, pair in enumerate(pairs):
        for side, (df, sql) in enumerate(pair):
            exprs_by_df[df].append(f"{pair_idx}, {side}, string({sql})")
    values_df = union_all(
        df.selectExpr(f"stack({len(exprs)}, {', '.join(exprs)}) as (pair, side, value)")
        for df, exprs in exprs_by_df.items()
    )
    counts = [
        F.count_if(F.col("side") == side).alias(f"count_{side}") for side in (0, 1)
    ]
    return (
        values_df.filter(F.col("value").isNotNull())
        .groupBy("pair", "value")
        .agg(*counts)
    )


def _label_sql(check: Check) -> str:
    return f"struct({', '.join(map(_quote_literal, (check.model, check.name, check.column)))})"


def evaluate(
    get_model: Callable[[str], DataFrame], checks: Sequence[Check] = STAR_SCHEMA_CHECKS
) -> DataFrame:
    """Return one row per check with its number of `failures` and a PASS or FAIL status."""
    check_keys = {(check.model, check.name, check.column) for check in checks}
    if not checks or len(check_keys) < len(checks):
        raise ValueError("a suite needs checks that differ in model, name or column")
    failures_df = find_failing_values(get_model, checks).select(
        *_LABEL_COLUMNS, "failures"
    )
    zero_counts_df = literal_rows(
        failures_df.sparkSession,
        [[*check_key, 0] for check_key in sorted(check_keys)],
        "model string, check_name string, column_name string, failures bigint",
    )
    return (
        failures_df.unionByName(zero_counts_df)
        .groupBy(*_LABEL_COLUMNS)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", F.when(F.col("failures") > 0, "FAIL").otherwise("PASS"))
    )


def run_checks(
    get_model: Callable[[str], DataFrame],
    report: Table,
    checks: Sequence[Check] = STAR_SCHEMA_CHECKS,
) -> Outcome:
    """Evaluate all checks, even if some fail, and store the results."""
    results_df = evaluate(get_model, checks)
    with tasks_sized_for(results_df):
        return store_report(
            "check_models",
            report,
            results_df,
            failed=F.col("status") == "FAIL",
            checks=F.count("*"),
            offences=F.sum("failures"),
        )
