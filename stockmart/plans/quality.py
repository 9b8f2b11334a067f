"""The mart's 61 data assertions and the quality report.

Every assertion becomes a small DataFrame of failure counts; all of them are
unioned and evaluated together, so Spark runs the checks as the stages of one
job instead of 61 separate actions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.operators import checks

SIZE_CATEGORIES = ("Small", "Medium", "Large")

# (model, column, check, parent model, parent column); the parent is set only
# for relationships. Sixteen unique, thirty not_null, fourteen relationships
# and one accepted_values assertion.
ASSERTIONS: list[tuple[str, str, str, str | None, str | None]] = [
    ("stg_products", "product_id", "unique", None, None),
    ("stg_products", "product_id", "not_null", None, None),
    ("stg_purchases", "purchase_id", "unique", None, None),
    ("stg_purchases", "purchase_id", "not_null", None, None),
    ("stg_purchases", "vendor_id", "not_null", None, None),
    ("stg_purchases", "vendor_id", "relationships", "stg_vendors", "vendor_id"),
    ("stg_purchase_items", "purchase_item_id", "unique", None, None),
    ("stg_purchase_items", "purchase_item_id", "not_null", None, None),
    ("stg_purchase_items", "purchase_id", "not_null", None, None),
    ("stg_purchase_items", "product_id", "not_null", None, None),
    ("stg_purchase_items", "store_id", "not_null", None, None),
    ("stg_purchase_items", "purchase_id", "relationships", "stg_purchases", "purchase_id"),
    ("stg_purchase_items", "product_id", "relationships", "stg_products", "product_id"),
    ("stg_purchase_items", "store_id", "relationships", "stg_stores", "store_id"),
    ("stg_sales", "sales_id", "unique", None, None),
    ("stg_sales", "sales_id", "not_null", None, None),
    ("stg_sales", "store_id", "not_null", None, None),
    ("stg_sales", "product_id", "not_null", None, None),
    ("stg_sales", "store_id", "relationships", "stg_stores", "store_id"),
    ("stg_sales", "product_id", "relationships", "stg_products", "product_id"),
    ("stg_stores", "store_id", "unique", None, None),
    ("stg_stores", "store_id", "not_null", None, None),
    ("stg_vendors", "vendor_id", "unique", None, None),
    ("stg_vendors", "vendor_id", "not_null", None, None),
    ("int_inventories", "product_id", "not_null", None, None),
    ("int_inventories", "store_id", "not_null", None, None),
    ("int_inventories", "product_id", "relationships", "stg_products", "product_id"),
    ("int_inventories", "store_id", "relationships", "stg_stores", "store_id"),
    ("int_products", "product_id", "unique", None, None),
    ("int_products", "product_id", "not_null", None, None),
    ("int_purchases", "purchase_id", "unique", None, None),
    ("int_purchases", "purchase_id", "not_null", None, None),
    ("int_purchase_items", "purchase_item_id", "unique", None, None),
    ("int_purchase_items", "purchase_item_id", "not_null", None, None),
    ("int_sales", "sales_id", "unique", None, None),
    ("int_sales", "sales_id", "not_null", None, None),
    ("int_stores", "store_id", "unique", None, None),
    ("int_stores", "store_id", "not_null", None, None),
    ("int_vendors", "vendor_id", "unique", None, None),
    ("int_vendors", "vendor_id", "not_null", None, None),
    ("dim_date", "date_id", "unique", None, None),
    ("dim_date", "date_id", "not_null", None, None),
    ("dim_product", "product_key", "unique", None, None),
    ("dim_product", "product_key", "not_null", None, None),
    ("dim_product", "size_category", "accepted_values", None, None),
    ("dim_store", "store_key", "unique", None, None),
    ("dim_store", "store_key", "not_null", None, None),
    ("dim_vendors", "vendor_key", "unique", None, None),
    ("dim_vendors", "vendor_key", "not_null", None, None),
    ("fct_inventory_balance_daily", "product_id", "not_null", None, None),
    ("fct_inventory_balance_daily", "store_id", "not_null", None, None),
    ("fct_inventory_balance_daily", "date_id", "not_null", None, None),
    ("fct_inventory_balance_daily", "product_id", "relationships", "dim_product", "product_id"),
    ("fct_inventory_balance_daily", "store_id", "relationships", "dim_store", "store_id"),
    ("fct_inventory_balance_daily", "date_id", "relationships", "dim_date", "date_id"),
    ("fct_vendor_performance", "vendor_id", "not_null", None, None),
    ("fct_vendor_performance", "product_id", "not_null", None, None),
    ("fct_vendor_performance", "date_id", "not_null", None, None),
    ("fct_vendor_performance", "vendor_id", "relationships", "dim_vendors", "vendor_id"),
    ("fct_vendor_performance", "product_id", "relationships", "dim_product", "product_id"),
    ("fct_vendor_performance", "date_id", "relationships", "dim_date", "date_id"),
]


def _failures(model: Callable[[str], DataFrame], assertion) -> DataFrame:
    name, col, check, parent, parent_col = assertion
    df = model(name)
    if check == "unique":
        counted = checks.unique_count(df, col)
    elif check == "not_null":
        counted = checks.not_null_count(df, col)
    elif check == "relationships":
        counted = checks.relationship_count(df, col, model(parent), parent_col)
    elif check == "accepted_values":
        counted = checks.accepted_values_count(df, col, SIZE_CATEGORIES)
    else:
        raise ValueError(check)
    return counted.select(
        F.lit(name).alias("model"),
        F.lit(col).alias("column_name"),
        F.lit(check).alias("check"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(
    model: Callable[[str], DataFrame], same_data: dict[str, str] | None = None
) -> DataFrame:
    """One row per assertion: model, column_name, check, failures, passed.

    ``model(name)`` returns the published model of that name. ``same_data``
    maps a model to another published over the same rows (an intermediate
    view and its staging view, a table published under two names); an
    assertion that is identical after that mapping is evaluated once and
    reported under every name. A model's unique and not_null assertions
    share one aggregation; relationship and accepted-values assertions are
    one aggregation each.
    """
    same = same_data or {}

    def canon(name):
        return same.get(name, name) if name else name

    groups: dict[tuple, list[tuple]] = {}
    for a in ASSERTIONS:
        key = (canon(a[0]), a[1], a[2], canon(a[3]), a[4])
        groups.setdefault(key, []).append(a)

    keys = list(groups)
    parts = []
    not_null: dict[str, list[tuple[int, str]]] = {}
    unique: dict[str, tuple[int, str]] = {}
    for i, key in enumerate(keys):
        if key[2] == "not_null":
            not_null.setdefault(key[0], []).append((i, key[1]))
        elif key[2] == "unique" and key[0] not in unique:
            unique[key[0]] = (i, key[1])
        else:
            parts.append(_failures(model, key).select(F.lit(i).alias("check_id"), "failures"))
    for name in sorted(set(not_null) | set(unique)):
        parts.append(_model_counts(model(name), unique.get(name), not_null.get(name, [])))
    computed = parts[0]
    for p in parts[1:]:
        computed = computed.unionByName(p)
    # Spread each computed result to every assertion that shares it (a table of
    # 61 rows, broadcast).
    names = [(i, a[0], a[1], a[2]) for i, key in enumerate(keys) for a in groups[key]]
    spread = computed.sparkSession.createDataFrame(
        names, "check_id int, model string, column_name string, check string"
    )
    report = F.broadcast(spread).join(computed, "check_id")
    return report.select(
        "model", "column_name", "check", "failures", (F.col("failures") == 0).alias("passed")
    )


def _model_counts(df: DataFrame, unique: tuple[int, str] | None, not_null: list) -> DataFrame:
    """A model's unique and not_null failure counts from one aggregation.

    With a unique column, rows are grouped by it once (combining map-side);
    the groups give both the repeated values and, summed, the NULL counts of
    the other columns. Returns (check_id, failures) rows.
    """
    if unique is None:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in not_null])
    else:
        uid, ucol = unique
        grouped = df.groupBy(ucol).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"g{i}") for i, c in not_null if c != ucol],
        )
        counts = grouped.agg(
            F.count_if(F.col(ucol).isNotNull() & (F.col("_rows") > 1)).alias(f"n{uid}"),
            *[
                (F.coalesce(F.sum(F.when(F.col(ucol).isNull(), F.col("_rows"))), F.lit(0))
                 if c == ucol else F.coalesce(F.sum(f"g{i}"), F.lit(0))).alias(f"n{i}")
                for i, c in not_null
            ],
        )
    ids = ([unique[0]] if unique else []) + [i for i, _ in not_null]
    rows = F.array(*[
        F.struct(F.lit(i).alias("check_id"), F.col(f"n{i}").cast("bigint").alias("failures"))
        for i in ids
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.check_id", "r.failures")


def unique_failure_values(model: Callable[[str], DataFrame]) -> DataFrame:
    """Every repeated value behind the unique assertions, with its occurrences."""
    parts = []
    for name, col, check, _, _ in ASSERTIONS:
        if check != "unique":
            continue
        parts.append(
            checks.unique_failures(model(name), col).select(
                F.lit(name).alias("model"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
