"""ABC classification by revenue share and XYZ classification by weekly demand variability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    char,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from stockcast.functions.dates import week_start
from stockcast.functions.numbers import sum_money, round_for_comparison, total
from stockcast.operators.ordering import compute_running_totals, add_global_row_number
from stockcast.runtime import materialize
from stockcast.schemas import MONEY_TOTAL, SKU_WAREHOUSE_KEYS

ABC_LABELS = ("A", "B", "C")
# Stable, variable and unpredictable demand.
XYZ_LABELS = ("X[SD]", "Y[VD]", "Z[UD]")
NO_CLASS = "none"


@dataclass(frozen=True)
class Thresholds:
    """Class upper bounds: cumulative revenue share for A and B, weekly standard deviation for X and Y."""

    a_share: Decimal = Decimal("0.8")
    b_share: Decimal = Decimal("0.95")
    x_deviation: float = 10.0
    y_deviation: float = 20.0


DEFAULT_THRESHOLDS = Thresholds()


def abc_category(
    running_total: Column,
    grand_total: Column,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Classify the share ``running_total / grand_total``, avoiding division to stay exact. A zero grand total is C."""

    def is_share_within(max_share: Decimal) -> Column:
        cutoff = grand_total * lit(max_share)
        return ((grand_total > 0) & (running_total <= cutoff)) | (
            (grand_total < 0) & (running_total >= cutoff)
        )

    a, b, c = ABC_LABELS
    return (
        when(is_share_within(thresholds.a_share), a)
        .when(is_share_within(thresholds.b_share), b)
        .otherwise(c)
    )


def xyz_category(stddev: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Classify a weekly standard deviation. Both bounds of Y are inclusive, and null maps to Z."""
    x, y, z = XYZ_LABELS
    stddev = round_for_comparison(stddev)
    return (
        when(stddev < thresholds.x_deviation, x)
        .when(stddev <= thresholds.y_deviation, y)
        .otherwise(z)
    )


def revenue_totals(
    sales: DataFrame, keys: Sequence[Column | str] = ("sku_id",)
) -> DataFrame:
    """Sum ``revenue`` per key."""
    return sales.groupBy(*keys).agg(sum_money("revenue").alias("revenue"))


def weekly_sales(sales: DataFrame, keys: Sequence[str] = ("sku_id",)) -> DataFrame:
    """Aggregate line count, quantity and revenue per key and Monday-start week. Undated lines share a null week."""
    return sales.groupBy(*keys, week_start("order_date").alias("week_start")).agg(
        count("*").alias("line_count"),
        F.sum("order_quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
    )


def sales_summary(
    sales: DataFrame,
    keys: Sequence[str] = ("sku_id",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute revenue, weekly demand statistics and XYZ class per key in a single scan of ``sales``."""
    grouped = weekly_sales(sales, keys).groupBy(*keys)
    return grouped.agg(
        sum_money("revenue").alias("revenue"),
        count("quantity").alias("weeks"),
        avg("quantity").alias("mean_quantity"),
        stddev_samp("quantity").alias("sales_variability"),
    ).withColumn("xyz_category", xyz_category(col("sales_variability"), thresholds))


def demand_variability(
    sales: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each SKU's XYZ class, weekly demand statistics and coefficient of variation."""
    mean = col("mean_quantity")
    return sales_summary(
        sales.filter(isnotnull("sku_id")), thresholds=thresholds
    ).select(
        "sku_id",
        "weeks",
        "mean_quantity",
        "sales_variability",
        when(mean > 0, col("sales_variability") / mean).alias("variation"),
        "xyz_category",
    )


def with_revenue_share(
    df: DataFrame,
    within: Sequence[str] = (),
    copies: Column | int = 1,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add ``running_revenue``, ``share`` and ``abc_category`` to rows that have a ``revenue``.

    A row's share is cumulative over all rows in its group with equal or higher revenue, so ties get the same
    class. Each row is weighted by ``copies``. ``df`` is read more than once, so materialize it first.
    """
    running_total = col("running")
    grand_total = col("total")
    shares = compute_running_totals(
        df, "revenue", col("revenue") * copies, within, descending=True
    ).select(
        *within,
        "revenue",
        running_total.cast(MONEY_TOTAL).alias("running_revenue"),
        try_divide(running_total.cast("double"), grand_total.cast("double")).alias(
            "share"
        ),
        abc_category(running_total, grand_total, thresholds).alias("abc_category"),
    )
    return df.join(shares, [*within, "revenue"])


def sku_classes(
    sales: DataFrame, inventory: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per SKU in both sales and inventory, with its ABC/XYZ classes, revenue and stock value.

    Revenue shares count a SKU once per inventory row. Sales of unstocked or unknown SKUs also count,
    although those SKUs are left out of the result.
    """
    inventory_totals = inventory.groupBy("sku_id").agg(
        count("*").alias("inventory_rows"), total("total_value").alias("stock_value")
    )
    sales_totals = sales_summary(sales, thresholds=thresholds).select(
        "sku_id", "revenue", "xyz_category"
    )
    sku_totals = materialize(sales_totals.join(inventory_totals, "sku_id", "left"))
    classified = with_revenue_share(
        sku_totals, copies=coalesce("inventory_rows", lit(1)), thresholds=thresholds
    )
    return classified.filter(isnotnull("inventory_rows")).select(
        "sku_id", "abc_category", "xyz_category", "revenue", "stock_value"
    )


def abc_xyz(
    sales: DataFrame, inventory: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the ABC and XYZ classes for each inventory row whose SKU has sales."""
    classes = sku_classes(sales, inventory, thresholds).select(
        "sku_id", "abc_category", "xyz_category"
    )
    return inventory.select("sku_id").join(classes, "sku_id")


def revenue_entries(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the basis for the ABC shares: inventory rows with their SKU's revenue, plus revenue of unstocked SKUs.

    ``sku_id`` comes from the inventory, so it is null for unstocked SKUs; ``revenue`` is null for unsold SKUs.
    """
    sku_revenue = revenue_totals(sales).withColumnRenamed("sku_id", "sold_sku_id")
    joined = inventory.select("sku_id").join(
        sku_revenue, col("sku_id") == col("sold_sku_id"), "left"
    )
    # Use a left join plus an anti join, because a full outer join cannot split a skewed SKU's partition.
    stocked_skus = inventory.select(col("sku_id").alias("sold_sku_id")).distinct()
    return joined.unionByName(
        sku_revenue.join(stocked_skus, "sold_sku_id", "left_anti"),
        allowMissingColumns=True,
    )


def class_matrix(classes: DataFrame) -> DataFrame:
    """Aggregate ``sku_classes`` to SKU count, revenue and stock value for all nine ABC/XYZ pairs, even empty ones."""
    class_pairs = [(abc, xyz) for abc in ABC_LABELS for xyz in XYZ_LABELS]

    def aggregate_pair(abc: str, xyz: str) -> Column:
        matches_pair = (col("abc_category") == abc) & (col("xyz_category") == xyz)
        return struct(
            lit(abc).alias("abc_category"),
            lit(xyz).alias("xyz_category"),
            count_if(matches_pair).alias("sku_count"),
            sum_money(when(matches_pair, col("revenue"))).alias("revenue"),
            total(when(matches_pair, col("stock_value"))).alias("stock_value"),
        )

    return classes.agg(
        array(*[aggregate_pair(*pair) for pair in class_pairs]).alias("cells")
    ).select(inline("cells"))


def class_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each SKU's old and new classes, with the change type as ``action``. SKUs must be unique in each input."""

    def prefix_columns(classes: DataFrame, prefix: str) -> DataFrame:
        return classes.select(
            "sku_id",
            col("abc_category").alias(f"{prefix}_abc"),
            col("xyz_category").alias(f"{prefix}_xyz"),
        )

    action = (
        when(isnull("old_abc"), "inserted")
        .when(isnull("new_abc"), "deleted")
        .when(
            (col("old_abc") != col("new_abc")) | (col("old_xyz") != col("new_xyz")),
            "updated",
        )
        .otherwise("unchanged")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "sku_id", "full")
        .withColumn("action", action)
    )


def revenue_pareto(
    sales: DataFrame, inventory: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per sold or stocked SKU, ranked by revenue, with its cumulative share and ABC class."""
    combined = sales.select(
        "sku_id", "revenue", lit(False).alias("stocked")
    ).unionByName(
        inventory.select("sku_id", lit(True).alias("stocked")), allowMissingColumns=True
    )
    skus = combined.filter(isnotnull("sku_id")).groupBy("sku_id")
    skus = skus.agg(
        bool_or("stocked").alias("stocked"), sum_money("revenue").alias("revenue")
    )
    ranked, _ = add_global_row_number(skus, [desc("revenue"), "sku_id"])
    return with_revenue_share(ranked, thresholds=thresholds).select(
        "sku_id",
        "stocked",
        "revenue",
        "position",
        "running_revenue",
        "share",
        "abc_category",
    )


def classes_by_warehouse(
    sales: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each SKU's ABC and XYZ classes within each warehouse."""
    summary = sales_summary(
        sales.dropna(subset=SKU_WAREHOUSE_KEYS), SKU_WAREHOUSE_KEYS, thresholds
    )
    sku_totals = materialize(
        summary.select(*SKU_WAREHOUSE_KEYS, "revenue", "xyz_category")
    )
    classified = with_revenue_share(
        sku_totals, within=["warehouse_id"], thresholds=thresholds
    )
    return classified.select(
        *SKU_WAREHOUSE_KEYS, "revenue", "abc_category", "xyz_category"
    )


def quarterly_migration(
    sales: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count SKUs per ABC class transition between consecutive quarters."""
    quarter = trunc("order_date", "quarter").alias("quarter_start")
    quarterly_revenue = materialize(
        revenue_totals(
            sales.dropna(subset=["sku_id", "order_date"]), ["sku_id", quarter]
        )
    )
    classified = with_revenue_share(
        quarterly_revenue, within=["quarter_start"], thresholds=thresholds
    )

    # Emit each row twice: as the to_class of its own quarter and as the from_class of the next.
    exploded = classified.withColumn("months_on", explode(array(lit(0), lit(3))))

    def get_class_at(month_offset: int) -> Column:
        # Aggregate the character code, because max over strings would turn the hash aggregate into a sort aggregate.
        return char(
            F.max(when(col("months_on") == month_offset, F.ascii("abc_category")))
        )

    transitions = exploded.groupBy(
        "sku_id", add_months("quarter_start", "months_on").alias("quarter_start")
    )
    transitions = transitions.agg(
        get_class_at(3).alias("from_class"), get_class_at(0).alias("to_class")
    )
    grouped = transitions.fillna(NO_CLASS).groupBy(
        "quarter_start", "from_class", "to_class"
    )
    quarters = quarterly_revenue.select("quarter_start").distinct()
    comparable_quarters = quarters.intersect(
        quarters.select(add_months("quarter_start", 3))
    )
    return grouped.agg(count("*").alias("sku_count")).join(
        comparable_quarters, "quarter_start", "left_semi"
    )
