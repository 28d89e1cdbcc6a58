"""Exact co-occurrence counts for item pairs that share at least two baskets.

Baskets are never sampled or truncated, and no basket is exploded into one row per pair:

* Items that appear in only one basket are dropped, since they cannot co-occur twice.
* A pair is skipped in a basket that is the largest for both items. If they share another basket,
  the pair is generated there and the skipped basket is added to its count. The largest basket
  therefore generates no pairs, regardless of its size.
* Other baskets are split into tiles that are paired in parallel, so no task holds a whole basket.
* If the total size of an item's baskets is small enough, its partners (co-occurring items) are
  collected into a sorted array, and only those sharing two or more baskets become rows. Pairs of
  two hot items repeat often, so they are counted with a partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.operators.joins import lookup_join
from orderlake.workspace import materialize, shuffle_partitions


def find_cooccurring_pairs(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    tile_size: int = 512,
    max_gathered: int = 500_000,
) -> DataFrame:
    """Return item pairs (``item_a < item_b``) with the number of ``baskets`` they share.

    ``holding_a`` and ``holding_b`` count the baskets containing each item. ``basket_items`` must be
    a materialized table of distinct (basket, item) rows. ``tile_size`` and ``max_gathered`` limit
    the size of the arrays a task holds in memory and do not affect the result.
    """
    memberships = _assign_basket_ids(
        basket_items.withColumnRenamed(item_col, "item"), basket_cols
    )
    item_counts = basket_items.groupBy(item_col).count().toDF("item", "holding")
    items = _encode_items(memberships, item_counts, max_gathered)
    tile_pairs = _pair_tiles(materialize(_build_tiles(memberships, items, tile_size)))
    cold = _list_item_partners(tile_pairs, "one.code < 0")
    hot = _list_item_partners(tile_pairs, "one.code > 0")
    counts = _count_pairs_in_arrays(cold).union(_count_pairs_exploded(hot))
    pairs = counts.selectExpr(
        "code AS code_a", "shiftright(partner, 1) AS code_b", "baskets"
    )
    for side, other in ("ab", "ba"):
        lookup = items.selectExpr(
            f"code AS code_{side}", f"(item, holding) AS {side}", "reach"
        )
        pairs = lookup_join(
            pairs, lookup, [f"code_{side}"], [f"code_{other}"], key_rows="reach"
        )
    return pairs.selectExpr(
        "least(a, b).item AS item_a",
        "greatest(a, b).item AS item_b",
        "baskets",
        "least(a, b).holding AS holding_a",
        "greatest(a, b).holding AS holding_b",
    )


def _assign_basket_ids(
    basket_items: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Return the items of multi-item baskets with their ``basket_id`` and ``basket_size``."""
    baskets = materialize(
        basket_items.groupBy(*basket_cols)
        .agg(count("*").alias("basket_size"))
        .filter("basket_size > 1")
        .withColumns(
            {"basket_id": monotonically_increasing_id(), "rows": col("basket_size")}
        )
    )
    joined = lookup_join(
        basket_items, baskets, basket_cols, spread_by=["item"], key_rows="rows"
    )
    return materialize(joined.select("basket_id", "basket_size", "item"))


def _encode_items(
    memberships: DataFrame, item_counts: DataFrame, max_gathered: int
) -> DataFrame:
    """Assign an integer ``code`` to each item that appears in multiple baskets.

    An item's ``reach``, the total size of its baskets, is an upper bound on its co-occurrences.
    The code is negative if that is small enough to collect the item's partners into one array.
    """
    largest_basket = F.max(struct("basket_size", "basket_id"))["basket_id"]
    sign = when(col("reach") <= max_gathered, -1).otherwise(1)
    return materialize(
        memberships.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.sum("basket_size").alias("reach"),
            largest_basket.alias("largest_basket"),
        )
        .filter("baskets > 1")
        .join(item_counts, "item")
        .withColumn("code", sign * (monotonically_increasing_id() + 1))
    )


def _build_tiles(memberships: DataFrame, items: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket's items into tiles, split by whether they also appear in a larger basket."""
    num_tiles = ceil(col("basket_size") / tile_size)
    return (
        lookup_join(
            memberships, items, ["item"], spread_by=["basket_id"], key_rows="baskets"
        )
        .groupBy(
            "basket_id",
            num_tiles.alias("tiles"),
            pmod(xxhash64("code"), num_tiles).alias("tile"),
            (col("basket_id") != col("largest_basket")).alias("recurs"),
        )
        .agg(collect_list(struct("code", "largest_basket")).alias("items"))
    )


def _pair_tiles(tiles: DataFrame) -> DataFrame:
    """Return each basket's ordered tile pairs (``own``, ``others``) where either tile recurs."""
    recurring = tiles.filter("recurs").selectExpr(
        "basket_id",
        "tile AS own_tile",
        "items AS own",
        "explode(sequence(0, tiles - 1)) AS tile",
    )
    # The join emits a pair of recurring tiles in both orders, but any other pair in only one.
    both_orders = "array((own, items AS others), (items AS own, own AS others))"
    return (
        recurring.join(tiles, ["basket_id", "tile"])
        .repartition(
            shuffle_partitions(tiles.sparkSession), "basket_id", "own_tile", "tile"
        )
        .selectExpr(f"inline(slice({both_orders}, 1, IF(recurs, 1, 2)))")
    )


def _list_item_partners(tile_pairs: DataFrame, condition: str) -> DataFrame:
    """List the ``partners`` with a higher code for each ``own`` item that matches ``condition``.

    ``condition`` refers to the item as ``one``. A partner is encoded as twice its code, plus 1 if
    the pair was skipped in a shared largest basket. The value is made non-nullable so that Spark
    can sort partners as primitives.
    """
    partners_expr = """transform(
        filter(others, other -> other.code > one.code),
        other -> nvl(2 * other.code + int(other.largest_basket = one.largest_basket), 0))"""
    items_expr = f"filter(own, one -> {condition})"
    return tile_pairs.selectExpr(
        f"inline(transform({items_expr}, one -> (one.code AS code, {partners_expr} AS partners)))"
    ).filter("size(partners) > 0")


def _count_pairs_in_arrays(item_partners: DataFrame) -> DataFrame:
    """Count pairs by collecting each item's partners into a sorted array and taking run lengths."""

    def find_run_bounds(outer_index: str, inner_index: str) -> str:
        """Build SQL for the start or end index of each run representing at least two baskets."""
        return f"""filter(sequence(0, size(met) - 1), i -> NOT met[i] <=> get(met, {outer_index})
            AND (met[i] <=> get(met, {inner_index}) OR met[i] & 1 = 1))"""

    runs = f"""zip_with({find_run_bounds("i - 1", "i + 1")}, {find_run_bounds("i + 1", "i - 1")},
        (i, j) -> (met[i] AS partner, j - i + 1 + (met[i] & 1) AS baskets))"""
    return (
        item_partners.groupBy("code")
        .agg(sort_array(flatten(collect_list("partners"))).alias("met"))
        .selectExpr("code", f"inline({runs})")
    )


def _count_pairs_exploded(item_partners: DataFrame) -> DataFrame:
    return (
        item_partners.select("code", explode("partners").alias("partner"))
        .groupBy("code", "partner")
        .agg(expr("count(*) + (partner & 1) AS baskets"))
        .filter("baskets >= 2")
    )
