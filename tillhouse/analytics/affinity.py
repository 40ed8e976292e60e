"""Market basket analysis for cross-selling."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.loyalty import get_known_customers
from tillhouse.sources.warehouse import Star
from tillhouse.toolkit.columns import union_all
from tillhouse.toolkit.scratch import materialize
from tillhouse.toolkit.skew import join_lookup


def mine_association_rules(
    star: Star, min_customers: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Return single-consequent product association rules with their confidence and lift.

    A customer's basket contains every product they ever bought. An itemset is frequent if it appears
    in at least ``min_customers`` baskets and has a support of at least ``1 / support_denominator``.
    """
    purchases_by_customer = star.facts.filter("product_key IS NOT NULL").groupBy(
        "customer_key"
    )
    baskets_df = purchases_by_customer.agg(
        F.collect_set("product_key").alias("products")
    )
    baskets_df = materialize(
        baskets_df.join(get_known_customers(star), "customer_key", "semi"), "baskets"
    )
    basket_count = baskets_df.count()
    itemsets_df = find_frequent_itemsets(
        baskets_df, max(min_customers, ceil(basket_count / support_denominator))
    )

    rules_df = (
        itemsets_df.filter("size(products) > 1")
        .withColumn("consequent", F.explode("products"))
        .withColumn("antecedent", F.array_remove("products", F.col("consequent")))
    )
    antecedents_df = itemsets_df.selectExpr(
        "products AS antecedent", "baskets AS with_antecedent"
    )
    singletons_df = itemsets_df.filter("size(products) = 1")
    consequents_df = singletons_df.selectExpr(
        "products[0] AS consequent", "baskets AS with_consequent"
    )
    rule_counts_df = join_lookup(
        rules_df.join(antecedents_df, "antecedent"), consequents_df, ["consequent"]
    )
    return rule_counts_df.selectExpr(
        "antecedent",
        "consequent",
        "baskets AS customers",
        "baskets / with_antecedent AS confidence",
        f"confidence * {basket_count} / with_consequent AS lift",
    )


def find_frequent_itemsets(baskets_df: DataFrame, min_support_count: int) -> DataFrame:
    """Return all itemsets in at least ``min_support_count`` baskets, as sorted ``products`` arrays.

    Each pass extends the itemsets by one product. For each prefix, a basket is projected onto the
    products that can still extend it (``rest``), so even very large baskets shrink quickly. Spark's
    ``FPGrowth`` would instead recursively serialise a tree as deep as the largest basket.
    """
    empty_prefix = F.slice("products", 1, 0).alias("prefix")
    projected_df = baskets_df.select(empty_prefix, F.col("products").alias("rest"))
    itemset_dfs = []
    while True:
        candidates_df = projected_df.select(
            "prefix", F.explode("rest").alias("product")
        )
        grouped = candidates_df.groupBy("prefix", "product")
        frequent_df = materialize(
            grouped.count().filter(F.col("count") >= min_support_count), "frequent-sets"
        )
        itemset_dfs.append(
            frequent_df.select(F.array_append("prefix", F.col("product")), "count")
        )
        extensions_df = frequent_df.groupBy("prefix").agg(
            F.expr("sort_array(array_agg(product)) next")
        )
        extensions_df = materialize(
            extensions_df.filter("size(next) > 1"), "extensions"
        )
        if extensions_df.isEmpty():
            return union_all(df.toDF("products", "baskets") for df in itemset_dfs)
        pruned_df = join_lookup(projected_df, extensions_df, ["prefix"]).selectExpr(
            "prefix", "array_intersect(next, rest) AS rest"
        )
        projected_df = (
            materialize(pruned_df.filter("size(rest) > 1"), "trails")
            .selectExpr("prefix", "rest", "posexplode(rest) AS (place, product)")
            .selectExpr(
                "array_append(prefix, product) prefix",
                "slice(rest, place + 2, size(rest)) rest",
            )
        )
