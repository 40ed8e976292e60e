"""Independent DuckDB SQL implementations of the reports, used as expected results in tests."""

DATED_FACTS = "silver_retail JOIN silver_date ON date_id = date_key"
CUSTOMER_FACTS = "silver_retail JOIN silver_customer USING (customer_key)"
PRODUCT_FACTS = "silver_retail JOIN silver_product USING (product_key)"

AGE_GROUP = """CASE
    WHEN age BETWEEN 10 AND 20 THEN 'Teen'
    WHEN age BETWEEN 21 AND 35 THEN 'Young Adult'
    WHEN age BETWEEN 36 AND 50 THEN 'Adult'
    ELSE 'Senior' END"""


def loyalty_segment(orders: str, spend: str) -> str:
    return f"""CASE
        WHEN {orders} >= 10 AND {spend} > 10000 THEN 'VIP'
        WHEN {orders} >= 3 THEN 'Regular'
        ELSE 'At Risk' END"""


def _customers_by(attribute: str) -> str:
    return (
        f"FROM silver_customer SELECT {attribute}, count(*) AS customers GROUP BY ALL"
    )


def _sales_by(period_columns: str) -> str:
    return f"""FROM {DATED_FACTS} SELECT {period_columns}, sum(total_amount) AS total_sales
    GROUP BY ALL ORDER BY ALL"""


def _top_five_by_revenue(sort_order: str) -> str:
    return f"""FROM {PRODUCT_FACTS}
    SELECT product_key, products, product_category, sum(amount) AS revenue
    GROUP BY ALL ORDER BY revenue {sort_order}, product_key LIMIT 5"""


BUYERS_BY_AGE_GROUP = f"""
FROM silver_customer SEMI JOIN silver_retail USING (customer_key)
SELECT {AGE_GROUP} AS age_group, count(DISTINCT customer_id) AS customer_count GROUP BY ALL"""

CUSTOMERS_BY_GENDER = _customers_by("gender")
CUSTOMERS_BY_INCOME = _customers_by("income")
CUSTOMERS_BY_SEGMENT = _customers_by("customer_segment")

LOYALTY_BY_ORDERS = f"""
FROM {CUSTOMER_FACTS}
SELECT customer_id, count(*) AS total_orders, sum(amount) AS total_spend,
    max(transaction_date) AS last_purchase,
    {loyalty_segment("total_orders", "total_spend")} AS loyalty_segment
GROUP BY customer_id"""

LOYALTY_BY_SPEND = f"""
FROM {CUSTOMER_FACTS}
SELECT customer_id, min(name) AS name, count(order_status) AS total_purchases,
    sum(amount) AS total_spent, max(transaction_date) AS last_purchase_date,
    if(total_spent >= 5000, 'VIP', if(total_spent BETWEEN 1000 AND 4999, 'Regular', 'At Risk'))
        AS loyalty_segment
GROUP BY customer_id ORDER BY total_spent DESC NULLS LAST, customer_id"""

DAILY_SALES = _sales_by("date")
MONTHLY_SALES = _sales_by("year, month")
YEARLY_SALES = _sales_by("year")

REGIONAL_SALES = f"""
FROM {DATED_FACTS} JOIN silver_customer USING (customer_key)
SELECT year, month, country, sum(total_amount) AS total_sales
GROUP BY ALL ORDER BY year, month, total_sales DESC NULLS LAST, country"""

BRAND_PERFORMANCE = f"""
FROM {PRODUCT_FACTS}
SELECT product_category, product_brand, count(order_status) AS total_orders,
    sum(amount) AS total_sales, avg(ratings) AS avg_rating
GROUP BY ALL ORDER BY total_sales DESC NULLS LAST, 1, 2"""

BEST_SELLERS = f"""
FROM {PRODUCT_FACTS}
SELECT products, product_category, product_brand, sum(total_amount) AS total_sales
GROUP BY ALL ORDER BY total_sales DESC NULLS LAST, 1, 2, 3 LIMIT 5"""

WEAKEST_BRANDS = f"""
FROM {PRODUCT_FACTS} SELECT product_category, product_brand, sum(amount) AS total_sales
GROUP BY ALL ORDER BY total_sales NULLS FIRST, 1, 2 LIMIT 5"""

HIGHEST_REVENUE = _top_five_by_revenue("DESC NULLS LAST")
LOWEST_REVENUE = _top_five_by_revenue("NULLS FIRST")

ORDERS_BY_SHIPPING_AND_STATUS = """
FROM silver_retail JOIN silver_shipping USING (shipping_id)
SELECT shipping_method, order_status, count(*) AS order_count
GROUP BY ALL ORDER BY 1, 3 DESC, 2 NULLS FIRST"""

DELIVERY_RATE = """
FROM silver_retail
SELECT if(order_status = 'Delivered', 'Success', 'Failure') AS delivery_result,
    count(*) AS order_count,
    round(10000 * order_count / (SELECT count(*) FROM silver_retail)) / 100 AS percentage
GROUP BY 1"""

PAYMENT_RELIABILITY = """
FROM silver_retail AS fact JOIN silver_payment USING (payment_id)
SELECT payment_method, count(*) FILTER (fact.order_status = 'Delivered') AS successful_orders,
    count(fact.order_status) - successful_orders AS failed_orders,
    round(10000 * successful_orders / count(*)) / 100 AS reliability_percent
GROUP BY 1 ORDER BY 4 DESC, 1"""

BY_REPORT_NAME = {
    "rpt_age_groups": BUYERS_BY_AGE_GROUP,
    "rpt_gender": CUSTOMERS_BY_GENDER,
    "rpt_income": CUSTOMERS_BY_INCOME,
    "rpt_segment": CUSTOMERS_BY_SEGMENT,
    "rpt_loyalty_orders": LOYALTY_BY_ORDERS,
    "rpt_loyalty_spend": LOYALTY_BY_SPEND,
    "rpt_daily_sales": DAILY_SALES,
    "rpt_monthly_sales": MONTHLY_SALES,
    "rpt_yearly_sales": YEARLY_SALES,
    "rpt_regional_sales": REGIONAL_SALES,
    "rpt_brand_performance": BRAND_PERFORMANCE,
    "rpt_top_five_products": BEST_SELLERS,
    "rpt_bottom_five_brands": WEAKEST_BRANDS,
    "rpt_top_five_revenue": HIGHEST_REVENUE,
    "rpt_bottom_five_revenue": LOWEST_REVENUE,
    "rpt_shipping_status": ORDERS_BY_SHIPPING_AND_STATUS,
    "rpt_delivery_rate": DELIVERY_RATE,
    "rpt_payment_reliability": PAYMENT_RELIABILITY,
}
