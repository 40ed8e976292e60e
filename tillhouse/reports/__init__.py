"""The standard reports on customers, sales, products, delivery and payment.

Facts are inner-joined to dimensions, so facts with a null or orphaned foreign key are excluded.
Sums ignore nulls and include refunds, and string comparisons are exact.
"""

from tillhouse.reports import customers, fulfilment, products, sales

# Report functions, keyed by output name.
REPORTS = {
    "rpt_age_groups": customers.buyers_by_age_group,
    "rpt_gender": customers.by_gender,
    "rpt_income": customers.by_income,
    "rpt_segment": customers.by_segment,
    "rpt_loyalty_orders": customers.loyalty_by_orders,
    "rpt_loyalty_spend": customers.loyalty_by_spend,
    "rpt_daily_sales": sales.daily,
    "rpt_monthly_sales": sales.monthly,
    "rpt_yearly_sales": sales.yearly,
    "rpt_regional_sales": sales.regional,
    "rpt_brand_performance": products.brand_performance,
    "rpt_top_five_products": products.best_sellers,
    "rpt_bottom_five_brands": products.weakest_brands,
    "rpt_top_five_revenue": products.highest_revenue,
    "rpt_bottom_five_revenue": products.lowest_revenue,
    "rpt_shipping_status": fulfilment.shipping_status,
    "rpt_delivery_rate": fulfilment.delivery_rate,
    "rpt_payment_reliability": fulfilment.payment_reliability,
}

# Grains of the fact aggregates used by every report except regional sales.
GRAINS = (customers.GRAIN, sales.GRAIN, products.GRAIN, fulfilment.GRAIN)
