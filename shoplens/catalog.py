"""Every job by name, as the command line offers them.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the five
raw tables as ``<table>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (activity, approximate, baskets, customers, dashboard, demand, fulfilment,
                            identity, integrity, mart, models, payments, refunds, reports, sales,
                            sequences)
from shoplens.sources import csv_files, releases, snapshot, warehouse
from shoplens.streaming import alerts, merge
from shoplens.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

GROUPS: dict[str, list[Job]] = {
    "reports": [reports.order_value_report, reports.top_orders, reports.line_totals,
                reports.order_totals, reports.customer_orders, reports.order_lines_joined,
                reports.lines_with_known_product, reports.price_lines_at_factor],
    "dashboard": [dashboard.dashboard_kpis, dashboard.customers_view, dashboard.products_view,
                  dashboard.orders_view, dashboard.order_items_view, dashboard.payments_view,
                  dashboard.top_orders_view, dashboard.search_customers_view,
                  dashboard.search_orders_view, dashboard.search_payments_view,
                  dashboard.search_top_orders_view],
    "sales": [sales.product_sales_summary, sales.top_products_by_units, sales.products_never_sold,
              sales.top_products_per_category, sales.revenue_by_category,
              sales.category_city_pivot, sales.category_share_by_month,
              sales.unit_price_stats_by_product, sales.weekday_revenue_profile,
              sales.hourly_order_profile, sales.daily_order_counts, sales.order_status_by_month,
              sales.order_status_breakdown, sales.average_order_value_by_month,
              sales.basket_size_distribution, sales.order_value_histogram, sales.revenue_rollup,
              sales.repeat_purchase_products],
    "payments": [payments.revenue_by_month, payments.revenue_by_city,
                 payments.revenue_by_payment_method, payments.payment_method_by_month,
                 payments.running_revenue_by_day, payments.refund_report, payments.late_payments,
                 payments.payment_delay_distribution, payments.cancelled_order_payments,
                 payments.orders_without_payment, refunds.refund_rate_by_product,
                 refunds.refund_reconciliation, refunds.month_end_receivables],
    "fulfilment": [fulfilment.order_fulfilment_times, fulfilment.order_backlog_by_day,
                   fulfilment.order_status_at_payment, fulfilment.orders_to_ship_together],
    "customers": [customers.customer_lifetime_value, customers.top_customers_by_value,
                  customers.customers_without_orders, customers.new_vs_returning_by_month,
                  customers.cohort_retention, customers.customer_order_sequence,
                  customers.rfm_scores, customers.duplicate_customer_emails,
                  customers.customer_spend_bands, customers.customer_city_summary,
                  customers.customer_first_order_category, customers.top_orders_per_customer,
                  customers.customer_order_sessions, identity.customer_identity_clusters],
    "integrity": [integrity.primary_key_violations, integrity.foreign_key_orphans,
                  integrity.payment_mismatches, integrity.quarantine_bad_lines,
                  integrity.category_price_band_violations, integrity.price_deviation_lines,
                  integrity.invalid_customer_contacts, integrity.reference_value_audit,
                  integrity.orders_without_lines, integrity.dense_item_numbering],
    "estimates": [approximate.approx_distinct_customers_by_month,
                  approximate.approx_order_value_quantiles, approximate.approx_top_products,
                  approximate.stratified_order_sample, activity.active_customers_28_days,
                  baskets.product_pair_cooccurrence,
                  baskets.basket_association_rules, sequences.category_purchase_sequences],
    "models": [models.customer_segments, models.customer_churn_risk,
               models.product_recommendations, models.daily_revenue_forecast, demand.product_demand_forecast,
               models.payment_anomaly_scores],
    "warehouse": [warehouse.load_shop_warehouse, warehouse.append_shop_batch, mart.sales_mart,
                  releases.release_quarantined_orders, warehouse.verify_table_counts, snapshot.export_json_snapshot,
                  snapshot.read_json_snapshot_top_orders,
                  csv_files.exchange_csv_files, csv_files.load_undeclared_csv],
    "streaming": [streams.stream_revenue_by_day, streams.stream_payment_dedup,
                  streams.stream_order_status_counts, streams.stream_order_totals,
                  streams.stream_order_payment_match, streams.stream_orders_per_hour,
                  streams.stream_customer_order_sessions, streams.stream_current_order_status,
                  alerts.stream_unshipped_order_alerts, merge.merge_order_totals],
}

JOBS: dict[str, Job] = {job.__name__: job for group in GROUPS.values() for job in group}
