"""Report catalog for the command line: report name -> function of (spark, folder of tables)."""

from __future__ import annotations

from shoplens.plans import customers, events, ingest, models, quality, runs, sales, series, stock, text

REPORTS = {
    # sales lines, stock, demand, products
    "repair_sale_lines": sales.clean_lines, "stock_upsert": sales.stock_upsert, "repair_stock": sales.repaired_stock,
    "channel_from_currency": sales.channel_from_currency, "currency_to_usd": sales.currency_to_usd,
    "tenant_filter": sales.tenant_filter, "filtered_sales": sales.filtered_sales, "daily_demand": sales.daily_demand,
    "padded_demand": sales.padded_demand, "demand_mad": sales.demand_mad, "safety_stock": sales.safety_stock,
    "reorder_point": sales.reorder_point, "demand_extremes": sales.demand_extremes,
    "reorder_summary": sales.reorder_summary, "product_metrics": sales.product_metrics,
    "product_metrics_filtered": sales.product_metrics_filtered, "product_leaders": sales.product_leaders,
    "margin_bands": sales.margin_bands, "dead_stock": sales.dead_stock, "margin_summary": sales.margin_summary,
    "price_what_if": sales.price_what_if, "top_products": sales.top_products, "shop_kpis": sales.shop_kpis,
    "revenue_by_channel": sales.revenue_by_channel, "revenue_by_category": sales.revenue_by_category,
    "sales_profile": sales.sales_profile, "stock_cover_days": sales.stock_cover_days,
    # customers and baskets
    "item_support": customers.item_support, "basket_pairs": customers.basket_pairs, "basket_top": customers.basket_top,
    "basket_kpis": customers.basket_kpis, "basket_fpgrowth": customers.basket_fpgrowth, "rfm_base": customers.rfm_base,
    "rfm_scores": customers.rfm_scores, "rfm_recency_by_value": customers.rfm_recency_by_value,
    "rfm_segments": customers.rfm_segments, "rfm_segment_summary": customers.rfm_segment_summary,
    "at_risk_customers": customers.at_risk_customers,
    "basket_rules_by_category": customers.basket_rules_by_category,
    "customer_contacts_run": customers.customer_contacts_run, "customer_offers_run": customers.customer_offers_run,
    # inventory health
    "health_vector": stock.health_vector, "wellness_index": stock.wellness_index,
    "health_status_counts": stock.health_status_counts, "priority_alerts": stock.priority_alerts,
    "health_search": stock.health_search, "stock_vs_rop": stock.stock_vs_rop, "digest_alerts": stock.digest_alerts,
    "health_run": stock.health_run, "purchase_orders_run": stock.purchase_orders_run,
    # daily series, features, diagnostics, forecasts
    "daily_revenue": series.daily_revenue, "ema": series.ema, "ema_forecast": series.ema_forecast,
    "normalization": series.normalization, "calendar_features": series.calendar_features,
    "lag_features": series.lag_features, "rolling_features": series.rolling_features, "sma": series.sma,
    "differencing": series.differencing, "feature_matrix": series.feature_matrix,
    "lag_correlation": series.lag_correlation, "weekday_profile": series.weekday_profile,
    "series_tail": series.series_tail, "adf_test": models.adf_test, "vif": models.vif,
    "holt_winters": models.holt_winters, "model_mae": models.model_mae, "model_winner": models.model_winner,
    "forecast_service_run": models.forecast_service_run, "feature_run": models.feature_run,
    "forecast_requests_run": models.forecast_requests_run, "forecast_backtest_run": models.forecast_backtest_run,
    # keyword audit
    "text_tokens": text.text_tokens, "phrase_matches": text.phrase_matches, "keyword_density": text.keyword_density,
    "keyword_errors": text.keyword_errors, "text_audit_run": text.text_audit_run,
    # data quality and feeds
    "clean_stock_run": quality.clean_stock_run, "clean_report": quality.clean_report,
    "anomaly_audit": quality.anomaly_audit, "approx_stock_p99": quality.approx_stock_p99,
    "impute_category_median": quality.impute_category_median,
    "approx_category_median": quality.approx_category_median, "map_marketplace": quality.map_marketplace,
    "map_retail": quality.map_retail, "unify_feeds": quality.unify_feeds,
    "all_sales_run": quality.all_sales_run,
    # ingest
    "csv_upload_run": ingest.csv_upload_run, "sale_upload_ingest": ingest.sale_upload_ingest, "ingest_rejects": ingest.ingest_rejects,
    "shop_profile_check": ingest.shop_profile_check, "quoted_csv_export": ingest.quoted_csv_export,
    "stock_upload_ingest": ingest.stock_upload_ingest, "first_report_run": ingest.first_report_run,
    # events
    "event_ingest_stream": events.event_ingest_stream, "event_counters_stream": events.event_counters_stream,
    "calls_per_window": events.calls_per_window, "rate_window_audit": events.rate_window_audit,
    "rate_window_stream": events.rate_window_stream, "event_sessions": events.event_sessions,
    # jobs
    "full_digest_run": runs.full_digest_run, "weekly_digest": runs.weekly_digest, "dashboard_refresh": runs.dashboard_refresh,
    "replenishment_run": runs.replenishment_run, "peer_benchmark_run": runs.peer_benchmark_run,
}
