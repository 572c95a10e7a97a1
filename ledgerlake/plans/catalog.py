"""Every named plan of the library, each a function of (session, landing folder).

Used by the command line and by callers that pick a plan by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import analyses, compaction, generation, history, jobs, reports, sales, steps

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    "daily_sales_versions": history.daily_sales_versions,
    "date_range_report": history.date_range_report,
    "date_range_best_sellers": history.date_range_best_sellers,
    "missing_upload_gaps": analyses.missing_upload_gaps,
    "store_range_gaps": analyses.store_range_gaps,
    "feed_quarantine_repair": jobs.feed_quarantine_repair,
    "compact_enriched_table": compaction.compact_enriched_table,
    "silver_stores": sales.silver_stores,
    "silver_products": sales.silver_products,
    "silver_transactions": sales.silver_transactions,
    "sales_yearly": sales.sales_yearly,
    "sales_monthly": sales.sales_monthly,
    "sales_weekly": sales.sales_weekly,
    "sales_daily": sales.sales_daily,
    "sales_by_region": sales.sales_by_region,
    "top_categories": sales.top_categories,
    "hourly_sales": sales.hourly_sales,
    "discount_analysis": sales.discount_analysis,
    "sales_yearly_by_region": sales.sales_yearly_by_region,
    "sales_yearly_by_category": sales.sales_yearly_by_category,
    "sales_yearly_top_products": sales.sales_yearly_top_products,
    "sales_monthly_by_region": sales.sales_monthly_by_region,
    "sales_monthly_by_category": sales.sales_monthly_by_category,
    "sales_monthly_top_products": sales.sales_monthly_top_products,
    "sales_weekly_by_region": sales.sales_weekly_by_region,
    "sales_weekly_by_category": sales.sales_weekly_by_category,
    "sales_weekly_top_products": sales.sales_weekly_top_products,
    "sales_daily_by_region": sales.sales_daily_by_region,
    "sales_daily_by_category": sales.sales_daily_by_category,
    "sales_daily_top_products": sales.sales_daily_top_products,
    "report_overall": reports.report_overall,
    "report_top_regions": reports.report_top_regions,
    "report_top_categories": reports.report_top_categories,
    "report_best_day": reports.report_best_day,
    "report_worst_day": reports.report_worst_day,
    "report_avg_daily": reports.report_avg_daily,
    "report_peak_hours": reports.report_peak_hours,
    "report_discounts": reports.report_discounts,
    "kpi_summary": reports.kpi_summary,
    "kpi_summary_true_period": reports.kpi_summary_true_period,
    "available_years": reports.available_years,
    "available_months": reports.available_months,
    "available_weeks": reports.available_weeks,
    "overview_years": reports.overview_years,
    "overview_regions": reports.overview_regions,
    "overview_categories": reports.overview_categories,
    "year_series": reports.year_series,
    "year_regions": reports.year_regions,
    "year_categories": reports.year_categories,
    "month_series": reports.month_series,
    "month_regions": reports.month_regions,
    "month_categories": reports.month_categories,
    "week_series": reports.week_series,
    "week_regions": reports.week_regions,
    "week_categories": reports.week_categories,
    "sales_weekly_true_iso": analyses.sales_weekly_true_iso,
    "top_products_per_month": analyses.top_products_per_month,
    "region_share_yearly": analyses.region_share_yearly,
    "yoy_growth_by_category": analyses.yoy_growth_by_category,
    "holiday_vs_normal_days": analyses.holiday_vs_normal_days,
    "sales_rollup_year_region_category": analyses.sales_rollup_year_region_category,
    "approx_daily_distinct_products": analyses.approx_daily_distinct_products,
    "approx_basket_value_quantiles": analyses.approx_basket_value_quantiles,
    "landing_schema_check": analyses.landing_schema_check,
    "ean_check_digit_audit": analyses.ean_check_digit_audit,
    "cleaning_loss_report": analyses.cleaning_loss_report,
    "duplicate_lines_report": analyses.duplicate_lines_report,
    "late_arrivals_by_store": analyses.late_arrivals_by_store,
    "upsert_transactions": jobs.upsert_transactions,
    "payment_method_mix": analyses.payment_method_mix,
    "late_lines_impact_daily": analyses.late_lines_impact_daily,
    "store_quality_overview": analyses.store_quality_overview,
    "sales_per_sqm_yearly": analyses.sales_per_sqm_yearly,
    "category_price_mix": analyses.category_price_mix,
    "product_abc_classes": analyses.product_abc_classes,
    "price_outlier_audit": analyses.price_outlier_audit,
    "restated_sales_monthly": analyses.restated_sales_monthly,
    "weekly_traffic_forecast": analyses.weekly_traffic_forecast,
    "bronze_stores": jobs.bronze_stores,
    "bronze_products": jobs.bronze_products,
    "bronze_transactions": jobs.bronze_transactions,
    "parquet_sink": jobs.parquet_sink,
    "full_refresh": jobs.full_refresh,
    "csv_export": jobs.csv_export,
    "gold_load_or_empty": jobs.gold_load_or_empty,
    "csv_ingest_transactions": jobs.csv_ingest_transactions,
    "reconcile_totals": jobs.reconcile_totals,
    "hourly_calendar": generation.hourly_calendar,
    "holiday_flag": generation.holiday_flag,
    "traffic_weights": generation.traffic_weights,
    "growth_allocation": generation.growth_allocation,
    "weighted_sample": generation.weighted_sample,
    "ean13_codes": generation.ean13_codes,
    "build_stores": generation.build_stores,
    "build_products": generation.build_products,
    "build_transactions": generation.build_transactions,
    "generate_landing": generation.generate_landing,
    "dedup_by_key": steps.dedup_by_key,
    "store_coordinate_flag": steps.store_coordinate_flag,
    "store_quality_score": steps.store_quality_score,
    "product_active_filter": steps.product_active_filter,
    "product_ean_flag": steps.product_ean_flag,
    "product_price_filter": steps.product_price_filter,
    "product_gross_price": steps.product_gross_price,
    "line_amounts": steps.line_amounts,
    "calendar_parts": steps.calendar_parts,
    "discount_bucket": steps.discount_bucket,
    "join_stores": steps.join_stores,
    "join_products": steps.join_products,
    "period_filter": steps.period_filter,
    "stage_metrics": steps.stage_metrics,
    "csv_ingest": steps.csv_ingest,
}
