"""Store sales analytics on Spark.

Landing tables of a grocery chain (store master, product master, till lines and raw
till export text) go through a raw zone (copies), a cleaned zone (deduplicated
dimensions and an enriched, priced fact table) and an aggregated zone (sales by
period, region, category, product, hour and discount band). Reports, dashboard
drill-downs, data-quality audits, streaming jobs and load-test data builders sit on
top. Every job is a DataFrame function, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
