-- with: top_categories
SELECT category, total_sales FROM top_categories
