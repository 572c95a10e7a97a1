-- with: top_categories
-- Five best-selling categories.
SELECT category, total_sales FROM top_categories
ORDER BY total_sales DESC, category NULLS FIRST
LIMIT 5
