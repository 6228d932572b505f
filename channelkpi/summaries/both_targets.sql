-- uses: sales_vs_target, purchase_vs_target
SELECT 'sales' AS measure, * FROM sales_vs_target
UNION ALL BY NAME
SELECT 'purchase' AS measure, * FROM purchase_vs_target
