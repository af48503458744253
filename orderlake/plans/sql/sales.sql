-- uses: fct_orders
SELECT *, order_date::DATE AS sales_date, date_trunc('month', order_date)::DATE AS sales_month
FROM fct_orders
WHERE order_status != 'cancelled'
