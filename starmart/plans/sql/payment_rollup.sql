WITH rollup AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS order_paid,
           max(payment_installments) AS installments
    FROM order_payments GROUP BY order_id
)
SELECT * FROM rollup
