WITH dim_customer AS (
    SELECT customer_id, customer_unique_id AS person_id, customer_city AS city,
           customer_state AS state, customer_zip_code_prefix AS postal_code
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY customer_unique_id ASC NULLS LAST, customer_city ASC NULLS LAST,
                     customer_state ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST) AS rn
        FROM shop_customers)
    WHERE rn = 1
)
SELECT * FROM dim_customer
