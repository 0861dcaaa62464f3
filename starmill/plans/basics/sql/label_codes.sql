-- uses: dim_payment_type
SELECT payment_type, coalesce(name, 'Unknown') AS name
FROM bronze_yellow LEFT JOIN dim_payment_type USING (payment_type)
