-- uses: loaded_rows
-- The list holds the meters' payment codes.
SELECT payment_type, coalesce(label, 'Unknown') AS name
FROM loaded_rows
LEFT JOIN (
    VALUES (0, 'Unknown or Fraud'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge (free ride)'),
           (4, 'Dispute (payment issue)'), (5, 'Account'), (6, 'Prepaid')
) AS listed(code, label) ON code = payment_type
GROUP BY ALL
HAVING count(payment_type) > 0
