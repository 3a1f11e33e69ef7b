-- Settlements with what is known of their posting. Dividing net_numerator by 110 * 122 gives cents without VAT.
WITH lines AS (
    SELECT posting_id, bool_and(regexp_full_match(coalesce(vat, ''), ' *\+?0*10 *')) AS reduced,
           coalesce(sum(cost * qty), 0) AS posting_cost
    FROM postings
    GROUP BY posting_id
)
SELECT s.*, posting_cost, date_trunc('week', operation_date)::DATE AS week_start,
       (coalesce(accrual, 0) * 100)::HUGEINT * CASE WHEN reduced THEN 12200 ELSE 11000 END AS net_numerator,
       operation_type = 'acquiring'
           AND s.posting_id IN (SELECT posting_id FROM settlements WHERE operation_type = 'delivered') AS booked_fee
FROM settlements s LEFT JOIN lines l ON l.posting_id = s.posting_id
