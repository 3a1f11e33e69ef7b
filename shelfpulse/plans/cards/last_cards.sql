-- The last copy of each listing's card.
-- uses: card_records
SELECT *, count(*) OVER (PARTITION BY listing_id) AS seen_count
FROM card_records
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY page_no DESC, pos DESC) = 1
