-- uses: last_cards
WITH links AS (
    SELECT listing_id, list_distinct(list(nullif(upper(rtrim(item_id, ' ')), ''))) AS items
    FROM listings WHERE marketplace = 'alpha' GROUP BY listing_id
), codes AS (
    SELECT listing_id, json_extract(answer, '$.cards[' || pos || '].vendorCode') AS code,
           CASE WHEN json_type(code) = 'VARCHAR' THEN nullif(upper(rtrim(code ->> '$', ' ')), '') END AS card_item
    FROM last_cards JOIN page_answers USING (page_no)
), traffic AS (
    SELECT listing_id, sum(impressions) AS shown, sum(orders) AS ordered FROM funnel_daily GROUP BY listing_id
)
SELECT listing_id, coalesce(len(items), 0) AS linked_items, card_item,
       CASE WHEN linked_items = 0 AND card_item IS NULL THEN 'unknown'
            WHEN linked_items = 0 THEN 'recoverable'
            WHEN card_item IS NULL THEN 'unconfirmed'
            WHEN NOT list_contains(items, card_item) THEN 'conflict'
            WHEN linked_items > 1 THEN 'shared'
            ELSE 'agreed' END AS outcome,
       coalesce(shown, 0)::BIGINT AS impressions, coalesce(ordered, 0)::BIGINT AS orders
FROM links FULL JOIN codes USING (listing_id) FULL JOIN traffic USING (listing_id)
WHERE listing_id IS NOT NULL
