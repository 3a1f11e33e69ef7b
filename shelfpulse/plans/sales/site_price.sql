SELECT p.offer_id, p.updated_at, p.buyer_price AS site_price, p.seller_price
FROM (SELECT unnest(prices) AS p FROM listings WHERE marketplace = 'beta')
WHERE p.offer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.offer_id
    ORDER BY p.updated_at DESC NULLS LAST, p.buyer_price DESC NULLS LAST, p.seller_price DESC NULLS LAST
) = 1
