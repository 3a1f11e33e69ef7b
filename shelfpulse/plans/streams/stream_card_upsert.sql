-- uses: last_cards
SELECT listing_id, page_no, photo_count, created_at, seen_count FROM last_cards
