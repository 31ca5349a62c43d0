select max(updated_at) as cursor, count(*) as landed from claim_feed
