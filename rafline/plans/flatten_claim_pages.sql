select pull_id, page, unnest(data, recursive := true)
from (select pull_id, page, arg_max(data, fetched_at) as data from claim_pages group by pull_id, page)
