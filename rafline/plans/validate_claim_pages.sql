with copies as (
    select pull_id, page, count(*) as copies from claim_pages group by pull_id, page
),
latest as (
    select * from claim_pages
    qualify row_number() over (partition by pull_id, page order by fetched_at desc) = 1
),
totals as (
    select pull_id, max(updated_after) as updated_after, max(total_pages) as total_pages,
        max(total_records) as total_records
    from claim_pages group by pull_id
),
pages as (
    select l.pull_id, l.page, l."limit", len(l.data) as n,
        case when t.updated_after is null then 0
             else len(list_filter(l.data, lambda x: x.updated_at <= t.updated_after)) end as stale,
        c.copies, t.total_pages
    from latest l join copies c using (pull_id, page) join totals t using (pull_id)
),
per_pull as (
    select pull_id, count(*) as pages_seen,
        count(*) filter (where page between 1 and total_pages) as in_range,
        count(*) filter (where page < total_pages and n <> "limit") as short_pages,
        sum(copies - 1) as pages_refetched, sum(n) as records_seen, sum(stale) as stale_records
    from pages group by pull_id
)
select t.pull_id, t.updated_after, t.total_pages, t.total_records, p.pages_seen,
    cast(greatest(t.total_pages - p.in_range, 0) as bigint) as pages_missing,
    cast(p.pages_refetched as bigint) as pages_refetched, cast(p.records_seen as bigint) as records_seen,
    cast(p.stale_records as bigint) as stale_records,
    coalesce(greatest(t.total_pages - p.in_range, 0) = 0 and p.records_seen = t.total_records
        and p.short_pages = 0 and p.stale_records = 0, false) as complete
from totals t join per_pull p using (pull_id)
