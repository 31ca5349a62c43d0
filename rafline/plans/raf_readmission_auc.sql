with per_score as (
    select raw_raf_score as s,
        count(*) filter (where readmitted_30d = 1) as pos,
        count(*) filter (where readmitted_30d <> 1) as neg
    from training group by raw_raf_score
),
ranked as (
    select *, coalesce(sum(neg) over (order by s rows between unbounded preceding and 1 preceding), 0) as below
    from per_score
)
select cast(coalesce(sum(pos + neg), 0) as bigint) as rows, cast(coalesce(sum(pos), 0) as bigint) as positives,
    case when sum(pos) > 0 and sum(neg) > 0
         then cast(sum(pos * (below + neg / 2.0)) as double) / (cast(sum(pos) as double) * cast(sum(neg) as double)) end as auc
from ranked
