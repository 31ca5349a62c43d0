select payment_year, count(*) as n,
    cast(min(case when rn >= ceil(0.5 * n_all) then v end) as double) as p50,
    cast(min(case when rn >= ceil(0.9 * n_all) then v end) as double) as p90,
    cast(min(case when rn >= ceil(0.99 * n_all) then v end) as double) as p99
from (
    select payment_year, raw_raf_score as v,
        row_number() over (partition by payment_year order by raw_raf_score) as rn,
        count(*) over (partition by payment_year) as n_all
    from scores where raw_raf_score is not null and payment_year is not null
)
group by payment_year
