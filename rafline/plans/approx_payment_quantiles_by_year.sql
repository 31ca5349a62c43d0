select claim_year, count(*) as n,
    cast(min(case when rn >= ceil(0.5 * n_all) then v end) as double) as p50,
    cast(min(case when rn >= ceil(0.9 * n_all) then v end) as double) as p90,
    cast(min(case when rn >= ceil(0.99 * n_all) then v end) as double) as p99
from (
    select claim_year, claim_payment_amount as v,
        row_number() over (partition by claim_year order by claim_payment_amount) as rn,
        count(*) over (partition by claim_year) as n_all
    from silver where claim_payment_amount is not null and claim_year is not null
)
group by claim_year
