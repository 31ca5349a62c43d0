with share as (
    select drg, avg(cast(returns as integer)) as chance from stays group by drg
)
select provider as "PRVDR_NUM", count(*) as discharges, count_if(returns) as readmissions, sum(chance) as expected,
    case when sum(chance) > 0 then count_if(returns) / sum(chance) end as ratio
from stays join share on stays.drg is not distinct from share.drg
group by provider
