select tier, count(*) as patient_years, cast(count(*) as double) / (select count(*) from scores) as share
from (select case when raw_raf_score < 1.0 then 'Low' when raw_raf_score < 2.0 then 'Medium' else 'High' end as tier from scores)
group by tier
