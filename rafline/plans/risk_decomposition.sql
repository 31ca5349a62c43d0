select payment_year, cell, count(*) as member_rows,
    cast(sum(demographic_weight) as decimal(28,3)) as sum_demographic,
    cast(sum(disease_weight) as decimal(28,3)) as sum_disease,
    cast(sum(raw_raf_score) as decimal(28,3)) as sum_raf,
    case when sum(raw_raf_score) <> 0 then cast(sum(disease_weight) as double) / cast(sum(raw_raf_score) as double) end as disease_share
from scores group by payment_year, cell
