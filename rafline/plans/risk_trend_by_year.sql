select payment_year, count(*) as member_rows, cast(avg(raw_raf_score) as double) as avg_raf,
    cast(avg(demographic_weight) as double) as avg_demographic, cast(avg(disease_weight) as double) as avg_disease
from scores group by payment_year
