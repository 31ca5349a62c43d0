select claim_year, count(*) as patient_years, count_if(returned) as readmitted, avg(cast(returned as integer)) as rate
from (select claim_year, bool_or(returned) as returned from stays group by patient_id_hash, claim_year)
group by claim_year
