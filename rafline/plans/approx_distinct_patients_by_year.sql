select claim_year, count(*) as claims, cast(count(distinct patient_id_hash) as double) as patients_estimate
from silver group by claim_year
