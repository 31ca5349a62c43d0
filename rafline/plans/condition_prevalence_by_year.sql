select claim_year, cc_category, count(distinct patient_id_hash) as patients_before,
    count(distinct patient_id_hash) filter (where kept) as patients_after
from conditions where claim_year <> 1900 group by claim_year, cc_category
