select icd9_code, count(*) as occurrences, count(distinct (patient_id_hash, claim_id)) as claims,
    count(distinct patient_id_hash) as patients
from codes
where icd9_code <> '' and icd9_code not in (select icd9_code from icd9_crosswalk)
group by icd9_code
order by occurrences desc, icd9_code asc
limit 50
