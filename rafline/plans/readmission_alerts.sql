with dated as (
    select distinct patient_id_hash, claim_id, claim_start_date as first_day, claim_end_date as last_day
    from claim_versions where first_day is not null and last_day is not null
)
select a.patient_id_hash, a.claim_id as discharge_claim_id, b.claim_id, cast(min(b.first_day - a.last_day) as integer) as days_between
from dated a join dated b on a.patient_id_hash = b.patient_id_hash and a.claim_id <> b.claim_id and b.first_day - a.last_day between 1 and 30
group by all
