select count(*) filter (where l.k is not null and r.k is not null) as both,
    count(*) filter (where l.k is not null and r.k is null) as conditions_only,
    count(*) filter (where l.k is null and r.k is not null) as members_only
from (select distinct patient_id_hash, claim_year as y, true as k from conditions where kept and claim_year <> 1900) l
full outer join (select distinct patient_id_hash, payment_year as y, true as k from members where model_type = 'Community') r
    on l.patient_id_hash = r.patient_id_hash and l.y = r.y
