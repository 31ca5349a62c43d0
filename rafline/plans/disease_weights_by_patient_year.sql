select d.patient_id_hash, d.claim_year, cast(d.kept_categories as bigint) as kept_categories,
    cast(d.disease_weight as decimal(18,3)) as disease_weight,
    exists (select 1 from members m where m.model_type = 'Community'
            and m.patient_id_hash = d.patient_id_hash and m.payment_year = d.claim_year) as has_member
from disease d
