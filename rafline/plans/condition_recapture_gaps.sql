select patient_id_hash, claim_year + 1 as payment_year, cc_category, cast(coalesce(weight, 0) as decimal(18,3)) as weight,
    (select count(*) from silver s where s.patient_id_hash = c.patient_id_hash and s.claim_year = c.claim_year + 1) as claims_in_year
from conditions c left join weights on variable_code = 'HCC' || cc_category
where kept and claim_year <> 1900
    and (patient_id_hash, claim_year + 1) in (select (patient_id_hash, payment_year) from members where model_type = 'Community')
    and not exists (
        from conditions now
        where now.patient_id_hash = c.patient_id_hash and now.claim_year = c.claim_year + 1
            and (now.cc_category = c.cc_category
                or (now.cc_category, c.cc_category) in (select (parent_hcc, excluded_hcc) from hcc_hierarchy)))
