select "check", failures, failures = 0 as passed from (
    select 'beneficiary_source.desynpuf_id' as "check", count(*) filter (where desynpuf_id is null) as failures from beneficiary_summary
    union all
    select 'silver_claims.patient_id_hash', count(*) filter (where patient_id_hash is null) from silver
    union all
    select 'staged_beneficiaries.desynpuf_id', count(*) filter (where desynpuf_id is null) from staged
    union all
    select 'staged_claims.patient_id_hash', count(*) filter (where patient_id_hash is null) from silver
)
