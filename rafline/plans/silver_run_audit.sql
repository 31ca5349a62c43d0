with keyed as (
    select
        ("CLM_ID" is not null and "CLM_ID" <> '' and "DESYNPUF_ID" is not null and "DESYNPUF_ID" <> '') as ok,
        lower(sha256("DESYNPUF_ID" || 'rafline-dev-salt')) as patient_id_hash,
        "CLM_ID" as claim_id,
        case when regexp_full_match("CLM_FROM_DT", '[0-9]{8}') then cast(try_strptime("CLM_FROM_DT", '%Y%m%d') as date) end as claim_start_date
    from claim_feed
)
select
    cast(count(*) as bigint) as records_read,
    cast(count(*) filter (where not ok) as bigint) as dropped_blank_keys,
    cast(count(*) filter (where ok and claim_start_date is null) as bigint) as undated,
    cast(count(*) filter (where ok) - (select count(*) from (select distinct patient_id_hash, claim_id from keyed where ok)) as bigint) as duplicates_removed,
    cast((select count(*) from (select distinct patient_id_hash, claim_id from keyed where ok)) as bigint) as records_written
from keyed
