-- Relations that the jobs' reference queries read, over the tables as landed.
-- $claims is the landed feed, or the feed together with the records of later pages.
-- $record matches the landed columns that break ties between versions of a claim.
with page_records as (
    select unnest(data, recursive := true)
    from (select arg_max(data, fetched_at) as data from claim_pages group by pull_id, page)
),
feed_and_pages as (
    select * from claim_feed union all by name select * from page_records
),
-- One row per patient and claim: the earliest start wins, then the latest stamp, then the record's digest.
claim_versions as (
    select columns(lambda c: not regexp_matches(c, '^(DESYNPUF_ID|CLM_(ID|PMT_AMT|UTLZN_DAY_CNT|FROM_DT|THRU_DT)|NCH_PRMRY_PYR_CLM_PD_AMT|ICD9_(DGNS|PRCDR)_CD_.*)$')),
        trim(upper(columns('^ICD9_(DGNS|PRCDR)_CD_.*$'))) as "\0",
        sha256("DESYNPUF_ID" || 'rafline-dev-salt') as patient_id_hash,
        "CLM_ID" as claim_id,
        try_cast("CLM_PMT_AMT" as decimal(18,2)) as claim_payment_amount,
        try_cast("NCH_PRMRY_PYR_CLM_PD_AMT" as decimal(18,2)) as primary_payer_paid_amount,
        "CLM_UTLZN_DAY_CNT" as utilization_days,
        case when length("CLM_FROM_DT") = 8 then cast(try_strptime("CLM_FROM_DT", '%Y%m%d') as date) end as claim_start_date,
        case when length("CLM_THRU_DT") = 8 then cast(try_strptime("CLM_THRU_DT", '%Y%m%d') as date) end as claim_end_date,
        md5(array_to_string(list_transform(
            list_value(*columns('^(CLM_(FROM_DT|THRU_DT|PMT_AMT)|ICD9_DGNS_CD_.*)$')), lambda v: coalesce(v, chr(1))), '|')) as digest,
        -- Versions equal in these columns may differ in others that the job reads.
        md5(array_to_string(list_transform(
            list_value(*columns('$record')), lambda v: coalesce(v, chr(1))), '|')) as record_digest
    from $claims
    where "CLM_ID" <> '' and "DESYNPUF_ID" <> ''
),
silver as (
    select * exclude (digest, record_digest),
        claim_end_date - claim_start_date as length_of_stay_days,
        coalesce(claim_payment_amount < 0, false) as is_payment_adjustment,
        cast(coalesce(year(claim_start_date), 1900) as integer) as claim_year
    from claim_versions
    qualify row_number() over (
        partition by patient_id_hash, claim_id order by claim_start_date nulls last, updated_at desc nulls last, digest, record_digest) = 1
),
codes as (
    select * from (
        select patient_id_hash, claim_id, claim_year, unnest(range(1, 11)) as slot,
            unnest(list_value(*columns('^ICD9_DGNS_CD_.*$'))) as icd9_code
        from silver)
    where icd9_code is not null
),
-- A category is kept unless one of its parents is coded in the same patient-year.
conditions as (
    select patient_id_hash, claim_year, cc_category, not coalesce(list_has_any(parents, coded), false) as kept
    from (select patient_id_hash, claim_year, coded, unnest(coded) as cc_category
          from (select patient_id_hash, claim_year, list(distinct cc_category) as coded
                from codes join icd9_crosswalk using (icd9_code) group by all))
    left join (select excluded_hcc as cc_category, list(parent_hcc) as parents from hcc_hierarchy group by all) using (cc_category)
),
staged as (
    select sha256(desynpuf_id || 'rafline-dev-salt') as desynpuf_id, cast(year as integer) as year,
        case when length(bene_birth_dt) = 8 then cast(try_strptime(bene_birth_dt, '%Y%m%d') as date) end as bene_birth_dt,
        bene_sex_ident_cd,
        case when regexp_full_match(bene_smi_cvrage_tot_mons, '-?[0-9]+')
             then try_cast(bene_smi_cvrage_tot_mons as integer) end as bene_smi_cvrage_tot_mons
    from beneficiary_summary
),
members as (
    select desynpuf_id as patient_id_hash, year as payment_year, cast(year - year(bene_birth_dt) as integer) as age,
        if(bene_sex_ident_cd = '2', 'F', 'M') as sex_code,
        if(bene_smi_cvrage_tot_mons < 12, 'New_Enrollee', 'Community') as model_type,
        sex_code || case
            when age between 0 and 34 then '0_34'
            when age between 35 and 44 then '35_44'
            when age between 45 and 54 then '45_54'
            when age between 55 and 59 then '55_59'
            when age between 60 and 64 then '60_64'
            when age between 65 and 69 then '65_69'
            when age between 70 and 74 then '70_74'
            when age between 75 and 79 then '75_79'
            when age between 80 and 84 then '80_84'
            when age between 85 and 89 then '85_89'
            when age between 90 and 94 then '90_94'
            else '95_GT' end as base_demographic_variable_code
    from staged
),
weights as (
    select variable_code, weight from hcc_weights where model_type = 'Community'
),
disease as (
    select patient_id_hash, claim_year, count(*) as kept_categories, coalesce(sum(weight), 0) as disease_weight
    from conditions left join weights on variable_code = 'HCC' || cc_category
    where kept and claim_year <> 1900
    group by all
),
scores as (
    select m.patient_id_hash, m.payment_year, m.base_demographic_variable_code as cell,
        cast(coalesce(w.weight, 0) as decimal(18,3)) as demographic_weight,
        cast(coalesce(d.disease_weight, 0) as decimal(18,3)) as disease_weight,
        cast(coalesce(w.weight, 0) + coalesce(d.disease_weight, 0) as decimal(18,3)) as raw_raf_score
    from members m
    left join disease d on (d.patient_id_hash, d.claim_year) = (m.patient_id_hash, m.payment_year)
    left join weights w on w.variable_code = m.base_demographic_variable_code
    where m.model_type = 'Community'
),
-- Each patient's dated stays as one sorted list; a stay's neighbours are the list's next and previous items.
stay_lists as (
    select patient_id_hash,
        list({'started': claim_start_date, 'ended': claim_end_date, 'claim': claim_id, 'claim_year': claim_year,
              'provider': "PRVDR_NUM", 'drg': "CLM_DRG_CD"}
             order by claim_start_date, claim_end_date, claim_id) as stays
    from silver where claim_year > 1900 and claim_end_date is not null group by all
),
stays as (
    select patient_id_hash, stay.*, before.ended as ended_before,
        coalesce(stay.started - before.ended between 1 and 30, false) as returned,
        coalesce(after.started - stay.ended between 1 and 30, false) as returns
    from (select patient_id_hash, stays[i] as stay, stays[i - 1] as before, stays[i + 1] as after
          from (select *, unnest(range(1, len(stays) + 1)) as i from stay_lists))
),
-- A claim's stay ends with the latest end among its records that begin as early as any.
claim_records as (
    select patient_id_hash, claim_id, "PRVDR_NUM" as provider, claim_start_date as first_day, claim_end_date as last_day
    from claim_versions
    qualify first_day = min(first_day) over (partition by patient_id_hash, claim_id)
),
claim_stays as (
    select patient_id_hash, claim_id, first_day, max(last_day) as last_day from claim_records group by all having max(last_day) >= first_day
),
-- An episode begins with every first day that no earlier stay reaches.
episode_starts as (
    select distinct patient_id_hash, first_day as episode_start from claim_stays s
    where not exists (from claim_stays e where e.patient_id_hash = s.patient_id_hash and e.first_day < s.first_day and e.last_day >= s.first_day)
),
episode_stays as (
    select * from claim_stays s asof join episode_starts e on s.patient_id_hash = e.patient_id_hash and s.first_day >= e.episode_start
),
episodes as (
    select patient_id_hash, episode_start, episode_end, claims, providers, total_payment,
        cast(lead(episode_start) over (partition by patient_id_hash order by episode_start) - episode_end as integer) as days_to_next
    from (select patient_id_hash, episode_start, max(last_day) as episode_end, count(*) as claims, sum(claim_payment_amount) as total_payment
          from episode_stays join silver using (patient_id_hash, claim_id) group by all)
    join (select patient_id_hash, episode_start, count(distinct nullif(provider, '')) as providers
          from episode_stays join claim_records using (patient_id_hash, claim_id) group by all) using (patient_id_hash, episode_start)
),
training as (
    select patient_id_hash, payment_year, demographic_weight, disease_weight, raw_raf_score, age, sex_code, readmitted_30d
    from (select patient_id_hash, claim_year as payment_year, cast(bool_or(returned) as integer) as readmitted_30d from stays group by all)
    join members using (patient_id_hash, payment_year)
    join scores using (patient_id_hash, payment_year)
)
