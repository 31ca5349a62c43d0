select 'bronze_claims' as relation, cast(null as integer) as year, count(*) as row_count from claim_feed
union all select 'silver_claims', claim_year, count(*) from silver group by claim_year
union all select 'beneficiaries', cast(year as integer), count(*) from beneficiary_summary group by year
union all select 'conditions', claim_year, count(*) from conditions group by claim_year
union all select 'conditions_kept', claim_year, count(*) from conditions where kept group by claim_year
union all select 'flag_rows', claim_year, count(*) from (select distinct patient_id_hash, claim_year from conditions) group by claim_year
union all select 'risk_scores', payment_year, count(*) from scores group by payment_year
