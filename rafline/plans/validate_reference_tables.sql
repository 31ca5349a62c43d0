select * , bad_rows = 0 and duplicate_keys = 0 as valid from (
select 'icd9_crosswalk' as table_name, cast(count(*) as bigint) as row_count,
    cast(count(*) filter (where not coalesce(regexp_full_match(icd9_code, '[A-Z0-9]{3,5}'), false)
        or cc_category is null or cc_category not between 1 and 177) as bigint) as bad_rows,
    cast(count(*) - count(distinct icd9_code) - (case when count(*) filter (where icd9_code is null) > 0 then 1 else 0 end) as bigint) as duplicate_keys
from icd9_crosswalk
union all
select 'hcc_hierarchy', count(*),
    count(*) filter (where parent_hcc is null or excluded_hcc is null or parent_hcc not between 1 and 177
        or excluded_hcc not between 1 and 177 or parent_hcc = excluded_hcc),
    count(*) - (select count(*) from (select distinct parent_hcc, excluded_hcc from hcc_hierarchy))
from hcc_hierarchy
union all
select 'hcc_weights', count(*),
    count(*) filter (where weight is null or model_type is null or trim(model_type) = ''
        or variable_code is null or trim(variable_code) = ''),
    count(*) - (select count(*) from (select distinct model_type, variable_code from hcc_weights))
from hcc_weights
)
