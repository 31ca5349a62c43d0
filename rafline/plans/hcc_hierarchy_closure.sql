with recursive edges as (
    select distinct parent_hcc, excluded_hcc from hcc_hierarchy
),
reach(a, b) as (
    select parent_hcc, excluded_hcc from edges
    union
    select r.a, e.excluded_hcc from reach r join edges e on r.b = e.parent_hcc
)
select a as parent_hcc, b as excluded_hcc,
    exists (select 1 from edges e where e.parent_hcc = a and e.excluded_hcc = b) as given
from reach
