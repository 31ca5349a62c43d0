select desynpuf_id, source_file,
    coalesce(cast(year as integer),
        cast(nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2), '') as integer)) as year_filled,
    case when year is not null then 'path'
         when nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2), '') is not null then 'file_name'
    end as year_source
from beneficiary_summary
