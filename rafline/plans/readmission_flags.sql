select patient_id_hash, claim as claim_id, claim_year, started as claim_start_date, ended as claim_end_date,
    ended_before as prev_end_date, cast(returned as integer) as is_readmit
from stays
