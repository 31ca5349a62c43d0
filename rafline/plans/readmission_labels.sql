select patient_id_hash, claim_year, cast(bool_or(returned) as integer) as readmitted_30d from stays group by all
