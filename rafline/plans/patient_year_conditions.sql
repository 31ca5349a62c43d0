select patient_id_hash, claim_year, cc_category, kept from conditions
