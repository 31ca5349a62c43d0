select patient_id_hash, claim_id, claim_year, slot, icd9_code from codes
