select claim_id, patient_id_hash, claim_year, claim_start_date, claim_end_date, "ICD9_DGNS_CD_1" as icd9_dgns_cd_1, "ICD9_DGNS_CD_2" as icd9_dgns_cd_2, "ICD9_DGNS_CD_3" as icd9_dgns_cd_3, "ICD9_DGNS_CD_4" as icd9_dgns_cd_4, "ICD9_DGNS_CD_5" as icd9_dgns_cd_5, "ICD9_DGNS_CD_6" as icd9_dgns_cd_6, "ICD9_DGNS_CD_7" as icd9_dgns_cd_7, "ICD9_DGNS_CD_8" as icd9_dgns_cd_8, "ICD9_DGNS_CD_9" as icd9_dgns_cd_9, "ICD9_DGNS_CD_10" as icd9_dgns_cd_10, cast(claim_payment_amount as double) as claim_payment_amount from silver
