select patient_id_hash, payment_year, demographic_weight, disease_weight, raw_raf_score from scores
