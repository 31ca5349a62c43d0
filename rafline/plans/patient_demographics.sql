select patient_id_hash, payment_year, age, sex_code, model_type, base_demographic_variable_code from members
