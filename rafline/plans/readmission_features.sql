select patient_id_hash, payment_year,
    cast(demographic_weight as double) as demographic_weight,
    cast(disease_weight as double) as disease_weight,
    cast(raw_raf_score as double) as raw_raf_score,
    case when age > 0 and age <= 65 then 1 else 0 end as age_band_0_64,
    case when age > 65 and age <= 70 then 1 else 0 end as age_band_65_69,
    case when age > 70 and age <= 75 then 1 else 0 end as age_band_70_74,
    case when age > 75 and age <= 80 then 1 else 0 end as age_band_75_79,
    case when age > 80 and age <= 85 then 1 else 0 end as age_band_80_84,
    case when age > 85 and age <= 200 then 1 else 0 end as age_band_85_plus,
    case when sex_code = 'F' then 1 else 0 end as sex_code_F,
    case when sex_code = 'M' then 1 else 0 end as sex_code_M,
    readmitted_30d as label
from training
