select count(*) as score_rows, count(distinct patient_id_hash) as distinct_patients,
    cast(avg(raw_raf_score) as double) as mean_raf, max(raw_raf_score) as max_raf,
    count(*) filter (where raw_raf_score < 0) as negative_scores,
    count(*) filter (where disease_weight > 0) as rows_with_disease,
    cast(sum(disease_weight) as decimal(28,3)) as total_disease_weight
from scores
