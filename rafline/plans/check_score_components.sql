select count(*) as score_rows,
    count(*) filter (where demographic_weight is null or disease_weight is null or raw_raf_score is null
        or demographic_weight + disease_weight <> raw_raf_score) as mismatches,
    count(*) filter (where demographic_weight < 0 or disease_weight < 0) as negative_components
from scores
