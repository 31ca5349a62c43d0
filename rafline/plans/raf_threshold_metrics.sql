with t as (select unnest([0.3, 0.5, 0.7]) as threshold),
counts as (
    select cast(t.threshold as double) as threshold,
        count(*) filter (where x.readmitted_30d = 1 and x.raw_raf_score >= t.threshold) as true_positives,
        count(*) filter (where x.raw_raf_score >= t.threshold) as predicted_positives,
        count(*) filter (where x.readmitted_30d = 1) as actual_positives
    from t left join training x on true
    group by t.threshold
),
pr as (
    select *,
        case when predicted_positives = 0 then 0.0 else true_positives / predicted_positives end as precision,
        case when actual_positives = 0 then 0.0 else true_positives / actual_positives end as recall
    from counts
)
select *, case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0.0 end as f1 from pr
