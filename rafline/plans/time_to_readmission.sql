with times as (
    select coalesce(days_to_next, (select max(episode_start) from episodes) - episode_end) as days, days_to_next is not null as readmitted from episodes
),
steps as (
    select cast(t.days as integer) as days, (select count(*) from times o where o.days >= t.days) as at_risk, count(*) as readmissions
    from times t where readmitted group by all
)
select *, (select product(1 - e.readmissions / e.at_risk) from steps e where e.days <= s.days) as still_out from steps s
