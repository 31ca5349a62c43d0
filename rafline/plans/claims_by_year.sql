select claim_year, count(*) as claims, cast(sum(claim_payment_amount) as decimal(28,2)) as total_payment,
    count(*) filter (where is_payment_adjustment) as adjustments
from silver group by claim_year
