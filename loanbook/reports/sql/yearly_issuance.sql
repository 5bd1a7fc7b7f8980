-- Principal per year in hundreds of thousands (DuckDB)
select year(created_at)::int as years, sum(loan_amount) / 100000 as loan_amount_issued
from loans
group by all
order by years nulls last
