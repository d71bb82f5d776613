-- Open days whose sales fit neither the store's habit nor the day, at the limit 1.75.
with latest as (
  select distinct on (store_id, date) * from store_days
  order by store_id, date, loaded_at desc nulls last, sales desc nulls last, customers desc nulls last, open desc nulls last,
    promo desc nulls last, state_holiday desc nulls last, school_holiday desc nulls last
), used as (
  select store_id, date, isodow(date) as weekday, promo, sales from latest where open = 1 and sales is not null
), rows as (
  select *, median(sales) over (partition by store_id, weekday, promo) as normal from used
), days as (
  select date, median(sales / normal) as day_factor from rows where normal <> 0 group by date
)
select store_id, date, sales, normal, day_factor, sales / (normal * day_factor) as ratio
from rows join days using (date)
where normal <> 0 and day_factor > 0 and (sales / (normal * day_factor) > 1.75 or sales / (normal * day_factor) < 1 / 1.75)
