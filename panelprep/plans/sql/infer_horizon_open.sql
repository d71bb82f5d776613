-- Open flag of each horizon day without one, from the store's or else the chain's days of the same kind.
with latest as (
  select distinct on (store_id, date) * from store_days
  order by store_id, date, loaded_at desc nulls last, sales desc nulls last, customers desc nulls last, open desc nulls last,
    promo desc nulls last, state_holiday desc nulls last, school_holiday desc nulls last
), known as (
  select store_id, isodow(date) as weekday, state_holiday <> '0' as holiday, open from latest where open is not null and state_holiday is not null
), unknown as (
  select distinct store_id, date, state_holiday from horizon_days where open is null
), found as (
  select u.*, (select count(*) from known k where k.store_id = u.store_id and k.weekday = isodow(u.date) and k.holiday = (u.state_holiday <> '0')) as own,
    (select avg(open) from known k where k.store_id = u.store_id and k.weekday = isodow(u.date) and k.holiday = (u.state_holiday <> '0')) as own_share,
    (select count(*) from known k where k.weekday = isodow(u.date) and k.holiday = (u.state_holiday <> '0')) as everyone,
    (select avg(open) from known k where k.weekday = isodow(u.date) and k.holiday = (u.state_holiday <> '0')) as all_share
  from unknown u
)
select store_id, date, state_holiday, case when own > 0 then 'store' when everyone > 0 then 'chain' else 'none' end as basis,
  case when own > 0 then own else everyone end as n_days, coalesce(own_share, all_share) as open_share,
  case when coalesce(own_share, all_share) >= 0.5 then 1 when coalesce(own_share, all_share) is not null then 0 end as open
from found
