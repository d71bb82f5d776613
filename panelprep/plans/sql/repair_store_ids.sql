-- What each store id that the store table lacks recovers once it is matched by letters alone.
with listed as (
  select distinct store_id from store_meta
), matches as (
  select t.store_id as typed_id, case when count(l.store_id) = 1 then min(l.store_id) end as right_id
  from (select distinct store_id from store_days where store_id not in (select store_id from listed)) t
    left join listed l on lower(trim(t.store_id, ' ')) = lower(trim(l.store_id, ' '))
  group by t.store_id
), moved as (
  select coalesce(m.right_id, s.store_id) as right_id, s.*, m.right_id is null as typed_right from store_days s left join matches m on m.typed_id = s.store_id
), best as (
  select distinct on (right_id, date) right_id, date, store_id as kept_id from moved
  order by right_id, date, loaded_at desc nulls last, sales desc nulls last, customers desc nulls last, open desc nulls last,
    promo desc nulls last, state_holiday desc nulls last, school_holiday desc nulls last, typed_right desc, store_id
)
select m.typed_id, m.right_id as store_id, (select count(*) from store_days s where s.store_id = m.typed_id) as n_rows,
  case when m.right_id is not null then (select count(distinct s.date) from store_days s where s.store_id = m.typed_id
    and s.date not in (select date from store_days r where r.store_id = m.right_id)) end as n_new_days,
  case when m.right_id is not null then (select count(*) from best b where b.kept_id = m.typed_id) end as n_current
from matches m
