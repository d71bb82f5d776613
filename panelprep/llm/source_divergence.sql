-- Divergence of the sources of each language by their terms, over a view named documents.
with docs as (
  select row_number() over () as doc, coalesce(lang, '') as lang, coalesce(source, '') as source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
  from documents
), words as (
  select doc, lang, source, unnest(terms) as term from docs
), kept as (
  select lang, term, count(*) as n from words group by lang, term having count(distinct doc) >= 3
), counts as (
  select w.lang, w.source, w.term, count(*) as n from words w join kept k using (lang, term) group by all
), langs as (
  select lang, count(*) as v, sum(n) as n from kept group by lang
), groups as (
  select g.lang, g.source, coalesce(l.v, 0) as v, coalesce(l.n, 0) as lang_n,
    coalesce((select sum(c.n) from counts c where c.lang = g.lang and c.source = g.source), 0) as n
  from (select distinct lang, source from docs) g left join langs l using (lang)
), rates as (
  select g.lang, g.source, k.term, coalesce(c.n, 0) as n,
    1 + (1000000000::hugeint * (coalesce(c.n, 0) + 1)) // (g.n + g.v) as p,
    1 + (1000000000::hugeint * (k.n + 1)) // (g.lang_n + g.v) as all_p
  from groups g join kept k using (lang) left join counts c on c.lang = g.lang and c.source = g.source and c.term = k.term
), pairs as (
  select a.lang, a.source, b.source as item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source
    left join rates x on x.lang = a.lang and x.source = a.source
    left join rates y on y.lang = b.lang and y.source = b.source and y.term = x.term
  where x.term is null or y.term is not null
  group by a.lang, a.source, b.source
), found as (
  select lang, source, 'pair' as part, item, value from pairs
  union all
  select lang, source, 'term', term, (p - all_p) * (p - all_p) // all_p from rates where n > 0 and p > all_p
), ranked as (
  select lang, source, part, item, value::bigint as value,
    row_number() over (partition by lang, source, part order by value desc, encode(item))::int as rank
  from found
)
select * from ranked where part = 'pair' or rank <= 200
