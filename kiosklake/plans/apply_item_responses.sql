-- Rating count and two-place mean per item from the newest responded item surveys.
with r as (
  select * from survey_responses qualify row_number() over (partition by surveytransid order by modifiedon desc) = 1
), k as (
  select itemid, cast(trim(rating) as int) as v from r
  where surveytransstatus = '2' and itemid is not null and regexp_full_match(trim(rating), '[+-]?[0-9]+')
)
select itemid, count(*) as ratingcount, round(sum(v)::decimal(38,0) / count(*), 2)::decimal(10,2) as ratingmean from k group by itemid
