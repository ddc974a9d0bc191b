-- Average moneyline margin per book over distinct open quotes with both moneylines set.
WITH q AS (
  SELECT DISTINCT quote_id, book_id, moneyline_home AS mh, moneyline_away AS ma FROM line_quotes
  WHERE status = 'open' AND moneyline_home IS NOT NULL AND moneyline_away IS NOT NULL
    AND moneyline_home <> 0 AND moneyline_away <> 0
), o AS (
  SELECT book_id,
         CASE WHEN mh < 0 THEN -mh / (-mh + 100.0) ELSE 100.0 / (mh + 100.0) END
       + CASE WHEN ma < 0 THEN -ma / (-ma + 100.0) ELSE 100.0 / (ma + 100.0) END - 1 AS ov
  FROM q
)
SELECT o.book_id, b.book_name, count(*) AS n_quotes, avg(ov) AS avg_overround
FROM o LEFT JOIN sportsbooks b ON b.book_id = o.book_id
GROUP BY o.book_id, b.book_name
