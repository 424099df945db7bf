-- Cleaned trips with the pickup text trimmed of Unicode white space and parsed strictly.
SELECT *,
  CASE WHEN regexp_matches(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?( UTC|Z|\+00:00)?$')
        AND substr(t, 1, 4) <> '0000' AND substr(t, 12, 2) < '24' AND substr(t, 15, 2) < '60' AND substr(t, 18, 2) < '60'
       THEN try_cast(regexp_replace(t, '^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?( UTC|Z|\+00:00)?$', '\1-\2-\3 \4:\5:\6\7') AS TIMESTAMP)
  END AS ts
FROM (
  SELECT *, regexp_replace(pickup_datetime,
      '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g') AS t
  FROM ({{clean_trips}}) c
) x
