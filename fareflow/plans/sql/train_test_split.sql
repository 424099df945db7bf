-- Seeded hash split: test when MD5('42:' || trip_id)'s 32-bit prefix is below 0.2 * 2^32.
SELECT trip_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8))::UBIGINT < 0.2 * 4294967296
  THEN 'test' ELSE 'train' END AS split
FROM ({{prepare_features}}) f
