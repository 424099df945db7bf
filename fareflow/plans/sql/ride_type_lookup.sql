-- Requests with the label, multiplier and seats of their normalised ride type.
SELECT q.id, q.requested_at, q.rt AS ride_type, t.label, t.multiplier, t.capacity
FROM (SELECT *, lower(regexp_replace(ride_type,
      '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g')) AS rt FROM trip_requests) q
LEFT JOIN ride_types t ON t."key" = q.rt
