-- Cleaned trips with all eleven features, before the distance filter.
{{engineered_trips}}
