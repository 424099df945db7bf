-- Every raw row with the fixed columns and NaN read as null.
{{raw_trips}}
