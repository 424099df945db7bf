-- The processed trip table, as built incrementally.
{{processed_trips}}
