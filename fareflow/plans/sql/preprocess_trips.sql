-- The processed trip table.
{{processed_trips}}
