-- The processed trip table, as read back from its text copy.
{{processed_trips}}
