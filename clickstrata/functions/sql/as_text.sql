-- Raw events as they come back from CSV, where empty text is null.
SELECT nullif(COLUMNS(*), '') AS "\0" FROM $source
