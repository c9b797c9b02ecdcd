SELECT nullif(COLUMNS(*), '') FROM films
