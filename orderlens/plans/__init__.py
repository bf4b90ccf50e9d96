"""Jobs that read a table folder and return one result table each."""
