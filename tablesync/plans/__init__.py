"""Plans: whole jobs built from the operators, and the queries over a table folder."""
