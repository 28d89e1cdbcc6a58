"""Column expressions: cleaning rules, measures, date helpers and the CSV and JSON codecs."""
