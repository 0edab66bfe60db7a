"""Column expressions: text cleaning, dates, keyword flags, bands, sentiment and vectors."""
