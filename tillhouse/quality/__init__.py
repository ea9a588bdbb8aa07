"""Data-quality audits for the landing zone, bronze tables, change feeds and gold model."""
