"""The film catalogue: cleaning, reports, quality checks and deliveries."""
