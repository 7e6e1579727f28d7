"""DataFrame -> DataFrame operators: cleaning, curation, reports and models."""
