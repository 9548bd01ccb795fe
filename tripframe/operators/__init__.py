"""DataFrame-to-DataFrame operators: staging, models, cleaning, reports,
quality checks and analytics."""
