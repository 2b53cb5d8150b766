"""End-to-end plans: reports, forecasts and the job entry points."""
