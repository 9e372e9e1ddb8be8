"""Tennis jobs composed from the generic operators: staging, models, reports."""
