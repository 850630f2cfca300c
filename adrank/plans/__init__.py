"""End-to-end plans: the recommender, its variants, jobs and table-level entry points."""
