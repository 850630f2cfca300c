"""DataFrame-to-DataFrame steps of the recommender and its reports."""
