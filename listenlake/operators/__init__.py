"""DataFrame operators: staging views, marts, reports, the recommender and quality gates."""
