"""DataFrame operators: cleaning, features, profiles, chart summaries, pricing, history."""
